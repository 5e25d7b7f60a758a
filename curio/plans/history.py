"""The catalogue's history: every record as it stood after each delivery that changed it.

A record's state at a time is what consolidation gives for the sheet files
landed until then. Values only ever join a record, so it is enough to know
when each value first arrived: a column's text is worked out at those times
alone, and columns that a delivery leaves as they were keep their last text.
A hot key's work is spread by value and then by column; only its changes
meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.functions.text import is_valid_key, scrub_sql
from curio.plans.consolidate import FILE_COL, ORDER_COL, fill_keys, nulls_for_sentinel
from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS

# Stands for the record itself, so that one without any value has a state too.
_RECORD = -1


def arrived_values(rows: DataFrame) -> DataFrame:
    """(accession_no_csv, c, v, valid_from): when each value ``v`` of a record's column number ``c`` first arrived."""
    filled = fill_keys(rows.select(ORDER_COL, FILE_COL, "loaded_at", *SHEET_COLUMNS)).where(is_valid_key(KEY))
    cells = [F.struct(F.lit(_RECORD).alias("c"), F.lit("").alias("v"))]
    cells += [F.struct(F.lit(i).alias("c"), F.expr(scrub_sql(c)).alias("v")) for i, c in enumerate(VALUE_COLUMNS)]
    arrived = filled.select(KEY, "loaded_at", F.inline(F.array(*cells))).where("v is not null")
    return arrived.groupBy(KEY, "c", "v").agg(F.min("loaded_at").alias("valid_from"))


def record_history(rows: DataFrame) -> DataFrame:
    """(valid_from, valid_to, the 50 sheet columns): one row per record and period without a change.

    Periods start at the ``loaded_at`` of the delivery that brought the state;
    the latest state of a record has a null ``valid_to``.
    """
    return record_states(arrived_values(rows))


def record_states(arrived: DataFrame) -> DataFrame:
    """The history of the records whose values arrived as ``arrived_values`` tells."""
    by_column = Window.partitionBy(KEY, "c").orderBy("valid_from")
    new = arrived.repartition(KEY, "c").groupBy(KEY, "c", "valid_from").agg(F.collect_list("v").alias("new"))
    known = new.withColumn("known", F.collect_list("new").over(by_column))
    texts = known.select(KEY, "c", "valid_from", F.expr("trim(concat_ws(' ', sort_array(flatten(known))))").alias("text"))
    before = F.coalesce(F.lag("text").over(by_column), F.lit(""))
    changes = texts.withColumn("before", before).where((F.col("c") == _RECORD) | (F.col("text") != F.col("before")))

    by_record = Window.partitionBy(KEY).orderBy("valid_from")
    changed = [F.expr(f"max(text) filter (where c = {i})").alias(c) for i, c in enumerate(VALUE_COLUMNS)]
    # A record's changes meet as single texts; rows of all columns are made only after that.
    states = changes.select(KEY, "valid_from", "c", "text").repartition(KEY).groupBy(KEY, "valid_from").agg(*changed)
    latest = [F.coalesce(F.last(c, ignorenulls=True).over(by_record), F.lit("")).alias(c) for c in VALUE_COLUMNS]
    states = states.select("valid_from", F.lead("valid_from").over(by_record).alias("valid_to"), KEY, *latest)
    return nulls_for_sentinel(states)
