"""Audits of how records and their values arrived across sheet files.

Correction exports land late and re-deliver earlier records, sometimes
with a new title. Consolidation merges all deliveries of a key; this audit
lists the keys delivered in two or more files so curators can review what
each later file changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.text import is_valid_key, scrub, scrub_sql
from curio.operators.fill import forward_fill
from curio.plans.consolidate import FILE_COL, ORDER_COL, fill_keys
from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS


def redelivered_records(rows: DataFrame) -> DataFrame:
    """Valid keys whose rows come from two or more sheet files, with their files, landing times and titles."""
    needed = rows.select(ORDER_COL, FILE_COL, "loaded_at", KEY, "title_text")
    filled = fill_keys(needed, scope="file").where(F.col(KEY).isNotNull() & is_valid_key(KEY))
    per_key = filled.groupBy(KEY).agg(
        F.sort_array(F.collect_set(FILE_COL)).alias("sheet_files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct(scrub("title_text")).alias("n_titles"),
    )
    return per_key.select(
        KEY,
        F.size("sheet_files").cast("long").alias("n_files"),
        "sheet_files",
        "first_loaded_at",
        "last_loaded_at",
        "n_titles",
    ).where(F.col("n_files") >= 2)


def sheet_file_summary(rows: DataFrame) -> DataFrame:
    """Per landed sheet file: rows, keyed, continuation and orphan rows, records and invalid keys.

    Records and invalid keys count the distinct filled keys of the file
    (before any 'NA' step); orphan rows come before the file's first key.
    """
    needed = rows.select(ORDER_COL, FILE_COL, "loaded_at", KEY)
    filled = forward_fill(needed, KEY, ORDER_COL, [FILE_COL], out_col="_filled")
    return filled.groupBy(FILE_COL, "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(KEY).alias("keyed_rows"),
        F.count(F.when(F.col(KEY).isNull() & F.col("_filled").isNotNull(), F.lit(1))).alias("continuation_rows"),
        F.count(F.when(F.col("_filled").isNull(), F.lit(1))).alias("orphan_rows"),
        F.count_distinct("_filled").alias("records"),
        F.count_distinct(F.when(~is_valid_key("_filled"), F.col("_filled"))).alias("invalid_records"),
    )


def trace_values(rows: DataFrame) -> DataFrame:
    """Where each value of each valid record comes from.

    One row per record, column and distinct cleaned value: the number of sheet
    rows with it, the row that brought it first (by landing time, then scan
    order) and when it last arrived. Rows are counted in the tasks that hold
    them, so a record with many rows is spread by its values.
    """
    filled = fill_keys(rows.select(ORDER_COL, FILE_COL, "line_no", "loaded_at", *SHEET_COLUMNS)).where(is_valid_key(KEY))
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.expr(scrub_sql(c)).alias("value")) for c in VALUE_COLUMNS))
    origin = F.struct("loaded_at", ORDER_COL, FILE_COL, "line_no").alias("origin")
    found = filled.select(KEY, origin, F.inline(cells)).where("value <> ''")
    traced = found.groupBy(KEY, "column_name", "value").agg(
        F.count("*").alias("sheet_rows"), F.min("origin").alias("first"), F.max("origin.loaded_at").alias("last_loaded_at")
    )
    return traced.select(
        KEY,
        "column_name",
        "value",
        "sheet_rows",
        F.col(f"first.{FILE_COL}").alias("first_file"),
        F.col("first.line_no").alias("first_line"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        "last_loaded_at",
    )
