"""Label records from the object-type lookup and schedule their care.

The lookup maps a term found inside a record's type text to a category and
two care intervals in days. Rule labels come from term matches; predicted
labels come from the classifier. Either way, a record's category picks the
care policies whose category occurs inside it, and each policy gives the
next regular and conservation cleaning dates counted from ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.functions.text import parse_day_count
from curio.operators.lookup import contains_join
from curio.schemas import KEY, LOOKUP_COLUMNS

# Dates are counted from this day unless a caller pins another one.
DEFAULT_AS_OF = dt.date(2020, 11, 27)

TYPE_COL = "object_work_type"
POLICY_COLUMNS = ["artefact_type", "regular_cleaning", "conservation_cleaning"]


def label_pairs(classifiable: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of a record and every lookup row whose term occurs in its type text."""
    pairs = contains_join(classifiable.select(KEY, TYPE_COL), TYPE_COL, lookup.select(*LOOKUP_COLUMNS), "object_type")
    return pairs.select(KEY, TYPE_COL, *LOOKUP_COLUMNS)


def unlabelled(classifiable: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose type text contains no lookup term."""
    terms = lookup.select("object_type")
    return contains_join(classifiable.select(KEY, TYPE_COL), TYPE_COL, terms, "object_type", how="left_anti")


def conflicting_labels(pairs: DataFrame) -> DataFrame:
    """Records whose matches give two or more different categories."""
    per_record = pairs.groupBy(KEY, TYPE_COL).agg(F.array_sort(F.collect_set("artefact_type")).alias("labels"))
    return per_record.withColumn("n_labels", F.size("labels").cast("int")).where(F.col("n_labels") >= 2)


def lenient_day_counts(lookup: DataFrame) -> DataFrame:
    """The lookup's intervals as whole days; text that is not a whole number gives null."""
    return lookup.select(
        "object_type",
        "artefact_type",
        parse_day_count("regular_cleaning").alias("regular_days"),
        F.col("conservation_cleaning").alias("conservation_days"),
    )


def policies(lookup: DataFrame) -> DataFrame:
    """The distinct care policies: (category, regular interval, conservation interval)."""
    return lookup.select(*POLICY_COLUMNS).distinct()


def attach_policies(
    labelled: DataFrame, lookup: DataFrame, distinct: bool = True, carry: tuple[str, ...] = (), unique: bool = False
) -> DataFrame:
    """Pair each labelled record with every policy whose category occurs inside its label.

    ``labelled`` has ``accession_no_csv``, ``predicted_label`` and the
    ``carry`` columns, which pass through. With ``distinct`` the lookup's
    repeated policies and repeated pairs collapse; without it every
    matching lookup row gives a row, repeats included. ``unique`` says that no
    row of ``labelled`` is repeated, so that none has to be looked for.
    """
    side = policies(lookup) if distinct else lookup.select(*POLICY_COLUMNS)
    left = labelled.select(KEY, *carry, "predicted_label")
    # Different rows and different policies make different pairs, which are many more.
    left = left.distinct() if distinct and not unique else left
    joined = contains_join(left, "predicted_label", side, "artefact_type", few_texts=True)
    return joined.select(KEY, *carry, "predicted_label", *POLICY_COLUMNS)


def due_dates(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add the next regular and conservation cleaning dates; null days give null dates."""
    start = F.lit(as_of).cast("date")
    return df.withColumns(
        {
            "next_reg_cleaning_on": F.date_add(start, parse_day_count("regular_cleaning")),
            "next_conservation_cleaning_on": F.date_add(start, F.col("conservation_cleaning")),
        }
    )


def rule_schedule(pairs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Due dates of each rule-labelled pair from its own lookup row, as distinct rows."""
    dated = due_dates(pairs, as_of)
    return dated.select(
        KEY, TYPE_COL, "artefact_type", "next_reg_cleaning_on", "next_conservation_cleaning_on"
    ).distinct()


def overdue_cleanings(pairs: DataFrame, log: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rule-labelled records whose last cleaning is longer ago than their interval allows.

    ``log`` has accession_no, cleaning ('regular' or 'conservation') and
    cleaned_on. Cleanings after ``as_of`` do not count yet; a record without a
    dated cleaning of a kind is not listed for it.
    """
    today = F.lit(as_of).cast("date")
    by_kind = F.array(
        F.struct(F.lit("regular").alias("cleaning"), parse_day_count("regular_cleaning").alias("interval_days")),
        F.struct(F.lit("conservation").alias("cleaning"), F.col("conservation_cleaning").alias("interval_days")),
    )
    allowed = pairs.select(KEY, TYPE_COL, "artefact_type", F.inline(by_kind)).where("interval_days is not null").distinct()
    last = log.where(F.col("cleaned_on") <= today).groupBy(F.col("accession_no").alias(KEY), "cleaning")
    dated = allowed.join(last.agg(F.max("cleaned_on").alias("last_cleaned_on")), on=[KEY, "cleaning"])
    late = F.date_diff(today, "last_cleaned_on").cast("long") - F.col("interval_days")
    return dated.select(
        KEY, TYPE_COL, "artefact_type", "cleaning", "interval_days", "last_cleaned_on", late.alias("days_overdue")
    ).where("days_overdue > 0")


def predicted_schedule(
    predictions: DataFrame, lookup: DataFrame, as_of: dt.date = DEFAULT_AS_OF, with_intervals: bool = False
) -> DataFrame:
    """Due dates for predicted labels: one row per record and matching distinct policy.

    ``predictions`` has each record once, as the consolidated records are.
    ``with_intervals`` adds the policy's two intervals as the lookup has them.
    """
    labelled = predictions.select(KEY, TYPE_COL, F.col("prediction_label").alias("predicted_label"))
    with_policy = attach_policies(labelled, lookup, distinct=True, carry=(TYPE_COL,), unique=True)
    intervals = POLICY_COLUMNS[1:] if with_intervals else []
    return due_dates(with_policy, as_of).select(
        KEY, TYPE_COL, "artefact_type", "next_reg_cleaning_on", "next_conservation_cleaning_on", *intervals
    )


def lookup_validation(lookup: DataFrame) -> DataFrame:
    """Lookup rows that would mislead labelling or scheduling, with the reasons as flags."""
    same_term = Window.partitionBy("object_type")
    flagged = lookup.select(
        *LOOKUP_COLUMNS,
        parse_day_count("regular_cleaning").isNull().alias("bad_regular"),
        F.col("conservation_cleaning").isNull().alias("missing_conservation"),
        F.coalesce(F.col("object_type").rlike(r"^[\x00-\x20]|[\x00-\x20]\z"), F.lit(False)).alias("padded_term"),
        (F.count(F.lit(1)).over(same_term) > 1).alias("repeated_term"),
    )
    flags = ["bad_regular", "missing_conservation", "padded_term", "repeated_term"]
    return flagged.where(F.greatest(*[F.col(f) for f in flags]))


def label_frequencies(pairs: DataFrame) -> DataFrame:
    """Each category's pair count and its index: most frequent first, ties by name."""
    counts = pairs.groupBy("artefact_type").agg(F.count(F.lit(1)).alias("pairs"))
    order = Window.orderBy(F.desc("pairs"), F.asc("artefact_type"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def cleaning_calendar(schedule: DataFrame) -> DataFrame:
    """Per month and kind of cleaning ('regular', 'conservation'): records due and due rows.

    A planning view for conservators over a schedule of
    (accession_no_csv, ..., next_reg_cleaning_on, next_conservation_cleaning_on);
    null dates are not due.
    """
    due = schedule.select(
        KEY,
        F.inline(
            F.array(
                F.struct(F.lit("regular").alias("kind"), F.col("next_reg_cleaning_on").alias("due_on")),
                F.struct(F.lit("conservation").alias("kind"), F.col("next_conservation_cleaning_on").alias("due_on")),
            )
        ),
    ).where(F.col("due_on").isNotNull())
    return due.groupBy(F.trunc("due_on", "month").alias("month"), "kind").agg(
        F.count_distinct(KEY).alias("records"), F.count(F.lit(1)).alias("due_rows")
    )
