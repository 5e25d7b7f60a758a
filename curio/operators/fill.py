"""Forward fill of a sparse column over an ordered sequence, without a single-task window.

A sheet sets the record key only on a record's first row. Every later row
takes the nearest non-null key above it. Written naively, that is one
window over the whole sequence (or over a whole file), and Spark then moves
every row of the sequence into one task.

Here the order column is cut into contiguous buckets of ``bucket_size``
positions and the fill runs in three steps:

1. a windowed fill inside each (group, bucket), spread over many tasks;
2. a small carry table: the last non-null value of each (group, bucket),
   and for each bucket the last such value of all *earlier* buckets of its
   group. The carry is itself computed in two levels (within runs of
   ``carry_fanout`` buckets, then across runs), so no task holds more than
   a run's bucket summaries or the run summaries;
3. a join of the carry onto the rows, taking the local fill when it exists
   and the carry otherwise.

The join keys equal the window's partitioning keys, so the rows are
shuffled once; only the small carry table moves again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions of the order column per bucket. A bucket's rows meet in one
# window task, so this bounds the size of any fill task.
DEFAULT_BUCKET_SIZE = 1 << 14

# Buckets per run in the first level of the carry computation.
DEFAULT_CARRY_FANOUT = 1 << 12

BUCKET_COL = "_fill_bucket"


def add_bucket(df: DataFrame, order_col: str, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add the contiguous bucket number of each row's order position."""
    if bucket_size < 1:
        raise ValueError("bucket_size must be positive")
    return df.withColumn(BUCKET_COL, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))


def forward_fill(
    df: DataFrame,
    col: str,
    order_col: str,
    group_cols: Sequence[str] = (),
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    out_col: str | None = None,
    keep_bucket: bool = False,
    carry_fanout: int = DEFAULT_CARRY_FANOUT,
) -> DataFrame:
    """Fill nulls in ``col`` with the nearest non-null value at a smaller ``order_col``.

    ``order_col`` must be numeric and unique within each group. With
    ``group_cols`` the fill never crosses from one group into another, and
    rows before a group's first value stay null. Group columns must not be
    null. Only ``col`` is filled; its values are copied exactly. The result
    does not depend on partitioning or on ``bucket_size``.
    """
    out_col = out_col or col
    groups = list(group_cols)
    rows = add_bucket(df, order_col, bucket_size)

    in_bucket = (
        Window.partitionBy(*groups, BUCKET_COL)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.withColumn("_fill_local", F.last(F.col(col), ignorenulls=True).over(in_bucket))

    carry = _carry(rows, col, order_col, groups, carry_fanout)

    filled = local.join(carry, on=[*groups, BUCKET_COL], how="left").withColumn(
        out_col, F.coalesce(F.col("_fill_local"), F.col("_fill_carry"))
    )
    filled = filled.drop("_fill_local", "_fill_carry")
    if not keep_bucket:
        filled = filled.drop(BUCKET_COL)
    return filled


def _last_value(col: str, order: str):
    """Aggregate: the non-null ``col`` at the greatest ``order``, as a struct (o, v)."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))


def _carry(rows: DataFrame, col: str, order_col: str, groups: list[str], fanout: int) -> DataFrame:
    """(groups, bucket, carry): the last non-null value of all earlier buckets of the group."""
    if fanout < 2:
        raise ValueError("carry_fanout must be at least 2")
    run = F.floor(F.col(BUCKET_COL) / F.lit(fanout)).cast("long")
    buckets = rows.groupBy(*groups, BUCKET_COL).agg(_last_value(col, order_col).alias("_last"))
    buckets = buckets.withColumn("_run", run)

    # Level 1: within each run of buckets.
    earlier_in_run = Window.partitionBy(*groups, "_run").orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    in_run = buckets.select(
        *groups,
        BUCKET_COL,
        "_run",
        F.last(F.col("_last.v"), ignorenulls=True).over(earlier_in_run).alias("_carry_run"),
    )
    # Level 2: across runs, over one summary row per run.
    runs = buckets.groupBy(*groups, "_run").agg(F.max(F.col("_last")).alias("_run_last"))
    earlier_runs = Window.partitionBy(*groups).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    across = runs.select(
        *groups, "_run", F.last(F.col("_run_last.v"), ignorenulls=True).over(earlier_runs).alias("_carry_runs")
    )
    carry = in_run.join(across, on=[*groups, "_run"], how="left")
    return carry.select(*groups, BUCKET_COL, F.coalesce("_carry_run", "_carry_runs").alias("_fill_carry"))
