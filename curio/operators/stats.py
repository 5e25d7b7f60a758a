"""Correlation matrices of fixed-length numeric arrays.

Pearson correlation is one pass of Spark SQL aggregates: the sample
standard deviation of every position and the sample covariance of every
pair, merged across tasks with numerically stable partial states.

Spearman correlation is the Pearson correlation of ranks (ties take their
mean rank). Ranks are worked out over the distinct values, from how often
each occurs, so equal values never meet in one task.

Positions with zero variance give null off the diagonal; the diagonal is
always 1.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.session import materialize

#: Most values of a position that are common enough to be sent to every task.
FREQUENT_VALUES = 1000


def complete_vectors(df: DataFrame, col: str, size: int) -> DataFrame:
    """Rows whose array is non-null, has exactly ``size`` elements and no null element."""
    arr = F.col(col)
    no_null = F.forall(arr, lambda x: x.isNotNull())
    return df.where(arr.isNotNull() & (F.size(arr) == size) & no_null)


def pearson_matrix(df: DataFrame, col: str, size: int) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of positions, as (col_a, col_b, corr) rows."""
    x = [F.col(col)[i] for i in range(size)]
    aggs = [F.stddev_samp(x[i]).alias(f"sd{i}") for i in range(size)]
    pairs = [(a, b) for a in range(size) for b in range(a + 1, size)]
    aggs += [F.covar_samp(x[a], x[b]).alias(f"cov{a}_{b}") for a, b in pairs]
    stats = df.agg(*aggs)

    entries = []
    for a in range(size):
        for b in range(size):
            if a == b:
                value = F.lit(1.0)
            else:
                lo, hi = min(a, b), max(a, b)
                sd = F.col(f"sd{lo}") * F.col(f"sd{hi}")
                value = F.when(sd > 0, F.col(f"cov{lo}_{hi}") / sd)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.cast("double").alias("corr")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


def mean_ranks(df: DataFrame, col: str, size: int) -> DataFrame:
    """(position, value, n, rank): how often each value of each position occurs, and the mean rank of its rows."""
    counts = df.select(F.posexplode(col).alias("position", "value")).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    sliced = materialize(counts.repartitionByRange("position", "value").withColumn("slice", F.spark_partition_id()))
    # One row per slice and position carries the count of all smaller values.
    totals = sliced.groupBy("position", "slice").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy("position").orderBy("slice")
    totals = totals.select("position", "slice", (F.sum("total").over(earlier) - F.col("total")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("position", "slice").orderBy("value"))
    ranked = sliced.withColumn("upto", within).join(totals, ["position", "slice"])
    return ranked.select("position", "value", "n", (F.col("before") + F.col("upto") - F.col("n") + (F.col("n") + 1) / 2).alias("rank"))


def spearman_matrix(df: DataFrame, col: str, size: int) -> DataFrame:
    """Spearman rank correlation of every ordered pair of positions, as (col_a, col_b, corr) rows."""
    ranks = materialize(mean_ranks(df, col, size))
    frequent = df.count() / FREQUENT_VALUES
    out = df.select(*(F.col(col)[i].alias(f"v{i}") for i in range(size)))
    for i in range(size):
        own = ranks.where(F.col("position") == i)
        # At most FREQUENT_VALUES values can each hold so large a share of the rows.
        often = own.where(F.col("n") > frequent).select(F.col("value").alias("often"), F.col("rank").alias("often_rank"))
        rest = own.where(F.col("n") <= frequent).select(F.col("value").alias("seldom"), F.col("rank").alias("seldom_rank"), F.lit(0).alias("place"))
        out = out.join(F.broadcast(often), F.col(f"v{i}") == F.col("often"), "left")
        # Rows that have their rank are spread over the tasks of the second join.
        spread = F.when(F.col("often_rank").isNull(), 0).otherwise(1 + F.pmod(F.monotonically_increasing_id(), F.lit(FREQUENT_VALUES))).cast("int")
        out = out.withColumn("spread", spread).join(rest, (F.col(f"v{i}") == F.col("seldom")) & (F.col("spread") == F.col("place")), "left")
        out = out.withColumn(f"r{i}", F.coalesce("often_rank", "seldom_rank")).drop("often", "often_rank", "seldom", "seldom_rank", "place", "spread")
    return pearson_matrix(out.select(F.array(*(f"r{i}" for i in range(size))).alias("ranks")), "ranks", size)
