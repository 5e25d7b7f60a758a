"""Neighbours and running order over a whole table without one task holding it."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_range_bucket(df: DataFrame, key: str, buckets: int, column: str = "bucket") -> DataFrame:
    """Add the number of the key's range: about ``buckets`` ranges with similar row counts, in key order.

    The ranges' bounds are approximate percentiles of the key, so only about
    ``buckets`` numbers reach Spark's driver. The key must not be null.
    """
    shares = [k / buckets for k in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(key, shares, 10 * buckets)).first()[0] if shares else []
    splits = [-math.inf, *sorted({float(b) for b in bounds or []}), math.inf]
    if len(splits) < 3:
        return df.withColumn(column, F.lit(0))
    ranged = df.withColumn("_key", F.col(key).cast("double"))
    return Bucketizer(splits=splits, inputCol="_key", outputCol=column).transform(ranged).drop("_key").withColumn(column, F.col(column).cast("int"))


def table_buckets(df: DataFrame) -> int:
    """A number of buckets that gives every shuffle partition a few."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
