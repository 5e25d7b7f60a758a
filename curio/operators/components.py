"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in the edges (a, b); a component is named by its least node.

    Every node points to the least node known to it. Each pass lets edges carry
    pointers across and then follows pointers to their own pointers, so that
    distances halve and the number of passes grows with the logarithm of the
    longest path. Passes are checkpointed; nothing but a row count reaches
    Spark's driver.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    pointers = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        known = pointers.select(F.col("node").alias("b"), "component")
        heard = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        nearer = pointers.join(heard, "node").select("node", F.col("component").alias("old"), F.least("component", "heard").alias("component"))
        onward = pointers.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = materialize(nearer.join(onward, "component").select("node", "old", F.least("component", "further").alias("component")))
        pointers = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return pointers
