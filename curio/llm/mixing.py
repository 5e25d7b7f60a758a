"""Mix sources to target weights by weighted sampling without replacement.

A source's target is met with complete passes over its documents first. What
is left is filled with documents in the order of Efraimidis-Spirakis keys, an
exponential variate divided by the document's quality weight, up to the
document where the running size meets the target. Keys come from a hash of
the document's id, so that reruns choose the same documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.session import materialize

#: Key ranges per source; only one range of each source needs sorting.
KEY_RANGES = 4096


def word_count(text: str = "text") -> Column:
    """The size of a document: its words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to one row per source: the weights in turn, by source in code-point order, null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")))


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all sizes, by weight.

    No target exceeds ``most`` times its source's size; what that frees is shared
    again by weight. Sources are taken by rising limit per weight: the first that
    can hold its part of what the earlier ones' limits leave sets the level for it
    and all later ones.
    """
    # One row per source: as many as there are weights to set.
    everything = Window.partitionBy(F.lit(0))
    rising = everything.orderBy("_ratio", F.col("source").asc_nulls_last())
    df = sources.withColumn("_limit", most * F.col("source_size")).withColumn("_ratio", F.col("_limit") / F.col("weight"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("_level", F.struct(F.row_number().over(rising), (left / weights).alias("level")))
    within = F.when(F.col("_level.level") <= F.col("_ratio"), F.col("_level"))
    level = F.coalesce(F.min(within).over(everything)["level"], F.lit(math.inf))
    return df.withColumn("target", F.least(F.col("_limit"), level * F.col("weight"))).drop("_limit", "_ratio", "_level")


def sampling_key(quality: Column) -> Column:
    """An exponential variate from the document's id, divided by its quality weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mixture")), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


#: The column with a document's sampling weight, which the mixture itself doesn't have.
QUALITY = "_sampling_weight"


def plan_mixture(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, size: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(sized, plan) for documents with doc_id, source, text and QUALITY (a positive weight, null: 1).

    sized has one narrow row per document. plan has one row per source: its
    size, target, complete passes, and the last key of the part taken once more.
    Documents with equal keys, such as repeated rows, are taken together.
    """
    key = sampling_key(F.coalesce(QUALITY, F.lit(1.0)))
    sized = materialize(docs.select("doc_id", "source", (word_count() if size is None else size).alias("size"), key.alias("key")))
    sized = sized.withColumn("range", F.floor(KEY_RANGES * (1 - F.exp(-F.col("key")))).cast("int"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sources = cyclic_weights(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = share_targets(sources, share, most).withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    plan = materialize(plan.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    # The range where each source's running size passes what is left of its target.
    running = Window.partitionBy("source").orderBy("range")
    met = ranges.withColumn("until", F.sum("size").over(running)).join(F.broadcast(plan.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    met = met.where((F.col("until") >= F.col("rest")) & (F.col("until") - F.col("size") < F.col("rest")))
    met = met.select("of", F.col("range").alias("last_range"), (F.col("rest") - F.col("until") + F.col("size")).alias("room"))
    inside = sized.join(F.broadcast(met), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    # A document is taken if that brings the source nearer to its target.
    taken = inside.withColumn("until", upto).where(F.col("until") - F.col("size") / 2 <= F.col("room"))
    cuts = met.join(taken.groupBy("source").agg(F.max("key").alias("last_key")), F.col("of").eqNullSafe(F.col("source")), "left")
    before = -F.log(1 - F.col("last_range") / KEY_RANGES)
    cuts = cuts.select("of", F.coalesce("last_key", before).alias("last_key"))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return sized, materialize(plan.select("source", "source_size", "target", "passes", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")))


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    # The plan has one row per source, each with a weight of its own.
    by_source = F.broadcast(plan.withColumnRenamed("source", "_of"))
    copies = F.col("passes") + (F.col("key") <= F.col("last_key")).cast("int")
    return df.join(by_source, F.col("source").eqNullSafe(F.col("_of"))).withColumn("copies", copies).drop("_of")


def mixture_report(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, size: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; taken counts repeats.

    ``size`` stands for the word count where the texts have been left behind.
    """
    sized, plan = plan_mixture(docs, weights, share, most, size)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return _with_copies(sized, plan).select("doc_id", "size", "source_size", F.col("target").cast("double"), taken)


def mix(docs: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The mixture itself: each document as often as it is taken, without its sampling weight."""
    _, plan = plan_mixture(docs, weights, share, most)
    key = sampling_key(F.coalesce(QUALITY, F.lit(1.0))).alias("key")
    chosen = _with_copies(docs.select(F.struct("*").alias("row"), "source", key), plan).where("copies > 0")
    repeated = chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != QUALITY))


def add_quality(docs: DataFrame, labels: DataFrame, good: float = 2.0, poor: float = 0.5) -> DataFrame:
    """Add the sampling weight of labelled documents; the others' weight is 1."""
    weight = F.when(F.max("quality") == 1, good).when(F.max("quality") == 0, poor).otherwise(1.0)
    judged = labels.groupBy("doc_id").agg(weight.alias(QUALITY))
    weighted = docs.drop(QUALITY).join(judged, "doc_id", "left").withColumn(QUALITY, F.coalesce(QUALITY, F.lit(1.0)))
    return weighted.select(*(c for c in docs.columns if c != QUALITY), QUALITY)
