"""A manifest that proves which documents a dataset holds.

Every document is a leaf: the SHA-256 digest of its fields. Per source, runs of
FAN_OUT consecutive nodes are digested level by level until one node, the
source's subroot, remains; the subroots in turn give the root. A leaf's
witness holds the digests beside it on its way to the root, so that one
document can be proved unchanged without reading any other.

Digests are appended one after another. A run still open keeps the partial
witnesses of the leaves below it, and its completion extends them all by
their new siblings. Blocks of BLOCK nodes are whole subtrees, so tasks build
them apart; their roots are then appended to a tree above in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.session import materialize

#: Nodes of a run, and levels of the subtree that one task builds at a time.
FAN_OUT, BLOCK_LEVELS = 16, 3
BLOCK = FAN_OUT**BLOCK_LEVELS
#: The fields of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """The digest of a row's fields in order: each as its UTF-8 byte count, ':' and its value, or '-' for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields or FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class OpenSubtrees:
    """The unfinished right edge of a tree, to which nodes are appended.

    A node is its digest with the witnesses of the leaves below it; a witness
    is a list of (digests before, digests after), from the leaf upwards.
    """

    def __init__(self):
        self.levels: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((digest, witnesses))
        if len(self.levels[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Digest the run of a level, and extend the witnesses below it by their siblings."""
        run, self.levels[level] = self.levels[level], []
        digests, width = "".join(digest for digest, _ in run), len(run[0][0])
        below = []
        for k, (_, witnesses) in enumerate(run):
            siblings = (digests[: k * width], digests[(k + 1) * width :])
            for witness in witnesses:
                witness.append(siblings)
            below += witnesses
        self.append(sha256(digests.encode()).hexdigest(), below, level + 1)

    def close(self, height: int | None = None) -> str:
        """Complete the open runs and return the last node: the root, or the node at ``height`` of a larger tree."""
        level = 0
        while True:
            highest = not any(self.levels[level + 1 :])
            if highest and (level == height if height is not None else len(self.levels[level]) == 1):
                return self.levels[level][0][0]
            if self.levels[level]:
                self._complete(level)
            level += 1


def number_rows(df: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add ``position``, each row's place (from 0) in its group by the given order, and ``size``, the group's row count.

    Rows are sorted over all tasks, so a group may hold any share of them. The
    sorted rows are materialised.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    # Sorted rows carry consecutive numbers in each partition, whose own number stands in the high bits.
    df = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    # One row per group and partition that it reaches into.
    parts = df.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    joined = df.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return joined.withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_group", "_part", "_shift")


def grow_trees(nodes: DataFrame, above_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to the numbered nodes (tree, position, size, digest, ...).

    Blocks are built first; their roots are the nodes of the next pass, until
    every tree has one node. ``above_roots`` adds the three columns to these last
    nodes. Then the witnesses found above go down to the blocks. Only the size
    of the largest tree reaches Spark's driver.
    """
    names, blocks = nodes.columns, nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")
    largest = nodes.agg(F.max("size")).first()[0] or 0

    def build(table: pa.Table) -> tuple[pa.Table, str, list[list]]:
        table = table.sort_by("position")
        tree, witnesses = OpenSubtrees(), [[] for _ in range(len(table))]
        for digest, witness in zip(table["digest"].to_pylist(), witnesses, strict=True):
            tree.append(digest, [witness])
        return table, tree.close(BLOCK_LEVELS if table["size"][0].as_py() > BLOCK else None), witnesses

    def block_root(table: pa.Table) -> pa.Table:
        table, digest, _ = build(table)
        size = -(-table["size"][0].as_py() // BLOCK)
        return pa.table({"tree": table["tree"][:1], "position": table["block"][:1], "size": pa.array([size]), "digest": [digest]})

    def extend(table: pa.Table, above: pa.Table) -> pa.Table:
        table, _, witnesses = build(table)
        further = [(w["before"], w["after"]) for w in above["witness"][0].as_py()]
        siblings = [pair for witness in witnesses for pair in witness + further]
        ends = np.cumsum([0, *(len(witness) + len(further) for witness in witnesses)])
        pairs = pa.StructArray.from_arrays([pa.array([pair[k] for pair in siblings], pa.string()) for k in (0, 1)], names=["before", "after"])
        table = table.select(names)
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array(above[name].to_pylist() * len(table), pa.string()))
        return table.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))

    roots = materialize(blocks.applyInArrow(block_root, "tree string, position long, size long, digest string"))
    above = grow_trees(roots, above_roots) if largest > BLOCK else above_roots(roots)
    above = above.select("tree", F.col("position").alias("block"), "subroot", "root", "witness")
    schema = ", ".join(f"`{c}` {t}" for c, t in nodes.dtypes) + f", subroot string, root string, witness {_WITNESS}"
    return blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(extend, schema)


def _join_sources(subroots: DataFrame) -> DataFrame:
    """Give the sources' subroots their places in the tree of all sources."""
    ranked = number_rows(subroots.select("tree", "digest", F.lit("").alias("all")), "all", F.col("tree").asc_nulls_first())
    nodes = ranked.select(F.col("all").alias("tree"), "position", "size", "digest", F.col("tree").alias("source"))
    top = grow_trees(nodes, lambda last: last.select("*", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.expr(f"cast(array() as {_WITNESS})").alias("witness")))
    return materialize(top.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "witness"))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to every row of (doc_id, source, leaf, ...).

    ``leaf`` is a document's digest, see ``leaf_digest``. Leaves stand in
    ascending doc_id order within their source, null first; rows that share a
    doc_id are ordered by leaf. Sources stand in the byte order of their names,
    null first. Other columns are kept; columns with the new names are
    replaced. An empty table gives an empty manifest.
    """
    rows = leaves.select(F.col("source").cast("string").alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    numbered = number_rows(rows, "tree", F.col("doc_id").asc_nulls_first(), "digest").select("tree", "position", "size", "digest", "row")
    added = ["subroot", "root", "witness"]
    return grow_trees(numbered, _join_sources).select(*(F.col("row")[c].alias(c) for c in leaves.columns if c not in added), *added)


def folded(leaf: str, witness: str = "witness") -> Column:
    """The root that a leaf and a witness give: the manifest's root if the leaf belongs there."""
    return F.aggregate(witness, F.col(leaf), lambda node, beside: F.sha2(F.concat(beside.before, node, beside.after), 256))


def verify(leaves: DataFrame) -> DataFrame:
    """Check documents received against the manifest of those that were sent.

    leaves has doc_id, source, leaf and ``received``, the digest of the document
    as received. Returns (doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified); proof_sha256 digests the witness.
    """
    manifest = build_manifest(leaves)
    beside = F.array_join(F.transform("witness", lambda w: F.concat(w.before, w.after)), "")
    checked = manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded("received").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
