"""Merge all rows of a key into one record of de-duplicated, joined values.

Each value cell is scrubbed (outer spaces trimmed, runs of '?' removed);
each column then holds the key's distinct cleaned values joined by one
space and stripped of outer spaces. A column without any non-null cell
gives ''.

``merge_sorted`` orders the values by code point. It is one aggregation
whose partial step runs in the tasks that hold the rows, before the
shuffle: each task sends one de-duplicated set per key and column. The key
fill partitions rows by file and position bucket, so even a hot key, such
as a bulk lot spread over thousands of sheet rows, arrives at its final
task as one small set per upstream task rather than as its rows.

``merge_first_seen`` keeps values in the order of the smallest order
position where each first appears. It works on long (key, column, value)
rows: the first positions are found per value, so a hot key's values
spread over all tasks, and only each key's distinct values meet to be
ordered and joined per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.text import quote_name, scrub_sql


def merge_sorted(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    render: bool = True,
    count_col: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``key``: each value column's distinct cleaned values in code-point order.

    With ``render=False`` the columns stay arrays of distinct cleaned values
    (the mergeable form kept by incremental tables). ``count_col`` adds the
    number of rows merged into each key. ``group_cols`` keep a key's rows apart
    by further columns, which the result has too.
    """
    value_cols = list(value_cols)
    counts = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    sets = [F.expr(f"collect_set({scrub_sql(c)}) AS {quote_name(c)}") for c in value_cols]
    merged = df.groupBy(key, *group_cols).agg(*sets, *counts)
    if not render:
        return merged
    return render_value_sets(merged, key, value_cols, keep=[*group_cols, *([count_col] if count_col else [])])


def merge_value_sets(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Union already-merged value arrays per key; the union is idempotent and order-free."""
    return df.groupBy(key).agg(
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in value_cols]
    )


def render_value_sets(
    df: DataFrame, key: str, value_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Turn merged value arrays into the joined, code-point-sorted text of a record."""
    texts = [
        f"trim(concat_ws(' ', sort_array(coalesce({quote_name(c)}, array())))) AS {quote_name(c)}" for c in value_cols
    ]
    return df.selectExpr(quote_name(key), *texts, *[quote_name(k) for k in keep])


def merge_first_seen(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """One row per distinct ``key``: distinct cleaned values in order of first appearance."""
    value_cols = list(value_cols)
    # Only non-null cells travel, plus one marker cell per row (column -1) so
    # that a key whose cells are all null still gets its row of ''.
    entries = [F.struct(F.lit(-1).alias("c"), F.lit(None).cast("string").alias("v"))]
    entries += [F.struct(F.lit(i).alias("c"), F.expr(scrub_sql(c)).alias("v")) for i, c in enumerate(value_cols)]
    cells = df.select(key, F.col(order_col).alias("o"), F.inline(F.array(*entries))).where(
        F.col("v").isNotNull() | (F.col("c") == -1)
    )
    first_seen = cells.groupBy(key, "c", "v").agg(F.min("o").alias("o"))
    per_key = first_seen.groupBy(key).agg(F.collect_list(F.struct("c", "o", "v")).alias("_cells"))
    texts = [
        "trim(concat_ws(' ', transform(sort_array(transform("
        f"filter(_cells, x -> x.c = {i} AND x.v IS NOT NULL), x -> named_struct('o', x.o, 'v', x.v))), x -> x.v)))"
        f" AS {quote_name(c)}"
        for i, c in enumerate(value_cols)
    ]
    return per_key.selectExpr(quote_name(key), *texts)
