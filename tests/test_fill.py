"""The bucketed forward fill equals a plain sequential fill, for any bucket size."""

from __future__ import annotations

import random

import pytest

from curio.operators.fill import forward_fill


def sequential_fill(rows, grouped):
    """Brute force: walk the rows in order, remembering the last key per group."""
    last: dict = {}
    out = {}
    for idx, grp, key in sorted(rows, key=lambda r: r[0]):
        g = grp if grouped else None
        if key is not None:
            last[g] = key
        out[idx] = last.get(g)
    return out


def make_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    idx = 0
    for f in range(4):
        for _ in range(rnd.randint(0, 40)):
            idx += rnd.choice([1, 1, 1, 2, 7])  # gaps in the order column
            key = rnd.choice([None, None, None, f"K{rnd.randint(0, 9)}", "NA", " ", ""])
            rows.append((idx, f"file{f}.csv", key))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_size,fanout", [(1, 2), (3, 3), (16, 2), (16, 4096), (1 << 18, 4096)])
@pytest.mark.parametrize("grouped", [True, False])
def test_bucketed_fill_equals_sequential(spark, seed, bucket_size, fanout, grouped):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "row_idx long, sheet_file string, k string").repartition(5)
    groups = ["sheet_file"] if grouped else []
    filled = forward_fill(df, "k", "row_idx", groups, bucket_size=bucket_size, carry_fanout=fanout)
    got = {r[0]: r[1] for r in filled.select("row_idx", "k").collect()}
    assert got == sequential_fill(rows, grouped)


def test_fill_copies_only_the_key(spark):
    df = spark.createDataFrame([(1, "A", "x"), (2, None, None), (3, None, "y")], "row_idx long, k string, v string")
    got = forward_fill(df, "k", "row_idx").orderBy("row_idx").collect()
    assert [(r.k, r.v) for r in got] == [("A", "x"), ("A", None), ("A", "y")]


def test_rows_before_any_key_stay_null(spark):
    df = spark.createDataFrame([(5, None), (6, None), (9, "B"), (10, None)], "row_idx long, k string")
    got = [r.k for r in forward_fill(df, "k", "row_idx", bucket_size=2).orderBy("row_idx").collect()]
    assert got == [None, None, "B", "B"]
