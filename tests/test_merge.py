"""Merging one column of one key: cleaning, de-duplication, order and the 'NA' rule."""

from __future__ import annotations

import pytest

from curio.operators.merge import merge_first_seen, merge_sorted
from curio.plans.consolidate import consolidate
from curio.schemas import SHEET_COLUMNS, VALUE_COLUMNS


def merged_value(spark, cells, sentinel_step=True):
    rows = [("K", i, c) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    out = merge_sorted(df, "k", ["v"]).collect()[0].v
    if sentinel_step and out == "NA":
        return None
    return out


@pytest.mark.parametrize(
    "cells,expected",
    [
        ([None], ""),
        (["NA", " NA "], None),
        (["NA", "P"], "NA P"),
        (["a ?? b"], "a  b"),
        (["(?)"], "(?)"),
        (["???", "a", "z"], "a z"),
        (["?? a", "a"], "a a"),
        ([" x \r\n"], "x \r\n"),
        (["b", "a", "b", "B", "é", "Z"], "B Z a b é"),
        (["", "a"], "a"),
        (["?"], "?"),
    ],
)
def test_merge_cell_rules(spark, cells, expected):
    assert merged_value(spark, cells) == expected


def test_first_seen_order(spark):
    rows = [("K", 1, "b"), ("K", 2, "a"), ("K", 3, "b"), ("K", 4, "  c "), ("J", 5, None)]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {r.k: r.v for r in merge_first_seen(df, "k", ["v"], "o").collect()}
    assert got == {"K": "b a c", "J": ""}


def test_consolidate_keeps_valid_keys_and_nulls_sentinels(spark):
    # Made-up sheet rows: an orphan, a continuation, an NA key, a bare year key and a padded key.
    def row(idx, key, **vals):
        return (idx, "f.csv", *[key if c == "accession_no_csv" else vals.get(c) for c in SHEET_COLUMNS])

    rows = [
        row(0, None, title_text="orphan"),
        row(1, "2014-00001", title_text="First", shape="NA"),
        row(2, None, title_text="More"),
        row(3, "NA", title_text="x"),
        row(4, "2016-", object_work_type="NA"),
        row(5, "2015-00002 ", title_text="spaced"),
        row(6, "2014-00001", title_text="First"),
    ]
    schema = "row_idx long, sheet_file string, " + ", ".join(f"{c} string" for c in SHEET_COLUMNS)
    got = {r.accession_no_csv: r for r in consolidate(spark.createDataFrame(rows, schema), bucket_size=2).collect()}
    assert set(got) == {"2014-00001", "2016-", "2015-00002 "}
    assert got["2014-00001"].title_text == "First More"
    assert got["2014-00001"].shape is None
    assert got["2014-00001"].image == ""
    assert got["2016-"].object_work_type is None
    assert all(c in got["2016-"].asDict() for c in VALUE_COLUMNS)


def test_merge_counts_rows(spark):
    df = spark.createDataFrame([("K", "a"), ("K", "a"), ("L", None)], "k string, v string")
    got = {r.k: r.n for r in merge_sorted(df, "k", ["v"], count_col="n").collect()}
    assert got == {"K": 2, "L": 1}


def test_consolidation_ignores_partitioning_and_bucket_size(spark, odd_tables):
    from curio.sources.tables import read_catalog_rows

    rows = read_catalog_rows(spark, odd_tables)
    base = sorted(map(repr, consolidate(rows).collect()))
    for parts, bucket in [(1, 1 << 18), (13, 64), (5, 7)]:
        got = sorted(map(repr, consolidate(rows.repartition(parts), bucket_size=bucket).collect()))
        assert got == base
