"""Jobs without reference SQL against brute force: estimates, correlations, batch word counts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from curio import queries as q
from curio.sources.tables import read_table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_distinct_records_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = q.merge_records(spark, tables).count()
    approx = q.approx_distinct_records(spark, tables).first().approx_records
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_type_frequency_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {r.object_work_type: r["count"] for r in q.type_frequency(spark, tables).collect()}
    n = sum(exact.values())
    approx = {r.object_work_type: r.approx_count for r in q.approx_type_frequency(spark, tables).collect()}
    assert all(k in approx for k, v in exact.items() if v > 0.01 * n)
    assert all(abs(v - exact.get(k, 0)) <= 0.005 * n for k, v in approx.items())


def _readings(spark, tables) -> pd.DataFrame:
    pdf = read_table(spark, tables, "condition_readings").toPandas()
    ok = pdf["features"].map(lambda v: v is not None and len(v) == 4 and all(x is not None and x == x for x in v))
    return pd.DataFrame(np.array(pdf.loc[ok, "features"].tolist()))


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_match_pandas(spark, odd_tables, method):
    job = q.pearson_matrix if method == "pearson" else q.spearman_matrix
    got = {(r.col_a, r.col_b): r.corr for r in job(spark, odd_tables).collect()}
    expected = _readings(spark, odd_tables).corr(method=method)
    for a in range(4):
        for b in range(4):
            e = 1.0 if a == b else expected.iloc[a, b]
            if e != e:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(e, abs=1e-9)


def test_batch_word_counts_match_pandas(spark, small_tables):
    got = {(r.stream, r.batch_start, r.word): r["count"] for r in q.batch_word_counts(spark, small_tables).collect()}
    lines = read_table(spark, small_tables, "text_lines").toPandas()
    expected: dict = {}
    for stream, at, value in zip(lines["stream"], lines["arrived_at"], lines["value"]):
        start = at.floor("5s").to_pydatetime()
        words = [""] if value == "" else (value.rstrip(" ").split(" ") if value.rstrip(" ") else [])
        for w in words:
            expected[(stream, start, w)] = expected.get((stream, start, w), 0) + 1
    assert got == expected
