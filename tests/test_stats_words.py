"""Correlation matrices and single-space word counts."""

from __future__ import annotations

import pytest

from curio.operators.stats import complete_vectors, pearson_matrix, spearman_matrix
from curio.operators.words import split_words, word_counts

# Four made-up reading vectors; position 2 is constant.
ROWS = [([1.0, 0.0, 0.0, -2.0],), ([4.0, 5.0, 0.0, 3.0],), ([6.0, 7.0, 0.0, 8.0],), ([9.0, 0.0, 0.0, 1.0],)]


def matrix(df):
    return {(r.col_a, r.col_b): r.corr for r in df.collect()}


@pytest.mark.parametrize(
    "fn,expected",
    [(pearson_matrix, {(0, 1): 0.055641, (0, 3): 0.400471, (1, 3): 0.913596}),
     (spearman_matrix, {(0, 1): 0.105409, (0, 3): 0.4, (1, 3): 0.948683})],
)
def test_correlation_values(spark, fn, expected):
    m = matrix(fn(spark.createDataFrame(ROWS, "f array<double>"), "f", 4))
    assert len(m) == 16
    for (a, b), v in expected.items():
        assert m[(a, b)] == pytest.approx(v, abs=1e-6) and m[(b, a)] == pytest.approx(v, abs=1e-6)
    assert all(m[(i, i)] == 1.0 for i in range(4))
    assert all(m[(2, j)] is None and m[(j, 2)] is None for j in range(4) if j != 2)


def test_complete_vectors_filter(spark):
    rows = [([1.0, 2.0, 3.0, 4.0],), (None,), ([1.0, 2.0, 3.0],), ([1.0, None, 3.0, 4.0],)]
    assert complete_vectors(spark.createDataFrame(rows, "f array<double>"), "f", 4).count() == 1


@pytest.mark.parametrize(
    "line,words",
    [("a b a", ["a", "b", "a"]), ("a  c ", ["a", "", "c"]), ("", [""]), ("   ", []),
     (" a", ["", "a"]), ("x\ty,\r", ["x\ty,\r"]), ("café", ["café"])],
)
def test_split_words(spark, line, words):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(split_words("v").alias("w")).first().w == words


def test_word_counts_per_stream(spark):
    rows = [("desk", "a b a"), ("field", "a"), ("desk", ""), ("desk", "   "), ("field", "a  c ")]
    got = {(r.stream, r.word): r["count"] for r in word_counts(spark.createDataFrame(rows, "stream string, v string"), "v", ["stream"]).collect()}
    assert got == {("desk", "a"): 2, ("desk", "b"): 1, ("desk", ""): 1, ("field", "a"): 2, ("field", ""): 1, ("field", "c"): 1}
