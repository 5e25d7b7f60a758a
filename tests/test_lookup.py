"""Substring containment joins: testing every term and joining on pieces agree."""

from __future__ import annotations

import random

import pytest

from curio.operators.lookup import contains_join
from curio.plans.schedule import predicted_schedule

# Made-up type texts and lookup terms: substrings inside words, a padded term,
# a capitalised text, a repeated term, a null on each side.
TEXTS = [
    ("r1", "gold ring"),
    ("r2", "folder of prints"),
    ("r3", "negatives (film)"),
    ("r4", "negative"),
    ("r5", "Postcard"),
    ("r6", None),
    ("r7", "flat stock"),
    ("r8", "ring ring"),
]
TERMS = [("old",), ("ring",), ("negative ",), ("print",), ("print",), ("postcard",), (None,), ("stock",), ("flat stock",)]


def brute_force(texts, terms):
    return sorted(
        (k, t, term) for k, t in texts for (term,) in terms if t is not None and term is not None and term in t
    )


@pytest.mark.parametrize("limit", [10_000, 0])
def test_contains_join_paths(spark, limit):
    left = spark.createDataFrame(TEXTS, "k string, t string")
    right = spark.createDataFrame(TERMS, "term string")
    got = sorted(tuple(r) for r in contains_join(left, "t", right, "term", max_broadcast_rows=limit).select("k", "t", "term").collect())
    assert got == brute_force(TEXTS, TERMS)


@pytest.mark.parametrize("limit", [10_000, 0])
def test_anti_join_paths(spark, limit):
    left = spark.createDataFrame(TEXTS, "k string, t string")
    right = spark.createDataFrame(TERMS, "term string")
    got = sorted(r.k for r in contains_join(left, "t", right, "term", how="left_anti", max_broadcast_rows=limit).collect())
    matched = {k for k, _, _ in brute_force(TEXTS, TERMS)}
    assert got == sorted(k for k, _ in TEXTS if k not in matched)


@pytest.mark.parametrize("limit", [10_000, 0])
def test_empty_term_matches_every_text(spark, limit):
    left = spark.createDataFrame([("a", "x"), ("b", ""), ("c", None)], "k string, t string")
    right = spark.createDataFrame([("",), ("x",)], "term string")
    got = sorted(tuple(r) for r in contains_join(left, "t", right, "term", max_broadcast_rows=limit).select("k", "term").collect())
    assert got == [("a", ""), ("a", "x"), ("b", "")]


def test_large_lookup_against_brute_force(spark):
    pick = random.Random(3)
    texts = [(str(i), "".join(pick.choices("abcdé ", k=pick.randint(0, 12)))) for i in range(300)]
    terms = [("".join(pick.choices("abcdé ", k=pick.randint(1, 7))),) for _ in range(400)] + [("",), ("ab",), ("ab",)]
    left, right = spark.createDataFrame(texts, "k string, t string"), spark.createDataFrame(terms, "term string")
    got = sorted(tuple(r) for r in contains_join(left, "t", right, "term", max_broadcast_rows=0).select("k", "t", "term").collect())
    assert got == brute_force(texts, terms)


@pytest.mark.parametrize("few_texts", [True, False])
def test_many_rows_are_not_broadcast_to_few_matches(spark, few_texts):
    rows = spark.range(1000).selectExpr("id", "concat('print ', id % 3) as text")
    terms = spark.createDataFrame([("print",), ("2",), (None,)], "term string")
    joined = contains_join(rows, "text", terms, "term", few_texts=few_texts)
    assert "BuildLeft" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1333


def test_unique_records_are_not_searched_for_repeats(spark):
    predictions = spark.createDataFrame([("2001-1", "old lamp", "lamp")], "accession_no_csv string, object_work_type string, prediction_label string")
    lookup = spark.createDataFrame([("lamp", "lamp", "7", 30)] * 2, "object_type string, artefact_type string, regular_cleaning string, conservation_cleaning int")
    schedule = predicted_schedule(predictions, lookup)
    assert schedule.count() == 1
    plan = schedule._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "accession_no_csv" in line]
