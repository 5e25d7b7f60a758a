"""Column functions for cells, keys, names, day counts and ids."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from curio.functions.ids import key_uuid
from curio.functions.text import document_name, is_valid_key, parse_day_count, scrub, sentinel_to_null


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "cell,expected",
    [(" a ?? b ", "a  b"), ("?? a", " a"), ("(?)", "(?)"), ("?", "?"), ("x \r\n", "x \r\n"), (None, None), ("NA", "NA")],
)
def test_scrub(spark, cell, expected):
    assert one(spark, scrub, cell) == expected


@pytest.mark.parametrize("cell,expected", [("NA", None), (" NA ", " NA "), ("na", "na"), ("NA P", "NA P"), ("N/A", "N/A")])
def test_sentinel(spark, cell, expected):
    assert one(spark, sentinel_to_null, cell) == expected


@pytest.mark.parametrize(
    "key,valid",
    [("2014-", True), ("2016-01234 and 2016-01235", True), ("NA", False), ("see note", False),
     ("2016/01234", False), (" 2016-01234", False), ("２０１６-1", False)],
)
def test_valid_key(spark, key, valid):
    assert one(spark, is_valid_key, key) is valid


@pytest.mark.parametrize(
    "key,name",
    [
        ("2016-01234\r\n\r\nCatalogued in X", "2016-01234________Catalogued in X.json"),
        ("2015-00123 ", "2015-00123.json"),
        ("\t2015-1,2\n", "2015-1__2.json"),
        ("a b", "a b.json"),
    ],
)
def test_document_name(spark, key, name):
    assert one(spark, document_name, key) == name


@pytest.mark.parametrize(
    "text,days",
    [("30", 30), ("+7", 7), ("-3", -3), ("monthly", None), ("", None), ("7.5", None), (" 7", None),
     (None, None), ("99999999999", None), ("2147483647", 2147483647)],
)
def test_day_counts(spark, text, days):
    assert one(spark, parse_day_count, text) == days


def test_key_uuid_is_repeatable_and_distinct(spark):
    keys = [f"2014-{i:05d}" for i in range(2000)] + ["2014-00001 ", "NA", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    a = {r.k: r.id for r in df.repartition(7).select("k", key_uuid("k").alias("id")).collect()}
    b = {r.k: r.id for r in df.repartition(3).select("k", key_uuid("k").alias("id")).collect()}
    assert a == b
    assert len(set(a.values())) == len(keys)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", v) for v in a.values())
    other = df.select(key_uuid("k", namespace="other").alias("id")).collect()
    assert not set(a.values()) & {r.id for r in other}
