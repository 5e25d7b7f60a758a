"""Consolidation of random sheets equals a plain-Python consolidation of the same rows."""

from __future__ import annotations

import random
import re

import pytest

from curio.plans.consolidate import consolidate
from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS

# Made-up cell and key vocabularies with the sheet's troublesome forms.
CELLS = [None, None, "NA", "a", "b", " a ", "a ?? b", "???", "?", "(?)", "B", "é", "x\r\n", "", "  "]
KEYS = [None, None, None, "2014-00001", "2014-00001 ", "2015-00002", "NA", "see note", "2016-", " 2016-1", "2016/1"]
USED = ["object_work_type", "title_text", "shape", "context_24"]


def python_consolidate(rows):
    """Fill keys per file in row order, merge per exact key, then 'NA' to null and keep valid keys."""
    last, merged = {}, {}
    for idx, file, key, cells in sorted(rows, key=lambda r: r[0]):
        if key is not None:
            last[file] = key
        filled = last.get(file)
        if filled is None:
            continue
        record = merged.setdefault(filled, {c: set() for c in VALUE_COLUMNS})
        for c, v in cells.items():
            if v is not None:
                record[c].add(re.sub(r"\?{2,}", "", v.strip(" ")))
    out = {}
    for key, record in merged.items():
        if not re.match(r"[0-9]{4}-", key):
            continue
        values = {c: " ".join(sorted(vs)).strip(" ") for c, vs in record.items()}
        out[key] = {c: (None if v == "NA" else v) for c, v in values.items()}
    return out


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_random_sheets(spark, seed):
    rnd = random.Random(seed)
    rows, idx = [], 0
    for f in range(rnd.randint(1, 4)):
        for _ in range(rnd.randint(0, 60)):
            idx += rnd.choice([1, 1, 3])
            rows.append((idx, f"f{f}.csv", rnd.choice(KEYS), {c: rnd.choice(CELLS) for c in USED}))
    schema = "row_idx long, sheet_file string, " + ", ".join(f"{c} string" for c in SHEET_COLUMNS)
    data = [(i, f, *[k if c == KEY else cells.get(c) for c in SHEET_COLUMNS]) for i, f, k, cells in rows]
    df = spark.createDataFrame(data, schema).repartition(3)
    expected = python_consolidate(rows)
    for bucket in [1 << 14, 5]:
        got = {r[KEY]: r.asDict() for r in consolidate(df, bucket_size=bucket).collect()}
        assert sorted(got) == sorted(expected)
        for key, values in expected.items():
            assert {c: got[key][c] for c in VALUE_COLUMNS} == values, key
