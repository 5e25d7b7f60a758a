"""Per-object environment summaries against a pandas brute force."""

from __future__ import annotations

import pandas as pd
import pytest

from curio import queries as q
from curio.sources.tables import read_table


def test_object_conditions_match_pandas(spark, odd_tables):
    got = q.object_conditions(spark, odd_tables).toPandas().set_index("accession_no_csv").sort_index()
    readings = read_table(spark, odd_tables, "condition_readings").toPandas().drop_duplicates("reading_id")
    ok = readings["features"].map(lambda v: v is not None and len(v) == 4 and all(x is not None for x in v))
    readings = readings[ok & readings["accession_no"].notna()]
    keys = set(q.consolidate_catalog(spark, odd_tables).toPandas()["accession_no_csv"])
    readings = readings[readings["accession_no"].isin(keys)]
    temp = readings["features"].map(lambda v: v[0])
    expected = pd.DataFrame({"k": readings["accession_no"], "t": temp}).groupby("k")["t"].agg(["count", "mean", "max"])
    assert sorted(got.index) == sorted(expected.index)
    assert (got["readings"] == expected["count"].reindex(got.index)).all()
    assert got["avg_temperature"].tolist() == pytest.approx(expected["mean"].reindex(got.index).tolist())
    assert got["max_temperature"].tolist() == pytest.approx(expected["max"].reindex(got.index).tolist())
