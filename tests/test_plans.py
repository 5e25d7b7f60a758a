"""Plan checks: the row-sized work never funnels into one partition or leaves the JVM."""

from __future__ import annotations

import re

import pytest

from curio import queries as q


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filter_is_pushed_below_the_merge(spark, small_tables):
    plan = physical_plan(q.consolidate_catalog(spark, small_tables))
    agg_at = plan.find("ObjectHashAggregate")
    assert "RLIKE" in plan[agg_at:]


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = q.forward_fill(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    read = [set(re.findall(r"(\w+):", fields)) for fields in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    assert read and all(columns <= {"row_idx", "accession_no_csv"} for columns in read)
    assert "image" not in plan


@pytest.mark.parametrize("job", [q.surrogate_id, q.document_name_query, q.object_conditions], ids=lambda f: f.__name__)
def test_key_only_jobs_skip_the_value_merge(spark, small_tables, job):
    plan = physical_plan(job(spark, small_tables))
    assert "collect_set" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "catalog_rows" in line]
    assert scans and all("title_text" not in line for line in scans)
