"""The records table reaches the one-shot consolidation for any increments, repeats and resumes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curio.plans.consolidate import consolidate
from curio.plans.incremental import RecordsTable, consolidate_incrementally
from curio.session import list_dir, new_work_dir
from curio.sources.tables import read_catalog_rows
from tests.conftest import rows_of


def test_increments_in_any_order_equal_consolidation(spark, odd_tables):
    rows = read_catalog_rows(spark, odd_tables)
    expected = rows_of(consolidate(rows))
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    assert rows_of(consolidate_incrementally(rows, table, n_increments=3)) == expected

    files = [r.sheet_file for r in rows.select("sheet_file").distinct().orderBy(F.desc("sheet_file")).collect()]
    backwards = RecordsTable(spark, new_work_dir(spark, "records-test"))
    for f in files:
        backwards.apply(rows.where(F.col("sheet_file") == f))
    assert rows_of(backwards.records()) == expected


def test_later_files_join_the_table(spark, small_tables):
    rows = read_catalog_rows(spark, small_tables)
    files = sorted(r.sheet_file for r in rows.select("sheet_file").distinct().collect())
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    consolidate_incrementally(rows.where(F.col("sheet_file") == files[0]), table)
    assert rows_of(consolidate_incrementally(rows, table)) == rows_of(consolidate(rows))
    assert not table.apply(rows)
    assert table.applied_files().count() == len(files)


def test_resume_after_stops(spark, small_tables):
    rows = read_catalog_rows(spark, small_tables)
    files = sorted(r.sheet_file for r in rows.select("sheet_file").distinct().collect())
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    assert table.apply(rows.where(F.col("sheet_file") == files[0]))
    # Stops after an increment's data, and while its commit entry is written.
    rest = rows.where(F.col("sheet_file") != files[0])
    rest.limit(3).write.parquet(f"{table.root}/increments/00000001-stopped")
    rest.limit(3).write.parquet(f"{table.root}/_commits/00000001-stopped/_temporary/0")
    assert table.apply(rest)
    table.compact()
    assert rows_of(table.records()) == rows_of(consolidate(rows))
    assert rows_of(RecordsTable(spark, table.root).records()) == rows_of(consolidate(rows))


def test_a_file_in_two_parts_is_an_error(spark, small_tables):
    rows = read_catalog_rows(spark, small_tables)
    name = rows.groupBy("sheet_file").count().orderBy(F.desc("count")).first().sheet_file
    one = rows.where(F.col("sheet_file") == name)
    middle = one.selectExpr("percentile_approx(row_idx, 0.5)").first()[0]
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    table.apply(one.where(F.col("row_idx") <= middle))
    for part in (one.where(F.col("row_idx") > middle), one):
        with pytest.raises(ValueError, match="withdraw it and apply it whole"):
            table.apply(part)
    table.withdraw(name)
    assert table.records().isEmpty() and table.apply(one)
    assert rows_of(table.records()) == rows_of(consolidate(one))


def test_withdrawing_a_file(spark, odd_tables):
    rows = read_catalog_rows(spark, odd_tables)
    everything = consolidate(rows)
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    consolidate_incrementally(rows, table, n_increments=2)
    table.compact()
    name = rows.groupBy("sheet_file").count().orderBy(F.desc("count"), "sheet_file").first().sheet_file
    changes = table.withdraw(name)
    rest = consolidate(rows.where(F.col("sheet_file") != name))
    assert rows_of(table.records()) == rows_of(rest)
    # The changes turn the earlier records into the later ones.
    untouched = everything.join(changes.select("accession_no_csv"), "accession_no_csv", "left_anti").select(everything.columns)
    assert rows_of(untouched.union(changes.where("change = 'changed'").drop("change"))) == rows_of(rest)
    assert changes.drop("change").intersect(everything).isEmpty() and not changes.isEmpty()
    removed = changes.where("change = 'removed'").join(rest, "accession_no_csv", "left_semi")
    assert removed.isEmpty()
    assert table.withdraw(name).isEmpty() and table.withdraw("no such file").isEmpty()
    assert table.apply(rows)
    assert rows_of(table.records()) == rows_of(everything)


def test_an_increment_is_written_once(spark, small_tables):
    table = RecordsTable(spark, new_work_dir(spark, "records-test"))
    assert table.apply(read_catalog_rows(spark, small_tables))
    assert set(list_dir(spark, table.root)) == {"_commits", "files"}


def test_an_increment_moves_its_own_rows_once(spark, small_tables, monkeypatch):
    plans = []
    monkeypatch.setattr(RecordsTable, "_write", lambda self, name, by_file, *_: plans.append(by_file._jdf.queryExecution().executedPlan().toString()))
    RecordsTable(spark, new_work_dir(spark, "records-test")).apply(read_catalog_rows(spark, small_tables))
    picked = [line for line in plans[0].splitlines() if "LeftSemi" in line]
    assert picked and all("BroadcastHashJoin" in line for line in picked)
    assert not [line for line in plans[0].splitlines() if "Exchange hashpartitioning(accession_no_csv" in line]
