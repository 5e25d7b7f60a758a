"""Streaming jobs: per-batch word counts and the records upsert survive restarts exactly."""

from __future__ import annotations
from curio.operators.words import word_counts
from curio.plans.consolidate import consolidate
from curio.plans.incremental import RecordsTable
from curio.session import new_work_dir
from curio.sources.tables import read_catalog_rows, read_table
from curio.streaming.upsert import start_records_upsert
from curio.streaming.word_count import read_batch_counts, start_stream_word_counts, total_counts
from tests.conftest import rows_of


def test_word_count_stream_restart(spark, small_tables):
    lines = read_table(spark, small_tables, "text_lines")
    landing = new_work_dir(spark, "lines-landing")
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    halves[0].repartition(3).write.parquet(landing)
    out, ckpt = new_work_dir(spark, "wc-out"), new_work_dir(spark, "wc-ckpt")

    def run():
        landed = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        streams = {name: landed.where(landed.stream == name) for name in ("desk", "field")}
        for q in start_stream_word_counts(streams, out, ckpt, available_now=True):
            q.awaitTermination()

    run()
    first = read_batch_counts(spark, out)
    assert first.select("batch_id").distinct().count() >= 2
    halves[1].repartition(2).write.mode("append").parquet(landing)
    run()
    run()
    got = total_counts(read_batch_counts(spark, out))
    assert rows_of(got) == rows_of(word_counts(lines, "value", ["stream"]).select("stream", "word", "count"))


def test_word_counts_of_plain_text_files(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.txt").write_text("one two\n\ntwo  one ")
    lines = {"notes": spark.readStream.text(str(tmp_path / "lines"))}

    def run():
        for q in start_stream_word_counts(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True):
            q.awaitTermination()
        return {r.word: r["count"] for r in total_counts(read_batch_counts(spark, str(tmp_path / "out"))).collect()}

    assert run() == {"one": 2, "two": 2, "": 2}
    (tmp_path / "lines" / "b.txt").write_text("two\n")
    assert run() == {"one": 2, "two": 3, "": 2}


def test_records_upsert_stream_restart(spark, small_tables):
    rows = read_catalog_rows(spark, small_tables)
    files = sorted(r.sheet_file for r in rows.select("sheet_file").distinct().collect())
    landing = new_work_dir(spark, "rows-landing")
    rows.where(rows.sheet_file == files[0]).write.parquet(landing)
    table_root, ckpt = new_work_dir(spark, "table"), new_work_dir(spark, "upsert-ckpt")
    start_records_upsert(spark, landing, rows.schema, table_root, ckpt, available_now=True).awaitTermination()
    rows.where(rows.sheet_file != files[0]).repartition(2, "sheet_file").write.mode("append").parquet(landing)
    start_records_upsert(spark, landing, rows.schema, table_root, ckpt, available_now=True).awaitTermination()
    start_records_upsert(spark, landing, rows.schema, table_root, ckpt, available_now=True).awaitTermination()
    assert rows_of(RecordsTable(spark, table_root).records()) == rows_of(consolidate(rows))
    # A fresh checkpoint on the same table repeats nothing and loses nothing.
    start_records_upsert(spark, landing, rows.schema, table_root, new_work_dir(spark, "upsert-ckpt"), available_now=True).awaitTermination()
    assert rows_of(RecordsTable(spark, table_root).records()) == rows_of(consolidate(rows))
