"""The whole catalogue job: consolidate once, then classify, schedule and export.

Sheet rows are consolidated once and the records are checkpointed to the
shared folder, so the three writers (catalogue report, search documents,
schedule report) and the classifier all read the same records without
re-running the consolidation, and an executor loss never reaches back past
the checkpoint. Each output goes to its own folder as a new published
generation, so a re-run, also after a stop part-way, replaces every output
completely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.functions import documents as docs
from curio.plans import classify as classify_plan
from curio.plans import consolidate as cons
from curio.plans import documents as documents_plan
from curio.plans import exports
from curio.plans import schedule as sched
from curio.schemas import KEY
from curio.session import materialize
from curio.sources.lookup_csv import read_lookup_csv
from curio.sources.sheets import read_sheets
from curio.sources.tables import read_catalog_rows, read_lookup


@dataclass
class IngestOutputs:
    """Where an ingestion run writes: the document folder and the two report folders."""

    documents: str
    catalog_csv: str
    schedule_csv: str


def ingest(
    rows: DataFrame,
    lookup: DataFrame,
    outputs: IngestOutputs,
    as_of: dt.date = sched.DEFAULT_AS_OF,
    now: dt.datetime = docs.DEFAULT_NOW,
    single_file_reports: bool = False,
) -> DataFrame:
    """Run the job and return (output, rows) for 'catalog_csv', 'documents' and 'schedule_csv'."""
    records = materialize(cons.consolidate(rows))
    schedule = write_outputs(records, lookup, outputs, as_of, now, single_file_reports)
    n_records = records.count()
    counts = [("catalog_csv", n_records), ("documents", n_records), ("schedule_csv", schedule.count())]
    return rows.sparkSession.createDataFrame(counts, "output string, rows bigint")


def write_outputs(
    records: DataFrame,
    lookup: DataFrame,
    outputs: IngestOutputs,
    as_of: dt.date = sched.DEFAULT_AS_OF,
    now: dt.datetime = docs.DEFAULT_NOW,
    single_file_reports: bool = False,
) -> DataFrame:
    """Write the reports and documents of checkpointed records; returns the schedule's rows."""
    exports.write_csv_report(
        exports.catalog_report(records), outputs.catalog_csv, "output.csv" if single_file_reports else None
    )
    documents_plan.export_documents(records, outputs.documents, path=outputs.documents, now=now)

    recs = materialize(cons.classifiable(records))
    pairs = materialize(sched.label_pairs(recs, lookup))
    fitted = classify_plan.fit(recs, pairs)
    predictions = classify_plan.predict(fitted.model, recs)
    schedule = materialize(sched.predicted_schedule(predictions, lookup, as_of, with_intervals=True))
    exports.write_csv_report(
        exports.schedule_report(schedule),
        outputs.schedule_csv,
        "output_artefacttype.csv" if single_file_reports else None,
    )
    return schedule


def ingest_sheet_files(
    spark: SparkSession,
    sheets: str,
    lookup: str,
    outputs: IngestOutputs,
    as_of: dt.date = sched.DEFAULT_AS_OF,
    now: dt.datetime = docs.DEFAULT_NOW,
) -> DataFrame:
    """Run the job on a folder of sheet CSV files and a lookup CSV file.

    Returns one row per record: its key, type text and title, the name of its
    document file and its number of lines in the schedule report.
    """
    records = materialize(cons.consolidate_uploaded(read_sheets(spark, sheets)))
    schedule = write_outputs(records, materialize(read_lookup_csv(spark, lookup)), outputs, as_of, now)
    shown = {c: F.col(c) for c in ("object_work_type", "title_text")}
    named = documents_plan.unique_file_names(records, extra=shown).withColumnRenamed("id", KEY)
    lines = schedule.groupBy(KEY).agg(F.count("*").alias("schedule_lines"))
    return named.join(lines, on=KEY, how="left").select(
        KEY, *shown, "file_name", F.coalesce("schedule_lines", F.lit(0)).cast("long").alias("schedule_lines")
    )


def run_ingest(
    spark: SparkSession,
    input_dir: str,
    documents: str,
    catalog_csv: str,
    schedule_csv: str,
    as_of: dt.date = sched.DEFAULT_AS_OF,
    now: dt.datetime = docs.DEFAULT_NOW,
    single_file_reports: bool = False,
) -> DataFrame:
    """Run the job on the sheet rows and lookup landed under ``input_dir``.

    Sheet rows are read with the fixed 50-column all-string layout.
    """
    return ingest(
        read_catalog_rows(spark, input_dir),
        read_lookup(spark, input_dir),
        IngestOutputs(documents=documents, catalog_csv=catalog_csv, schedule_csv=schedule_csv),
        as_of=as_of,
        now=now,
        single_file_reports=single_file_reports,
    )
