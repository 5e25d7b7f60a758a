"""CSV reports of the catalogue and of the cleaning schedule.

Each report is written as CSV with a header into its own folder, as a new
generation that is published once complete. Quotes are doubled, outer
spaces and line breaks inside values are kept, and dates are yyyy-MM-dd.
Reading a report back with a header, quote and escape '"' and multi-line
cells returns the rows written, except that '' reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curio.functions.ids import DEFAULT_NAMESPACE, key_uuid
from curio.plans.schedule import POLICY_COLUMNS
from curio.schemas import KEY
from curio.session import list_dir
from curio.sinks import generations

CATALOG_REPORT_COLUMNS = ["id", KEY, "object_work_type", "title_text"]
SCHEDULE_REPORT_COLUMNS = [
    "id",
    KEY,
    "object_work_type",
    "artefact_type",
    "next_reg_cleaning_on",
    "next_conservation_cleaning_on",
]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def catalog_report(records: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row per record: a repeatable surrogate id, the key, the type text and the title."""
    return records.select(key_uuid(KEY, namespace=namespace).alias("id"), KEY, "object_work_type", "title_text")


def schedule_report(schedule: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row per scheduled record and category, with an id derived from the whole row.

    Policies whose intervals can't be read give equal dates. Where the schedule
    still has the intervals as written, they are part of the id.
    """
    cols = SCHEDULE_REPORT_COLUMNS[1:]
    written = [c for c in POLICY_COLUMNS if c in schedule.columns and c not in cols]
    return schedule.select(key_uuid(*cols, *written, namespace=namespace).alias("id"), *cols)


def write_csv_report(df: DataFrame, root: str, single_file: str | None = None) -> str:
    """Write ``df`` as a CSV report generation of ``root`` and publish it; returns its folder.

    ``single_file`` (such as ``output.csv``) writes one file of that name,
    through one task: meant for reports a person opens.
    """
    spark = df.sparkSession
    gen, folder = generations.new_generation(root)
    if single_file:
        df.coalesce(1).write.options(**CSV_OPTIONS).csv(folder)
        _rename_single_part(spark, folder, single_file)
    else:
        df.write.options(**CSV_OPTIONS).csv(folder)
    generations.publish(spark, root, gen)
    return folder


def _rename_single_part(spark: SparkSession, folder: str, name: str) -> None:
    parts = [p for p in list_dir(spark, folder) if p.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(f"{folder}/{parts[0]}")
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")):
        raise RuntimeError(f"could not name the report {name}")


def read_csv_report(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Read a report folder back with the options it was written with."""
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": "true"})
    if schema:
        reader = reader.schema(schema)
    return reader.csv(folder)


SCHEDULE_REPORT_SCHEMA = (
    "id string, accession_no_csv string, object_work_type string, artefact_type string, "
    "next_reg_cleaning_on date, next_conservation_cleaning_on date"
)
CATALOG_REPORT_SCHEMA = "id string, accession_no_csv string, object_work_type string, title_text string"
