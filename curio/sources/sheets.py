"""Read catalogue sheet CSV files exactly as written.

A sheet file has a header line, then one record per sheet row. Fields are
comma-separated; a field in double quotes may hold commas, line breaks and
doubled quotes; a backslash is an ordinary character. Records end at the
file's line ending (LF or CR LF) outside quotes.

Spark's CSV reader keeps line breaks inside quotes as they are only when it
is told the line ending, and a folder may mix both kinds. So the header
lines are looked at first, and the files of each kind are read with their
own line ending. Fields bind by position: missing trailing fields are null,
extra fields are dropped, and empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curio.schemas import SHEET_COLUMNS, SHEET_SCHEMA
from curio.session import materialize

# CR LF files up to which they are named in the query; beyond, every file is read and joined to its ending.
NAMED_FILES = 1000

# Holds a record as written when its field count differs from the layout.
_MALFORMED = "_malformed"


def _line_endings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(_file, _crlf) of every file under ``path``: whether its header line ends in CR LF."""
    lines = spark.read.text(path, lineSep="\n").where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").endswith("\r").alias("crlf"),
    )
    return materialize(lines.groupBy("_file").agg(F.min_by("crlf", "at").alias("_crlf")))


def _field_count(record: Column) -> Column:
    """Fields of a record as written: its commas outside quoted fields, and one."""
    without_doubled = F.replace(record, F.lit('""'), F.lit(""))
    unquoted = F.regexp_replace(without_doubled, r'(^[\r\n]*|,)"[^"]*"', "$1")
    return (F.regexp_count(unquoted, F.lit(",")) + 1).cast("int")


def read_sheet_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every data record under ``path``: sheet_file, 1-based record_no, n_fields as written, the 50 sheet columns, file_path."""
    schema = T.StructType([*SHEET_SCHEMA.fields, T.StructField(_MALFORMED, T.StringType())])
    endings = _line_endings(spark, path)
    # While the CR LF files are few, naming them lets Spark skip the other files unread.
    named = [r[0] for r in endings.where("_crlf").select("_file").limit(NAMED_FILES + 1).collect()]

    def read(line_sep: str, crlf: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(
            header=True,
            multiLine=True,
            lineSep=line_sep,
            quote='"',
            escape='"',
            columnNameOfCorruptRecord=_MALFORMED,
            columnPruning=False,  # else a record's field count is checked against the selected columns only
        )
        found = reader.csv(path)
        if len(named) <= NAMED_FILES:
            among = F.col("_metadata.file_path").isin(named)
            found = found.where(among if crlf else ~among)
        found = found.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_name").alias("sheet_file"),
            F.monotonically_increasing_id().alias("_at"),
            "*",
        )
        if len(named) > NAMED_FILES:
            found = found.join(endings.where("_crlf" if crlf else "not _crlf"), "_file", "left_semi")
        return found

    records = read("\n", False).unionByName(read("\r\n", True))
    n_fields = F.when(F.col(_MALFORMED).isNull(), len(SHEET_COLUMNS)).otherwise(_field_count(F.col(_MALFORMED)))
    # Spark refuses a query that reads the malformed text alone, so the order, settled by _at, names a column too.
    in_file = Window.partitionBy("_file").orderBy("_at", SHEET_COLUMNS[0])
    record_no = F.row_number().over(in_file).cast("long").alias("record_no")
    return records.select("sheet_file", record_no, n_fields.alias("n_fields"), *SHEET_COLUMNS, F.col("_file").alias("file_path"))


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Sheet files under ``path`` as (sheet_file, record_no, the 50 sheet columns)."""
    return read_sheet_records(spark, path).drop("n_fields", "file_path")


def bad_records(records: DataFrame, expected_fields: int = len(SHEET_COLUMNS)) -> DataFrame:
    """Records whose field count differs from the layout, with their file and position."""
    return records.where(F.col("n_fields") != expected_fields).select("sheet_file", "record_no", "n_fields")
