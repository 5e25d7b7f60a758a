"""Read a CSV file with inferred column types, fill text nulls, write plain CSV.

Inference reads the data once to pick each column's type, so this path
suits exploratory loads; production reads declare their schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True, quote='"', escape='"', multiLine=True)


def fill_text_nulls(df: DataFrame) -> DataFrame:
    """Replace null in every text column with ''; other columns are untouched."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill("", subset=text_cols)


def write_plain_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as plain CSV: no header, default options."""
    df.write.csv(folder)
