"""Read the landed catalogue tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curio.schemas import CATALOG_ROWS_SCHEMA, LOOKUP_SCHEMA


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed sheet rows with the fixed 50-column all-string layout (no inference)."""
    cols = [f.name for f in CATALOG_ROWS_SCHEMA.fields]
    return read_table(spark, base_dir, "catalog_rows").select(*cols)


def read_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The object-type lookup with its four declared columns."""
    return read_table(spark, base_dir, "type_lookup").select(*[f.name for f in LOOKUP_SCHEMA.fields])
