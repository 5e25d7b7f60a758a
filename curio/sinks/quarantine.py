"""Quarantine tables: rows set aside for curators, kept with everything needed to fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a Parquet quarantine table in ``folder`` and return the table as written."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
