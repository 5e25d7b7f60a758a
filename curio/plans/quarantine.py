"""Set aside what consolidation cannot turn into a catalogue record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.text import is_valid_key
from curio.plans.consolidate import merge_records
from curio.schemas import KEY


def invalid_key_records(rows: DataFrame) -> DataFrame:
    """Merged records whose key is not an accession number, with all merged columns.

    ``sheet_rows`` counts the sheet rows merged into each record, continuation
    rows included. Every merged key lands either here or among the
    consolidated records, never both.
    """
    merged = merge_records(rows, count_col="sheet_rows")
    return merged.where(~is_valid_key(KEY) | F.col(KEY).isNull())
