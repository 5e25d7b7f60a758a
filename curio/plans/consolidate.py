"""Consolidate ordered sheet rows into one clean record per accession number.

A record starts at a row with a key and continues over the following rows
whose key is null. Consolidation fills each row's key from the record's
first row, merges all rows of a key (wherever they occur, across files) and
finally turns the 'NA' placeholder into null and keeps valid keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions.text import is_valid_key, quote_name, scrub_sql, sentinel_to_null_sql, strip_outer_control
from curio.operators.fill import BUCKET_COL, DEFAULT_BUCKET_SIZE, forward_fill
from curio.operators.merge import merge_first_seen, merge_sorted
from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS

FILE_COL = "sheet_file"
ORDER_COL = "row_idx"


def fill_keys(
    rows: DataFrame,
    scope: str = "file",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    keep_bucket: bool = False,
) -> DataFrame:
    """Give every row its record's key.

    ``scope="file"`` fills within each sheet file, so a file's leading
    continuation rows (orphans of a record begun in another file) stay null.
    ``scope="global"`` treats all rows as one sequence in ``row_idx`` order,
    as a single concatenated sheet would be read.
    """
    if scope not in ("file", "global"):
        raise ValueError("scope must be 'file' or 'global'")
    groups = [FILE_COL] if scope == "file" else []
    return forward_fill(rows, KEY, ORDER_COL, groups, bucket_size=bucket_size, keep_bucket=keep_bucket)


def orphan_rows(rows: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Rows that come before the first keyed row of their file and so belong to no record."""
    filled = fill_keys(rows.select(ORDER_COL, FILE_COL, "line_no", KEY), "file", bucket_size)
    return filled.where(F.col(KEY).isNull()).select(ORDER_COL, FILE_COL, "line_no")


def _rewrite(df: DataFrame, columns, to_sql) -> DataFrame:
    """Replace the given columns by SQL expressions of themselves, in one projection."""
    chosen = set(columns)
    return df.selectExpr(*[f"{to_sql(c)} AS {quote_name(c)}" if c in chosen else quote_name(c) for c in df.columns])


def scrub_rows(rows: DataFrame) -> DataFrame:
    """Clean every value cell (not the key) of the sheet rows."""
    return _rewrite(rows, VALUE_COLUMNS, scrub_sql)


def nulls_for_sentinel(df: DataFrame, columns=SHEET_COLUMNS) -> DataFrame:
    """Turn values exactly equal to 'NA' into null in the given columns."""
    return _rewrite(df, columns, sentinel_to_null_sql)


def merge_records(
    rows: DataFrame,
    scope: str = "file",
    order: str = "sorted",
    trim_keys: bool = False,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    count_col: str | None = None,
    as_sets: bool = False,
    by_file: bool = False,
) -> DataFrame:
    """One merged record per distinct filled key, before any 'NA' step or key filter.

    ``order="sorted"`` joins each column's distinct cleaned values in
    code-point order; ``order="first_seen"`` in order of first appearance.
    ``trim_keys`` strips outer whitespace and control characters from the
    filled key, so keys differing only there merge. ``as_sets`` keeps each
    column as the array of distinct cleaned values, the mergeable form.
    ``by_file`` keeps sheet files apart, with the file's name: one row per key and
    stretch of a file, merged where the fill left the rows, without another shuffle.
    """
    if order not in ("sorted", "first_seen"):
        raise ValueError("order must be 'sorted' or 'first_seen'")
    needed = rows.select(ORDER_COL, FILE_COL, *SHEET_COLUMNS)
    filled = fill_keys(needed, scope, bucket_size, keep_bucket=by_file).where(F.col(KEY).isNotNull())
    if trim_keys:
        filled = filled.withColumn(KEY, strip_outer_control(KEY))
    if order == "sorted":
        merged = merge_sorted(filled, KEY, VALUE_COLUMNS, count_col=count_col, render=not as_sets, group_cols=[FILE_COL, BUCKET_COL] if by_file else [])
    else:
        if count_col or as_sets or by_file:
            raise ValueError("count_col, as_sets and by_file are only offered with order='sorted'")
        merged = merge_first_seen(filled, KEY, VALUE_COLUMNS, ORDER_COL)
    return merged.select(*SHEET_COLUMNS, *([FILE_COL] if by_file else []), *([count_col] if count_col else []))


def finalize_records(merged: DataFrame) -> DataFrame:
    """Keep valid accession numbers and turn 'NA' values into null."""
    return nulls_for_sentinel(merged.where(is_valid_key(KEY)))


def consolidate(
    rows: DataFrame,
    scope: str = "file",
    trim_keys: bool = False,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Sheet rows to one clean record per valid accession number (the 50 sheet columns)."""
    return finalize_records(merge_records(rows, scope=scope, trim_keys=trim_keys, bucket_size=bucket_size))


def classifiable(records: DataFrame) -> DataFrame:
    """Consolidated records with a type text to classify: neither null nor ''."""
    return records.where(F.col("object_work_type") != "").select(KEY, "object_work_type")


def consolidate_uploaded(records: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Consolidate parsed sheet files, (sheet_file, record_no, 50 columns), in file and record order."""
    rows = records.select(FILE_COL, F.col("record_no").alias(ORDER_COL), *SHEET_COLUMNS)
    return consolidate(rows, scope="file", bucket_size=bucket_size)
