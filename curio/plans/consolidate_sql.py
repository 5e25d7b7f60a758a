"""Reference SQL (DuckDB dialect) stating what the consolidation jobs return.

Each constant reads the landed tables as views under their own names
(``catalog_rows``) and computes, with a plain single-node plan, what the
Spark job of the same name computes. Tests compare the two.
"""

from __future__ import annotations

from curio.schemas import KEY, SHEET_COLUMNS, VALUE_COLUMNS


def _scrub(c: str) -> str:
    return f"regexp_replace(trim({c}, ' '), '\\?{{2,}}', '', 'g')"


def _filled(scope: str, trim_keys: bool = False) -> str:
    part = "PARTITION BY sheet_file " if scope == "file" else ""
    fill = (
        f"last_value({KEY} IGNORE NULLS) OVER ({part}ORDER BY row_idx "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    if trim_keys:
        fill = f"regexp_replace({fill}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    cols = ", ".join(VALUE_COLUMNS)
    return f"SELECT row_idx, {fill} AS fkey, {cols} FROM catalog_rows"


def _merged(scope: str, trim_keys: bool = False) -> str:
    aggs = ",\n  ".join(
        f"coalesce(trim(array_to_string(list_sort(list(DISTINCT {_scrub(c)}) FILTER (WHERE {c} IS NOT NULL)), ' '), ' '), '') AS {c}"
        for c in VALUE_COLUMNS
    )
    return (
        f"SELECT fkey AS {KEY},\n  {aggs}\nFROM ({_filled(scope, trim_keys)}) f\n"
        "WHERE fkey IS NOT NULL GROUP BY fkey"
    )


def _consolidated(scope: str, trim_keys: bool = False) -> str:
    cols = ", ".join(f"nullif({c}, 'NA') AS {c}" for c in SHEET_COLUMNS)
    return f"SELECT {cols}\nFROM ({_merged(scope, trim_keys)}) m\nWHERE regexp_matches({KEY}, '^[0-9]{{4}}-')"


CONSOLIDATED_RECORDS_SQL = _consolidated("file")
CONSOLIDATED_RECORDS_GLOBAL_ORDER_SQL = _consolidated("global")
CONSOLIDATED_RECORDS_TRIMMED_KEYS_SQL = _consolidated("file", trim_keys=True)
MERGED_RECORDS_SQL = _merged("file")

FILLED_KEYS_GLOBAL_SQL = (
    f"SELECT row_idx, last_value({KEY} IGNORE NULLS) OVER (ORDER BY row_idx "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {KEY} FROM catalog_rows"
)
FILLED_KEYS_PER_FILE_SQL = (
    f"SELECT row_idx, sheet_file, last_value({KEY} IGNORE NULLS) OVER (PARTITION BY sheet_file "
    f"ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {KEY} FROM catalog_rows"
)
ORPHAN_ROWS_SQL = (
    "SELECT row_idx, sheet_file, line_no FROM (SELECT row_idx, sheet_file, line_no, "
    f"last_value({KEY} IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY row_idx "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM catalog_rows) WHERE k IS NULL"
)


def _first_seen() -> str:
    scrubbed = ", ".join(f"{_scrub(c)} AS {c}" for c in VALUE_COLUMNS)
    pivots = ",\n  ".join(
        f"coalesce(max(txt) FILTER (WHERE col = '{c}'), '') AS {c}" for c in VALUE_COLUMNS
    )
    return f"""
WITH filled AS ({_filled("file")}),
cells AS (
  UNPIVOT (SELECT fkey, row_idx, {scrubbed} FROM filled WHERE fkey IS NOT NULL)
  ON {", ".join(VALUE_COLUMNS)} INTO NAME col VALUE v
),
firsts AS (SELECT fkey, col, v, min(row_idx) AS o FROM cells GROUP BY fkey, col, v),
texts AS (SELECT fkey, col, trim(string_agg(v, ' ' ORDER BY o), ' ') AS txt FROM firsts GROUP BY fkey, col),
keys AS (SELECT DISTINCT fkey FROM filled WHERE fkey IS NOT NULL)
SELECT k.fkey AS {KEY},
  {pivots}
FROM keys k LEFT JOIN texts t ON t.fkey = k.fkey
GROUP BY k.fkey
"""


MERGED_RECORDS_FIRST_SEEN_SQL = _first_seen()

SCRUBBED_ROWS_SQL = (
    f"SELECT row_idx, sheet_file, line_no, loaded_at, {KEY}, "
    + ", ".join(f"{_scrub(c)} AS {c}" for c in VALUE_COLUMNS)
    + " FROM catalog_rows"
)
SENTINEL_NULLED_ROWS_SQL = (
    "SELECT row_idx, sheet_file, line_no, loaded_at, "
    + ", ".join(f"nullif({c}, 'NA') AS {c}" for c in SHEET_COLUMNS)
    + " FROM catalog_rows"
)
NULL_FILLED_ROWS_SQL = (
    "SELECT row_idx, sheet_file, line_no, loaded_at, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in SHEET_COLUMNS)
    + " FROM catalog_rows"
)
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM catalog_rows"
KEY_VALIDITY_SQL = (
    f"SELECT {KEY}, count(*) AS key_rows, regexp_matches({KEY}, '^[0-9]{{4}}-') AS valid "
    f"FROM catalog_rows WHERE {KEY} IS NOT NULL GROUP BY {KEY}"
)
CLASSIFIABLE_RECORDS_SQL = (
    f"SELECT {KEY}, object_work_type FROM ({CONSOLIDATED_RECORDS_SQL}) r WHERE object_work_type <> ''"
)
TYPE_FREQUENCY_SQL = (
    f"SELECT object_work_type, count(*) AS count FROM ({CLASSIFIABLE_RECORDS_SQL}) c GROUP BY object_work_type"
)
TOP_TYPES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, object_work_type) AS INTEGER) AS rank, "
    f"object_work_type, count FROM ({TYPE_FREQUENCY_SQL}) t ORDER BY count DESC, object_work_type LIMIT 50"
)
LATEST_RECORDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {KEY} DESC) AS INTEGER) AS rank, {KEY}, object_work_type, title_text "
    f"FROM ({CONSOLIDATED_RECORDS_SQL}) r ORDER BY {KEY} DESC LIMIT 100"
)
DOCUMENT_NAMES_SQL = (
    f"SELECT {KEY}, regexp_replace(regexp_replace({KEY}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
    f"'[\\r\\n,]', '__', 'g') || '.json' AS file_name FROM ({CONSOLIDATED_RECORDS_SQL}) r"
)
DOCUMENT_NAME_COLLISIONS_SQL = (
    f"SELECT file_name, count(*) AS n_keys, list_sort(list({KEY})) AS keys FROM ({DOCUMENT_NAMES_SQL}) d "
    "GROUP BY file_name HAVING count(*) >= 2"
)
INVALID_KEY_QUARANTINE_SQL = f"""
WITH filled AS ({_filled("file")})
SELECT fkey AS {KEY}, count(*) AS sheet_rows FROM filled
WHERE fkey IS NOT NULL AND NOT regexp_matches(fkey, '^[0-9]{{4}}-') GROUP BY fkey
"""
REDELIVERED_RECORDS_SQL = f"""
WITH filled AS (
  SELECT sheet_file, loaded_at, title_text,
    last_value({KEY} IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY row_idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fkey
  FROM catalog_rows
)
SELECT fkey AS {KEY}, count(DISTINCT sheet_file) AS n_files, list_sort(list(DISTINCT sheet_file)) AS sheet_files,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT {_scrub("title_text")}) AS n_titles
FROM filled WHERE fkey IS NOT NULL AND regexp_matches(fkey, '^[0-9]{{4}}-')
GROUP BY fkey HAVING count(DISTINCT sheet_file) >= 2
"""
SHEET_FILE_SUMMARY_SQL = f"""
WITH filled AS (
  SELECT sheet_file, loaded_at, {KEY},
    last_value({KEY} IGNORE NULLS) OVER (PARTITION BY sheet_file ORDER BY row_idx
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fkey
  FROM catalog_rows
)
SELECT sheet_file, loaded_at, count(*) AS rows, count({KEY}) AS keyed_rows,
  count(*) FILTER (WHERE {KEY} IS NULL AND fkey IS NOT NULL) AS continuation_rows,
  count(*) FILTER (WHERE fkey IS NULL) AS orphan_rows,
  count(DISTINCT fkey) AS records,
  count(DISTINCT fkey) FILTER (WHERE NOT regexp_matches(fkey, '^[0-9]{{4}}-')) AS invalid_records
FROM filled GROUP BY sheet_file, loaded_at
"""


def _record_history() -> str:
    """Consolidates each record anew at every time one of its files landed, then drops unchanged states."""
    aggs = ", ".join(
        f"coalesce(trim(array_to_string(list_sort(list(DISTINCT {_scrub(c)}) FILTER (WHERE {c} IS NOT NULL)), ' '), ' '), '') AS {c}"
        for c in VALUE_COLUMNS
    )
    values = ", ".join(f"nullif({c}, 'NA') AS {c}" for c in VALUE_COLUMNS)
    filled = _filled("file").replace("SELECT row_idx,", "SELECT loaded_at,")
    return f"""
WITH filled AS ({filled}),
times AS (SELECT DISTINCT fkey AS {KEY}, loaded_at AS valid_from FROM filled WHERE regexp_matches(fkey, '^[0-9]{{4}}-')),
states AS (
  SELECT {KEY}, valid_from, {aggs} FROM times JOIN filled ON fkey = {KEY} AND loaded_at <= valid_from GROUP BY {KEY}, valid_from
),
changes AS (
  SELECT * FROM (SELECT *, row({", ".join(VALUE_COLUMNS)}) AS state FROM states)
  QUALIFY lag(state) OVER (PARTITION BY {KEY} ORDER BY valid_from) IS DISTINCT FROM state
)
SELECT valid_from, lead(valid_from) OVER (PARTITION BY {KEY} ORDER BY valid_from) AS valid_to, {KEY}, {values} FROM changes
"""


RECORD_HISTORY_SQL = _record_history()


def _traced_values() -> str:
    scrubbed = ", ".join(f"{_scrub(c)} AS {c}" for c in VALUE_COLUMNS)
    return f"""
WITH filled AS (
  SELECT row_idx, sheet_file, line_no, loaded_at, last_value({KEY} IGNORE NULLS) OVER (
    PARTITION BY sheet_file ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fkey, {scrubbed}
  FROM catalog_rows
),
cells AS (UNPIVOT filled ON {", ".join(VALUE_COLUMNS)} INTO NAME column_name VALUE value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fkey, column_name, value ORDER BY loaded_at, row_idx) AS place
  FROM cells WHERE value <> '' AND regexp_matches(fkey, '^[0-9]{{4}}-')
)
SELECT fkey AS {KEY}, column_name, value, count(*) AS sheet_rows,
  max(sheet_file) FILTER (WHERE place = 1) AS first_file, max(line_no) FILTER (WHERE place = 1) AS first_line,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ranked GROUP BY fkey, column_name, value
"""


TRACED_VALUES_SQL = _traced_values()
