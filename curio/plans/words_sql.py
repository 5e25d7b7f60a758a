"""Reference SQL (DuckDB dialect) stating what the token and word-count jobs return."""

from __future__ import annotations

from curio.plans.consolidate_sql import CLASSIFIABLE_RECORDS_SQL

TYPE_TOKENS_SQL = (
    "SELECT accession_no_csv, list_filter(regexp_split_to_array(lower(object_work_type), '[^a-z0-9_]+'), "
    f"lambda x: x <> '') AS tokens FROM ({CLASSIFIABLE_RECORDS_SQL}) r"
)
TYPE_TOKENS_WITHOUT_STOPWORDS_SQL = (
    "SELECT accession_no_csv, list_filter(tokens, lambda x: lower(x) NOT IN ('na', '(', ')', '[', ']')) AS tokens "
    f"FROM ({TYPE_TOKENS_SQL}) t"
)
WORD_COUNTS_SQL = """
WITH words AS (
  SELECT stream,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS ws
  FROM text_lines
)
SELECT stream, w AS word, count(*) AS count FROM (SELECT stream, unnest(ws) AS w FROM words) GROUP BY stream, w
"""
