"""Reference SQL (DuckDB dialect) stating what the labelling and scheduling jobs return."""

from __future__ import annotations

from curio.plans.consolidate_sql import CLASSIFIABLE_RECORDS_SQL

_DAYS = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN try_cast({c} AS INTEGER) END"

LABEL_PAIRS_SQL = f"""
SELECT r.accession_no_csv, r.object_work_type, l.object_type, l.artefact_type, l.regular_cleaning, l.conservation_cleaning
FROM ({CLASSIFIABLE_RECORDS_SQL}) r JOIN type_lookup l ON contains(r.object_work_type, l.object_type)
"""
UNLABELLED_RECORDS_SQL = f"""
SELECT r.accession_no_csv, r.object_work_type FROM ({CLASSIFIABLE_RECORDS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM type_lookup l WHERE l.object_type IS NOT NULL AND contains(r.object_work_type, l.object_type))
"""
CONFLICTING_LABELS_SQL = f"""
SELECT accession_no_csv, object_work_type, list_sort(list(DISTINCT artefact_type)) AS labels,
  CAST(count(DISTINCT artefact_type) AS INTEGER) AS n_labels
FROM ({LABEL_PAIRS_SQL}) p GROUP BY accession_no_csv, object_work_type HAVING count(DISTINCT artefact_type) >= 2
"""
LENIENT_DAY_COUNTS_SQL = f"""
SELECT object_type, artefact_type, {_DAYS.format(c="regular_cleaning")} AS regular_days,
  conservation_cleaning AS conservation_days FROM type_lookup
"""
POLICY_JOIN_SQL = f"""
SELECT DISTINCT p.accession_no_csv, p.artefact_type AS predicted_label, l.artefact_type, l.regular_cleaning, l.conservation_cleaning
FROM ({LABEL_PAIRS_SQL}) p JOIN (SELECT DISTINCT artefact_type, regular_cleaning, conservation_cleaning FROM type_lookup) l
  ON contains(p.artefact_type, l.artefact_type)
"""
POLICY_JOIN_ALL_MATCHES_SQL = f"""
SELECT p.accession_no_csv, p.artefact_type AS predicted_label, l.artefact_type, l.regular_cleaning, l.conservation_cleaning
FROM ({LABEL_PAIRS_SQL}) p JOIN type_lookup l ON contains(p.artefact_type, l.artefact_type)
"""
CLEANING_SCHEDULE_SQL = f"""
SELECT DISTINCT accession_no_csv, object_work_type, artefact_type,
  CAST(DATE '2020-11-27' + {_DAYS.format(c="regular_cleaning")} AS DATE) AS next_reg_cleaning_on,
  CAST(DATE '2020-11-27' + conservation_cleaning AS DATE) AS next_conservation_cleaning_on
FROM ({LABEL_PAIRS_SQL}) p
"""
LOOKUP_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT object_type, artefact_type, regular_cleaning, conservation_cleaning,
    ({_DAYS.format(c="regular_cleaning")}) IS NULL AS bad_regular,
    conservation_cleaning IS NULL AS missing_conservation,
    coalesce(regexp_matches(object_type, '^[\\x00-\\x20]|[\\x00-\\x20]$'), false) AS padded_term,
    count(*) OVER (PARTITION BY object_type) > 1 AS repeated_term
  FROM type_lookup) v
WHERE bad_regular OR missing_conservation OR padded_term OR repeated_term
"""
LABEL_INDEX_SQL = f"""
SELECT artefact_type, count(*) AS pairs,
  CAST(row_number() OVER (ORDER BY count(*) DESC, artefact_type) - 1 AS DOUBLE) AS label_index
FROM ({LABEL_PAIRS_SQL}) p GROUP BY artefact_type
"""
CLEANING_CALENDAR_SQL = f"""
SELECT CAST(date_trunc('month', due_on) AS DATE) AS month, kind,
  count(DISTINCT accession_no_csv) AS records, count(*) AS due_rows
FROM (
  SELECT accession_no_csv, 'regular' AS kind, next_reg_cleaning_on AS due_on FROM ({CLEANING_SCHEDULE_SQL}) a
  UNION ALL
  SELECT accession_no_csv, 'conservation' AS kind, next_conservation_cleaning_on AS due_on FROM ({CLEANING_SCHEDULE_SQL}) b
) d
WHERE due_on IS NOT NULL
GROUP BY 1, 2
"""
OVERDUE_CLEANINGS_SQL = f"""
SELECT DISTINCT i.accession_no_csv, i.object_work_type, i.artefact_type, i.cleaning, i.interval_days, c.last_cleaned_on,
  date_diff('day', c.last_cleaned_on, DATE '2020-11-27') - i.interval_days AS days_overdue
FROM (
  SELECT accession_no_csv, object_work_type, artefact_type, 'regular' AS cleaning, {_DAYS.format(c="regular_cleaning")} AS interval_days
  FROM ({LABEL_PAIRS_SQL}) a
  UNION ALL
  SELECT accession_no_csv, object_work_type, artefact_type, 'conservation' AS cleaning, conservation_cleaning AS interval_days
  FROM ({LABEL_PAIRS_SQL}) b
) i JOIN (
  SELECT accession_no, cleaning, max(cleaned_on) AS last_cleaned_on FROM cleaning_log
  WHERE cleaned_on <= DATE '2020-11-27' GROUP BY accession_no, cleaning
) c ON c.accession_no = i.accession_no_csv AND c.cleaning = i.cleaning
WHERE date_diff('day', c.last_cleaned_on, DATE '2020-11-27') > i.interval_days
"""
