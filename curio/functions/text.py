"""Cell cleaning, key checks and document names as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder a sheet uses for "no value".
SENTINEL = "NA"

# A valid accession number starts with a four-digit year and a hyphen.
VALID_KEY_PATTERN = r"^[0-9]{4}-"

# Runs of two or more question marks mark unknown text in the sheet.
QUESTION_RUN_PATTERN = r"\?{2,}"

# Leading or trailing characters at or below U+0020 (spaces, tabs, CR, LF).
OUTER_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def scrub_sql(name: str) -> str:
    """Spark SQL text of ``scrub`` for the column ``name``.

    Wide tables build one such expression per column; as text each costs a
    single call into the JVM instead of one per function.
    """
    trimmed = f"trim({quote_name(name)})"
    # The regular expression runs only on the few cells that hold '??'.
    return f"CASE WHEN instr({trimmed}, '??') > 0 THEN regexp_replace({trimmed}, '[?]{{2,}}', '') ELSE {trimmed} END"


def scrub(c: str | Column) -> Column:
    """Strip outer U+0020 spaces, then delete every run of two or more '?'.

    Only spaces are trimmed, and nothing is trimmed afterwards, so 'a ?? b'
    keeps its two inner spaces and a trailing CR LF survives. Null stays null.
    """
    if isinstance(c, str):
        return F.expr(scrub_sql(c))
    trimmed = F.trim(c)
    return F.when(F.instr(trimmed, "??") > 0, F.regexp_replace(trimmed, QUESTION_RUN_PATTERN, "")).otherwise(trimmed)


def sentinel_to_null_sql(name: str, sentinel: str = SENTINEL) -> str:
    """Spark SQL text of ``sentinel_to_null`` for the column ``name``."""
    return f"nullif({quote_name(name)}, '{sentinel}')"


def sentinel_to_null(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """A value exactly equal to the sentinel becomes null; everything else stays."""
    if isinstance(c, str):
        return F.expr(sentinel_to_null_sql(c, sentinel))
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def strip_outer_control(c: str | Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(c), OUTER_CONTROL_PATTERN, "")


def is_valid_key(c: str | Column) -> Column:
    """True when the key starts with four ASCII digits and a hyphen."""
    return _col(c).rlike(VALID_KEY_PATTERN)


def document_name(c: str | Column) -> Column:
    """File name of a record's search document.

    The key loses its outer whitespace and control characters; every LF, CR
    and comma becomes '__'; '.json' is appended.
    """
    return F.concat(F.regexp_replace(strip_outer_control(c), r"[\r\n,]", "__"), F.lit(".json"))


def parse_day_count(c: str | Column) -> Column:
    """Read text as a whole number of days: optional sign and ASCII digits only.

    Anything else ('monthly', '', '7.5', ' 7') and values outside the 32-bit
    range give null instead of failing the job.
    """
    col = _col(c)
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))


def rtrim_spaces(c: str | Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.regexp_replace(_col(c), r" +\z", "")
