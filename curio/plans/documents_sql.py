"""Reference SQL (DuckDB dialect) stating what the flattened-content jobs return."""

from __future__ import annotations

from curio.plans.consolidate_sql import CONSOLIDATED_RECORDS_SQL
from curio.schemas import KEY, SHEET_COLUMNS

# Short JSON escapes, in the order they are applied after the backslash itself.
_SHORT_ESCAPES = [('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]
# Characters written as \u escapes with lower-case hex digits.
_HTML_UNSAFE = ["<", ">", "&", "=", "'", "\u2028", "\u2029"]


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _chr(ch: str) -> str:
    return f"chr({ord(ch)})"


def _json_escape(c: str) -> str:
    expr = f"replace({c}, '\\', '\\\\')"
    for raw, esc in _SHORT_ESCAPES:
        expr = f"replace({expr}, {_chr(raw)}, {_lit(esc)})"
    short = {ord(r) for r, _ in _SHORT_ESCAPES}
    for code in range(0x20):
        if code not in short:
            expr = f"replace({expr}, chr({code}), {_lit('\\u%04x' % code)})"
    for ch in _HTML_UNSAFE:
        expr = f"replace({expr}, {_chr(ch)}, {_lit('\\u%04x' % ord(ch))})"
    return expr


def _content() -> str:
    entries = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN '  {c}: ' || translate({_json_escape(c)}, ',\"{{}}', chr(10)) END"
        for c in SHEET_COLUMNS
    )
    return f"chr(10) || concat_ws(chr(10) || chr(10), {entries}) || chr(10)"


FLATTENED_CONTENT_SQL = f"SELECT {KEY}, {_content()} AS content FROM ({CONSOLIDATED_RECORDS_SQL}) r"

FLATTENED_CONTENT_PLAIN_SQL = (
    f"SELECT {KEY}, concat_ws(chr(10), "
    + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{c}: ' || {c} END" for c in SHEET_COLUMNS)
    + f") AS content FROM ({CONSOLIDATED_RECORDS_SQL}) r"
)
