"""Repeatable surrogate ids in UUID layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace mixed into every id so that different catalogues get different ids.
DEFAULT_NAMESPACE = "curio-catalogue"


def key_uuid(*cols: str | Column, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """A UUID-form id that is a fixed function of the namespace and the columns.

    The SHA-256 digest of the namespace and the values (with a separator and
    a null marker) supplies 122 bits; the version nibble is set to 8
    (custom) and the variant bits to 10, so the text reads as an RFC 9562 id.
    The same input gives the same id on every run and under any partitioning.
    """
    parts = [F.lit(namespace)]
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(F.concat(F.lit("v"), col.cast("string")), F.lit("n")))
    h = F.sha2(F.concat_ws("\u0001", *parts), 256)
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("8"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def random_uuid() -> Column:
    """A random lower-case UUID per row, for message keys that need no repeatability."""
    return F.expr("uuid()")
