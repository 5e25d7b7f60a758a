"""Joins on case-sensitive substring containment.

A record matches a lookup row when the row's term occurs inside the
record's text, character by character: no trimming, no word boundaries,
and a null term matches nothing. Such a join has no equality key, so each
distinct text is matched once, and records get the matches of their text by
an ordinary join.

While the term side is small, it is broadcast after a bounded count proves
its size, and each distinct text is tested against every term. Beyond that
limit each term is filed under the rarest of its three-letter pieces. Texts
are joined to terms on the pieces they hold, and only such pairs are tested.
Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Term rows up to which the term side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 10_000

# Characters of the pieces under which terms are filed beyond that.
PIECE = 3


def _bounded_count(df: DataFrame, limit: int) -> int:
    """Rows of ``df``, counted only up to ``limit + 1``."""
    return df.limit(limit + 1).count()


def contains_join(
    left: DataFrame,
    text_col: str,
    right: DataFrame,
    term_col: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    few_texts: bool = False,
) -> DataFrame:
    """Pair each ``left`` row with every ``right`` row whose term occurs in its text.

    ``how`` is ``"inner"`` (one row per pair; repeated right rows give
    repeated pairs) or ``"left_anti"`` (left rows without any match). The
    two sides must not share column names. ``few_texts`` says that the texts
    are few different ones, such as categories: while the terms are few too,
    the matches are broadcast.
    """
    if how not in ("inner", "left_anti"):
        raise ValueError("how must be 'inner' or 'left_anti'")
    texts = left.select(F.col(text_col).alias("_text")).where(F.col(text_col).isNotNull()).distinct()
    few_terms = _bounded_count(right, max_broadcast_rows) <= max_broadcast_rows
    if few_terms:
        matches = texts.join(F.broadcast(right), F.col("_text").contains(F.col(term_col)))
    else:
        matches = _matches_by_pieces(texts, right, term_col)
    if how == "left_anti":
        matches = matches.select("_text").distinct()
    # Left to itself, Spark may broadcast the many rows and join them all in the one task that holds the matches.
    matches = F.broadcast(matches) if few_texts and few_terms else matches.hint("shuffle_hash")
    joined = left.join(matches, F.col(text_col) == F.col("_text"), how)
    return joined.drop("_text")


def _pieces(column: str) -> Column:
    """The distinct pieces of a text: every PIECE characters, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(column) - PIECE + 1))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(F.col(column), at, F.lit(PIECE))))


def _matches_by_pieces(texts: DataFrame, right: DataFrame, term_col: str) -> DataFrame:
    terms = right.where(F.col(term_col).isNotNull())
    long = F.length(term_col) >= PIECE
    in_texts = texts.select("_text", F.explode(_pieces("_text")).alias("_piece"))
    # A piece that no text holds is the rarest of all: its terms match nothing.
    held = in_texts.groupBy("_piece").agg(F.count("*").alias("_texts"))
    in_terms = terms.where(long).select(F.col(term_col).alias("_term")).distinct().select("_term", F.explode(_pieces("_term")).alias("_piece"))
    rarest = in_terms.join(held, "_piece", "left").groupBy("_term").agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)), "_piece"))["_piece"].alias("_piece"))
    matches = in_texts.join(rarest, "_piece").where(F.col("_text").contains(F.col("_term"))).select("_text", "_term")

    # Shorter terms are few at most: they are looked up among the texts' own short substrings.
    def short(length: int) -> Column:
        starts = F.when(F.length("_text") >= length, F.sequence(F.lit(1), F.length("_text") - length + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.lit(length)))

    brief = terms.where(~long).select(F.col(term_col).alias("_term")).distinct()
    parts = F.array_distinct(F.concat(F.array(F.lit("")), *map(short, range(1, PIECE))))
    matches = matches.unionByName(texts.select("_text", F.explode(parts).alias("_term")).join(brief, "_term"))
    return matches.join(terms, F.col("_term") == F.col(term_col)).drop("_term")
