"""Word counts of text lines, split on single spaces.

A line splits at every U+0020 space; empty pieces at the end are dropped,
inner and leading ones stay. So an empty line gives one empty word, a
spaces-only line none, and two inner spaces an inner empty word. Tabs, CR
and punctuation stay parts of words; case and Unicode form count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions.text import rtrim_spaces


def split_words(c: str | Column) -> Column:
    """The words of a line, with trailing empty pieces removed."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = rtrim_spaces(col)
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_counts(df: DataFrame, text_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word per group, as (group..., word, count)."""
    words = df.select(*group_cols, F.explode(split_words(text_col)).alias("word"))
    return words.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))
