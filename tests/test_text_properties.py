"""Property checks of the text rules against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curio.functions.text import document_name, scrub
from curio.operators.words import split_words

# Short texts over the characters the rules treat specially, plus ordinary ones.
TEXTS = st.text(alphabet=st.sampled_from([" ", "?", "a", "B", "é", "\t", "\r", "\n", ",", "(", ")", "_"]), max_size=12)


def python_split(line: str) -> list[str]:
    """Split on single spaces and drop trailing empty pieces; an empty line gives ['']."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def python_scrub(cell: str) -> str:
    return re.sub(r"\?{2,}", "", cell.strip(" "))


def python_document_name(key: str) -> str:
    stripped = key.strip("".join(chr(c) for c in range(0x21)))
    return re.sub(r"[\r\n,]", "__", stripped) + ".json"


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=200, max_size=200))
def test_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        split_words("t").alias("w"), scrub("t").alias("s"), document_name("t").alias("n")
    ).collect()
    for text, row in zip(texts, got):
        assert row.w == python_split(text), text
        assert row.s == python_scrub(text), text
        assert row.n == python_document_name(text), text
