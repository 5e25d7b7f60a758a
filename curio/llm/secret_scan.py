"""Find credentials in texts by their form and by their entropy.

Three fixed forms are always reported: assignments to a telling name, access
key ids and long hexadecimal strings. Other long strings are candidates: a
window slides over each, its character counts change by one character in and
one out, and the string is reported when the window's Shannon entropy passes the limit of the string's character class, unless an
allow-list pattern explains it. Letters alone count as words unless they have
few vowels.

Texts are scanned in blocks, cut where no secret can lie, so that the work grows
in proportion to a text's length however many secrets it has. Everything is a
column expression; offsets count code points and a null text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.llm.quality import computed_once

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["\x27]?\x20*[:=]\x20*["\x27]?([A-Za-z0-9+/_.=-]+)"""
#: Runs that are long enough; shorter runs can't hide a longer match, so the length is part of the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_SECRET = 6
KINDS = ("assign", "access", "hex", "entropy")

#: Characters of a block, and the places where one may end: after a character that no form has, or at a space between two words.
#: A block without such a place goes on to the next.
BLOCK = 16_384
CUT = r"(?:(?<=[^A-Za-z0-9+/_.=\x20:\x22\x27-])|(?<=[A-Za-z0-9])(?=\x20[A-Za-z0-9]))"
BLOCKS = rf"(?s).{{1,{BLOCK}}}(?:{CUT}|\z)|.+?{CUT}|.+"

#: Characters in the sliding window, and the least entropy (bits a character) by character class.
WINDOW = 20
#: A random string of a smaller alphabet repeats more characters, so its limit is lower.
LIMITS = (("^[0-9a-fA-F]+$", 3.0), ("^([A-Z0-9]+|[a-z0-9]+)=*$", 3.3), ("^[A-Za-z0-9]+=*$", 3.6))
#: Strings with signs, which are often paths and titles, need more.
SIGNS_LIMIT = 3.8
#: Strings that look random but are no secrets: UUIDs, ISO times, digits alone, documented examples, paths or words joined by signs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}T|"
    r"^[0-9+/_=-]+$|EXAMPLE|example|^(?![A-Za-z]+[0-9]{0,4}=*$)([A-Za-z]++[/_=+-]++)*+[A-Za-z]*+[/_=+-]*+[0-9]{0,4}$"
)
#: Letters with at most four digits after them. They are words if more than one character in four is a vowel.
LETTERS, VOWELS = "^[A-Za-z]+[0-9]{0,4}=*$", "[aeiouAEIOU]"


def _matches(pattern: str) -> str:
    """SQL for the (start, end, value) of every match of a pattern in a block ``b``."""
    pairs = f"zip_with(regexp_extract_all(b, r'{pattern}', 0), split(b, r'{pattern}', -1), (v, g) -> named_struct('value', v, 'gap', g))"
    span = "named_struct('start', s.at + char_length(x.gap), 'end', s.at + char_length(x.gap) + char_length(x.value), 'value', x.value)"
    none = "cast(array() as array<struct<start:int,end:int,value:string>>)"
    return (
        f"if(b rlike r'{pattern}', aggregate({pairs}, named_struct('at', 0, 'spans', {none}),"
        f" (s, x) -> if(x.value is null, s, named_struct('at', s.at + char_length(x.gap) + char_length(x.value), 'spans', concat(s.spans, array({span})))),"
        f" s -> s.spans), {none})"
    )


def _highest_entropy(value: str) -> str:
    """SQL for the highest entropy of any window of a string, from counts kept per character.

    total is the sum of c * log2(c) over the window's character counts c, so
    the entropy is log2(WINDOW) - total / WINDOW.
    """
    code, gone = f"ascii(substring({value}, i, 1)) - 42", f"if(i > {WINDOW}, ascii(substring({value}, i - {WINDOW}, 1)) - 42, 0)"
    weight = "if({0} < 2, 0D, {0} * log2({0}))"
    left = f"if({gone} = 0, s, named_struct('counts', transform(s.counts, (c, k) -> if(k + 1 = {gone}, c - 1, c)), 'total', s.total + {weight.format(f'(element_at(s.counts, {gone}) - 1)')} - {weight.format(f'element_at(s.counts, {gone})')}, 'least', s.least))"
    joined = f"named_struct('counts', transform(r.counts, (c, k) -> if(k + 1 = {code}, c + 1, c)), 'total', r.total + {weight.format(f'(element_at(r.counts, {code}) + 1)')} - {weight.format(f'element_at(r.counts, {code})')}, 'least', r.least)"
    step = f"element_at(transform(transform(array({left}), r -> {joined}), r -> named_struct('counts', r.counts, 'total', r.total, 'least', if(i >= {WINDOW}, least(r.least, r.total), r.least))), 1)"
    start = f"named_struct('counts', array_repeat(0, 81), 'total', 0D, 'least', {WINDOW} * log2({WINDOW}))"
    return f"aggregate(sequence(1, char_length({value})), {start}, (s, i) -> {step}, s -> log2({WINDOW}) - s.least / {WINDOW})"


def _block_spans() -> str:
    """SQL for the spans (start, rank, kind, end) in a block ``b``, in text order."""
    long_enough = f"char_length(regexp_extract(m.value, r'{ASSIGNMENT}', 2)) >= {MIN_SECRET}"
    forms = f"named_struct('assign', filter({_matches(ASSIGNMENT)}, m -> {long_enough}), 'access', {_matches(ACCESS_KEY)}, 'hex', {_matches(HEXADECIMAL)})"
    reported = "exists(concat(f.assign, f.access, f.hex), x -> x.start < m.end and m.start < x.end)"
    words = f"(m.value rlike '{LETTERS}' and 4 * regexp_count(m.value, '{VOWELS}') > char_length(m.value))"
    limit = f"case {' '.join(f"when m.value rlike '{form}' then {least}" for form, least in LIMITS)} else {SIGNS_LIMIT} end"
    entropy = f"filter({_matches(CANDIDATE)}, m -> not {reported} and not m.value rlike r'{ALLOWED}' and not {words} and {_highest_entropy('m.value')} >= {limit})"
    values = [f"f.{kind}" for kind in KINDS[:3]] + [entropy]
    spans = (f"transform({value}, m -> named_struct('start', m.start, 'rank', {rank}, 'kind', '{kind}', 'end', m.end))" for rank, (kind, value) in enumerate(zip(KINDS, values, strict=True)))
    # One array element binds the forms to a name, so that they are searched once.
    return f"element_at(transform(array({forms}), f -> sort_array(concat({', '.join(spans)}))), 1)"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every input row as ``row``, with its text's ``blocks``: (text, spans), where a span is (start, rank, kind, end) in the block."""
    blocks = f"transform(regexp_extract_all(coalesce(text, ''), r'{BLOCKS}', 0), b -> named_struct('text', b, 'spans', {_block_spans()}))"
    return computed_once(docs.select(F.struct("*").alias("row"), F.expr(blocks).alias("blocks")), "blocks")


def all_spans(found: DataFrame) -> DataFrame:
    """Add ``spans``: those of all blocks, counted from the text's start."""
    starts = "aggregate(blocks, named_struct('at', 0, 'starts', cast(array() as array<int>)), (s, b) -> named_struct('at', s.at + char_length(b.text), 'starts', concat(s.starts, array(s.at))), s -> s.starts)"
    moved = "transform(b.spans, s -> named_struct('start', s.start + at, 'rank', s.rank, 'kind', s.kind, 'end', s.end + at))"
    return computed_once(found.withColumn("spans", F.expr(f"flatten(zip_with(blocks, {starts}, (b, at) -> {moved}))")), "spans")


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each form it has, a digest of those spans, and all spans as text."""
    found = all_spans(find_secrets(docs.select("doc_id", "text")))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    base = _listed("filter(spans, s -> s.kind <> 'entropy')")
    return found.select("row.doc_id", *counts[:3], F.sha2(F.expr(base), 256).alias("base_sha256"), F.expr(_listed("spans")).alias("spans"), counts[3])


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mask``; overlapping spans get one mask."""
    found = find_secrets(docs)
    piece = f"concat(s.text, if(x.start > s.at, substring(b.text, s.at + 1, x.start - s.at), ''), if(x.start >= s.at, '{mask}', ''))"
    masked = (
        f"aggregate(b.spans, named_struct('at', 0, 'text', ''), (s, x) -> named_struct('at', greatest(s.at, x.end), 'text', {piece}),"
        " s -> concat(s.text, substring(b.text, s.at + 1)))"
    )
    text = F.expr(f"if(exists(blocks, b -> size(b.spans) > 0), array_join(transform(blocks, b -> {masked}), ''), row.text)")
    return found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
