"""Order MinHash fingerprints: signatures that follow the edit distance of texts.

A text's windows of consecutive words are numbered by occurrence and hashed.
The windows with the least hashes are selected, put back in text order, and
each is hashed together with the next selected one. Moved or replaced parts
change the pairs, so two fingerprints share about as many pairs as the texts
share unmoved parts. Scripts without spaces and very long words count by their
runs of characters instead of as single words. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.llm.ordering import add_range_bucket, table_buckets
from curio.llm.quality import words_of

#: Words in a window, and windows selected for a fingerprint.
WINDOW_WORDS, SELECTED = 2, 64
#: Words that are cut into runs of characters: those in scripts without spaces, and those longer than words of any language.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|[^\x20\x09-\x0D]{50}"
#: Characters in such a run; one starts at every character.
RUN = 4
#: Low bits of a number that hold a window's position; the hash has the rest.
POSITION_BITS = 30


def _units(words: str) -> str:
    """SQL for an array of words with the unspaced ones cut into overlapping runs of characters."""
    following = "".join(f", get(c, i + {k})" for k in range(1, RUN))
    runs = f"flatten(transform(array(split(w, '')), c -> transform(c, (x, i) -> concat_ws('', x{following}))))"
    return f"if(exists({words}, w -> w rlike r'{UNSPACED}'), flatten(transform({words}, w -> if(w rlike r'{UNSPACED}', {runs}, array(w)))), {words})"


def add_signature(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add the fingerprint's pair hashes of a text column, in text order; a text without words has none."""
    b, low = POSITION_BITS, f"{(1 << POSITION_BITS) - 1}L"
    following = "".join(f", get(_w, i + {k})" for k in range(1, WINDOW_WORDS))
    df = df.withColumn("_w", F.expr(words_of(text)))
    df = df.withColumn("_w", F.expr(_units("_w")))
    df = df.withColumn("_r", F.expr(f"sort_array(transform(_w, (w, i) -> shiftleft(shiftright(xxhash64(w{following}), {b}), {b}) | i))"))
    again = f"(k > 0 and coalesce(shiftright(x ^ get(_r, k - 1), {b}) = 0, false))"
    df = df.withColumn("_a", F.expr(f"filter(_r, (x, k) -> {again})"))
    # Later occurrences of a window: runs of equal hashes, numbered within the run.
    runs = f"filter(sequence(0, size(_a) - 1), k -> k = 0 or shiftright(get(_a, k) ^ get(_a, k - 1), {b}) <> 0)"
    df = df.withColumn("_s", F.expr(f"if(size(_a) = 0, cast(array() as array<int>), {runs})"))
    numbered = f"transform(slice(_a, s + 1, coalesce(get(_s, r + 1), size(_a)) - s), (x, o) -> shiftleft(shiftright(xxhash64(shiftright(x, {b}), o), {b}), {b}) | (x & {low}))"
    first = f"slice(if(size(_a) = 0, _r, filter(_r, (x, k) -> not {again})), 1, {SELECTED})"
    least = f"slice(sort_array(concat({first}, flatten(transform(_s, (s, r) -> {numbered})))), 1, {SELECTED})"
    df = df.withColumn("_m", F.expr(f"sort_array(transform({least}, x -> named_struct('at', x & {low}, 'hash', shiftright(x, {b}))))"))
    return df.withColumn(column, F.expr("transform(_m, (x, i) -> xxhash64(x.hash, get(_m, i + 1).hash))")).drop("_w", "_r", "_a", "_s", "_m")


def likeness(one: Column, other: Column) -> Column:
    """Share of pairs that two signatures have in common, from 0 to 1; two empty signatures are alike."""
    size = F.greatest(F.size(one), F.size(other))
    return F.when(size == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / size)


def as_text(signature: Column) -> Column:
    """A signature as a string of 16 hexadecimal digits a pair."""
    return F.array_join(F.transform(signature, lambda pair: F.lpad(F.hex(pair), 16, "0")), "")


def with_next(df: DataFrame, key: str, carried: dict[str, str]) -> DataFrame:
    """Add columns of the next row in descending key order; after the last row comes the first.

    ``carried`` maps new column names to those of the next row. A null key
    sorts last. Rows are ordered within key ranges; each range's first row is
    also sent, as a guest, to the range before it.
    """
    df = df.withColumn("_order", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    df = add_range_bucket(df, "_order", table_buckets(df), "_bucket")
    heads = sorted((tuple(r) for r in df.select("_bucket", "_order").groupBy("_bucket").agg(F.max("_order")).collect()), reverse=True)
    # One row per key range, so its size is set by the number of shuffle partitions.
    guests = [(order, heads[i - 1][0], i == 0) for i, (_, order) in enumerate(heads)]
    places = df.sparkSession.createDataFrame(guests, "_order long, _host int, _last boolean")
    own = F.struct(F.col("_bucket").alias("at"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("_host").alias("at"), F.when(F.col("_last"), 2).otherwise(1).alias("guest"))
    spread = df.join(F.broadcast(places), "_order", "left")
    spread = spread.withColumn("_place", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    following = Window.partitionBy("_place.at").orderBy(F.col("_place.guest"), F.col("_order").desc(), *carried.values())
    found = spread.withColumns({name: F.lead(column).over(following) for name, column in carried.items()})
    return found.where("_place.guest = 0").drop("_order", "_bucket", "_host", "_last", "_place")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, whose tail comes from the next document.

    The edited text is the text with its last floor(n_chars / 2) code points
    replaced by as many from the start of the next document, in descending
    doc_id order. Null texts are empty.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    df = add_signature(df, "body", "signature").withColumn("n_chars", F.char_length("body").cast("long"))
    df = with_next(df, "doc_id", {"next_body": "body", "next_signature": "signature"})
    df = df.withColumn("edited", F.expr("concat(left(body, int(n_chars - n_chars div 2)), left(next_body, int(n_chars div 2)))"))
    df = add_signature(df, "edited", "edited_signature")
    return df.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
