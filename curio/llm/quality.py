"""Quality rules that clean a text line by line before they judge the document.

Lines of noisy words, navigation, menus and web boilerplate are removed first. A
document is then rejected when it has too few words, repeats itself too much,
or lost too large a share of its words with the removed lines. Everything is
a column expression; a null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
#: Fewest words of a document, and the largest share (%) of words inside repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Largest share of a document's words that may go with removed lines.
MAX_LOST = 0.3

#: Noise left on words: a letter or digit somewhere before, and the same symbol at least twice at the end.
#: Source code, headings, bullets and prices have their symbols elsewhere.
NOISY_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{N}][^\x20\x09-\x0D]*([#*$%&|~^=_!])\1(?![^\x20\x09-\x0D])"
#: Fewest words of a line that is judged by its share of noisy words, and the share at which it fails (one in so many).
NOISE_WORDS, NOISE_SHARE = 4, 3
#: Separators between the entries of a menu or a table row; a line fails when it has at least three, and one per four words.
SEPARATOR = r" [|>»•·] "
#: Phrases of web page furniture. Prose may mention them, so they fail a line only if it is short or mostly made of them.
BOILERPLATE = (
    r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|all rights reserved|"
    r"(enable|requires) javascript|lorem ipsum|click here|sign (in|up)|log ?in|skip to (main )?content)\b"
)
#: Most words and characters of a short line; text without spaces has few words at any length.
SHORT_WORDS, SHORT_CHARS = 10, 100

#: An entry of a menu with one entry per line: one to three capitalised or caseless words without an end mark.
#: Scripts without spaces have up to four characters, fewer than a line of verse.
ENTRY = (
    r"^(?![\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{5})[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}\p{N}&/\x27’-]*+"
    r"(\x20++[\p{L}\p{M}\p{N}&/\x27’-]++){0,2}+$"
)
ENTRY_CHARS = 40
#: Fewest entries in a row that make a menu; blank lines may stand between them. Fewer are headings.
MENU_ENTRIES = 3
#: Entries that lead somewhere on a site. A menu has at least one; lists of ingredients or names have none.
NAVIGATION = (
    r"(?i)^(home( ?page)?|news|blog|about( us)?|contacts?( us)?|log ?(in|out)|sign[ -]?(in|up|out)( .*)?|register|my account|subscribe|"
    r"search|menu|site ?map|help|faqs?|support|privacy( policy)?|terms( of (use|service))?|archives?|categories|tags|shop|cart|checkout|downloads?|"
    r"startseite|kontakt|impressum|datenschutz|suche|anmelden|accueil|connexion|recherche|inicio|contacto|buscar|iniciar sesión|首页|联系我们|ホーム)$"
)


def words_of(text: str) -> str:
    """SQL for the array of a text column's words."""
    trimmed = f"btrim(coalesce({text}, ''), '{SPACES}')"
    return f"if({trimmed} = '', array(), split({trimmed}, r'{SPACE}+'))"


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """The same rows, with a costly column shielded from optimiser rules that copy its expression.

    A filter on a column moves below the step that computes it and takes a copy
    of the expression along; it can't move below a generator.
    """
    return df.select(*(F.explode(F.array(column)).alias(column) if c == column else c for c in df.columns))


def _line_fails(line: str) -> str:
    words = f"regexp_count({line}, r'{SPACE}+') + 1"
    separators = f"regexp_count({line}, r'{SEPARATOR}')"
    return (
        f"(({words} >= {NOISE_WORDS} and {NOISE_SHARE} * regexp_count({line}, r'{NOISY_WORD}') >= {words})"
        f" or ({separators} >= 3 and 4 * {separators} >= {words})"
        f" or ({line} rlike r'{BOILERPLATE}' and (({words} <= {SHORT_WORDS} and char_length({line}) <= {SHORT_CHARS})"
        f" or 2 * char_length(regexp_replace({line}, r'{BOILERPLATE}', '')) < char_length({line}))))"
    )


def _in_menu(lines: str) -> str:
    """SQL for an array that tells of each line whether it is in a run of menu entries.

    Each line becomes one letter: n for a navigation entry, e for another entry,
    b for a blank line, t for other text.
    """
    line = f"btrim(l, '{SPACES}')"
    letters = f"array_join(transform({lines}, l -> case when {line} = '' then 'b' when char_length(l) <= {ENTRY_CHARS} and {line} rlike r'{ENTRY}' then if({line} rlike r'{NAVIGATION}', 'n', 'e') else 't' end), '')"
    runs = f"regexp_extract_all({letters}, '[enb]++|t++', 0)"
    return f"flatten(transform({runs}, r -> array_repeat(contains(r, 'n') and char_length(replace(r, 'b', '')) >= {MENU_ENTRIES}, char_length(r))))"


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur at least twice in ``words``.

    Each window is a number with its hash in the high bits and its position in
    the low ones, so that sorting brings equal windows together.
    """
    df = df.withColumn("hashes", F.expr("slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(0, size(words) - 2))"))
    df = df.withColumn("bits", F.expr("char_length(bin(size(hashes)))"))
    df = df.withColumn("ranked", F.expr("sort_array(transform(hashes, (h, i) -> shiftleft(shiftright(h, bits), bits) | i))"))
    df = df.withColumn("low", F.expr("shiftleft(1L, bits) - 1"))

    def equal(other: str) -> str:
        return f"(shiftright(x ^ get(ranked, {other}), bits) = 0 and get(hashes, int(x & low)) = get(hashes, int(get(ranked, {other}) & low)))"

    repeated = f"filter(ranked, (x, k) -> coalesce({equal('k - 1')}, false) or coalesce({equal('k + 1')}, false))"
    df = df.withColumn("at", F.expr(f"sort_array(transform({repeated}, x -> x & low))"))
    covered = "aggregate(transform(at, (p, k) -> if(k = 0, 3L, least(3L, p - get(at, k - 1)))), 0L, (a, b) -> a + b)"
    return df.withColumn("n_repeat_words", F.expr(covered)).drop("hashes", "bits", "ranked", "low", "at")


def judge(docs: DataFrame) -> DataFrame:
    """Measure and judge every text: one row per input row, in columns of a single struct ``quality``.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_lost_words, kept, and clean_text (the text without its failed lines).
    """
    own = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    df = own.withColumns({"words": F.expr(words_of("body")), "lines": F.expr(r"split(body, '\n')")})
    df = _repeated_words(df).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.expr("regexp_count(body, r'[#*$%&|<>]')").cast("long"),
            "full": F.expr(rf"filter(lines, l -> btrim(l, '{SPACES}') <> '')"),
            "good": F.expr(f"filter(zip_with(lines, {_in_menu('lines')}, (l, m) -> if((m and btrim(l, '{SPACES}') <> '') or {_line_fails('l')}, null, l)), l -> l is not null)"),
        }
    )
    df = df.withColumns(
        {
            "n_dup_lines": (F.size("full") - F.size(F.array_distinct("full"))).cast("long"),
            "clean_text": F.array_join("good", "\n"),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        }
    )
    df = df.withColumn("n_lost_words", F.when(F.size("good") == F.size("lines"), 0).otherwise(F.col("n_words") - F.expr(f"size({words_of('clean_text')})")).cast("long"))
    df = df.withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= MAX_LOST * F.col("n_words")))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_lost_words", "kept", "clean_text"]
    return computed_once(df.select("row", F.struct(*fields).alias("quality")), "quality")


def quality_report(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, base_failed, kept, n_lost_words) of every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"]
    return judge(docs.select("doc_id", "text")).select("row.doc_id", *(f"quality.{n}" for n in names))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failed lines removed and all columns kept."""
    judged = judge(docs).where("quality.kept")
    return judged.select(*(F.col("quality.clean_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
