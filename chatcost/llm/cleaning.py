"""Line-first cleaning of documents, in built-in Spark functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# A line that ends a sentence: a closing mark, then quotes or brackets at most.
END_MARK = r"""[.!?:;…。！？؟।][")'\]”’»“‘«*]*$"""

# Short entries between separators, as in menus and breadcrumbs.
NAVIGATION = r"^[^|»›•·→]{0,40}([|»›•·→][^|»›•·→]{0,40}){2,}$"

# Phrases that sites repeat around their texts.
BOILERPLATE = (r"(?i)\b(all rights reserved|(accept|use|uses|our) (all )?cookies|cookie (policy|settings)|privacy policy|terms (of (use|service)|and conditions)|"
               r"(enable|requires?) javascript|lorem ipsum|subscribe to|newsletter|(sign|log) ?(in|up) (to|for|now)|click here|share (this|on)|follow us|"
               r"powered by|skip to (main )?content|back to top|alle rechte vorbehalten|datenschutzerkl(ä|ae)rung|impressum|tous droits réservés|"
               r"politique de confidentialité|todos los derechos reservados|política de (privacidad|cookies))\b")


def word_count(text: Column) -> Column:
    """How many words, separated by ASCII white space, a text has."""
    inner = F.trim(text, F.lit(WHITE))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, "[ \\t-\\r]+"))).cast("long")


def characters(text: Column, but: str = WHITE) -> Column:
    """How many code points a text has besides the given ones."""
    return F.char_length(F.translate(text, but, "")).cast("long")


def line_passes(line: Column, heading_words: int = 8, notice_chars: int = 300) -> Column:
    """Whether a line is text: no heading or button without a closing mark, no menu, no boilerplate, not mostly marks.

    Long lines may mention the phrases of notices, and may lack a closing mark, as in wrapped prose.
    """
    tidy = F.trim(line, F.lit(WHITE))
    short = F.char_length(tidy) <= notice_chars
    unfinished = ~F.right(tidy, F.lit(6)).rlike(END_MARK) & (word_count(tidy) < heading_words)
    marks = 3 * F.char_length(F.regexp_replace(tidy, r"[\p{L}\p{M}\p{N}\s]+", "")) > F.char_length(tidy)
    return ~(short & (unfinished | tidy.rlike(NAVIGATION) | tidy.rlike(BOILERPLATE))) & ~marks


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more, in linearithmic time.

    Windows are sorted by two hashes of 96 bits together, so equal ones are neighbours.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("a"),
        F.hash(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("b"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        def same(s: Column, other: Column) -> Column:
            return F.coalesce((s.a == other.a) & (s.b == other.b), F.lit(False))
        twins = F.filter(ordered, lambda s, at: same(s, F.get(ordered, at - 1)) | same(s, F.get(ordered, at + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda s: F.array(s.i, s.i + 1, s.i + 2)))))

    # transform over a one-element array names the sorted windows, so they are sorted once
    return F.when(F.size(words) < 4, 0).otherwise(F.get(F.transform(F.array(F.sort_array(windows)), covered), 0)).cast("long")


def clean_documents(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, least_left: int = 50) -> DataFrame:
    """Clean each document line by line, then reject those that lose too much: doc_id, clean_text, measures and verdict.

    Lines that fail :func:`line_passes` go. A document is kept if at least ``least_left`` percent of its characters
    in words stay, it has ``least_words`` words and at most ``most_repeated`` percent of them lie in repeated windows of three words
    (else ``base_failed``). Measures cover the whole text as it came: n_words, word_chars, n_symbols, n_dup_lines (lines
    with a word that equal an earlier one) and n_repeat_words. A null text counts as empty and is rejected. Repeated
    rows are judged one by one; an empty table gives an empty result. Other columns aren't read.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.split(text, "\n").alias("lines"), F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "").alias("words"))
    filled = F.filter("lines", lambda line: F.trim(line, F.lit(WHITE)) != "")
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), characters(F.col("text")).alias("word_chars"),
        (F.char_length("text") - characters(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(filled), lambda x: F.size(x) - F.size(F.array_distinct(x))), 0).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: line_passes(line)), "\n").alias("clean_text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    enough = 100 * characters(F.col("clean_text")) >= least_left * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)
