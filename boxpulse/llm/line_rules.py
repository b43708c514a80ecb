"""Line-first quality rules.

Web text goes bad line by line: menus, shouted advertisements, runs of symbols and repeated notices stand between good
paragraphs.  Each line is judged by rules on punctuation, navigation and boilerplate; failing lines are removed, and a
document that loses too much of its text that way is rejected.  Very short and self-repeating documents are rejected
whatever their lines say.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import bound, rewritten, spaced_words

SYMBOLS = r"[#*$%&|<>]"
# Marks that part the entries of a menu or a trail of links.
MENU_MARKS = r"[|»·]"
SHOUTS = r"[!?]"
ANY_MARK = r"[#*$%&|<>»·!?]"
# Notices that pages repeat whatever they are about, in lower case.
BOILERPLATE = ("all rights reserved", "cookie policy", "accept cookies", "accept all cookies", "privacy policy",
               "terms of use", "terms of service", "enable javascript", "sign in to", "subscribe to our", "lorem ipsum")
# A longer line that holds a notice's words speaks of something else too.
LEAST_NOTICE_SHARE = 0.15
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_KEPT_SHARE = 0.6


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in the class ``pattern``."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def line_fails(line: Column) -> Column:
    """Whether a line with words is a menu, a run of symbols, shouting or a stock notice.

    The bounds are shares of the line's spaces, that is, of its gaps between words, so they hold for lines of any length.
    Notices are measured by their share of the line's characters other than white space.
    """
    gaps = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    symbols = _count(line, SYMBOLS) > 0.5 * gaps
    menu = _count(line, MENU_MARKS) > F.greatest(F.lit(1.0), 0.2 * gaps)
    shouting = _count(line, SHOUTS) > F.greatest(F.lit(2.0), 0.5 * gaps)

    def is_notice(lower: Column) -> Column:
        some = reduce(Column.__or__, [lower.contains(notice) for notice in BOILERPLATE])
        whole, rest = (_count(text, r"[^ \t-\r]") for text in (lower, F.regexp_replace(lower, "|".join(BOILERPLATE), "")))
        return some & (whole - rest >= LEAST_NOTICE_SHARE * whole)
    return (line.rlike(ANY_MARK) & (symbols | menu | shouting)) | bound(F.lower(line), is_notice)


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that stands twice or more in the text.

    Each run becomes one number: its hash with the run's place in the low bits.  Sorted, equal runs are neighbours, and
    their words are compared to rule out equal hashes of different runs.
    """
    def of(words: Column) -> Column:
        return bound(F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 1))).cast("long"), lambda places: in_places(words, places))

    def in_places(words: Column, places: Column) -> Column:
        hashed = bound(F.lit((1 << 63) - 1) - places + 1, lambda high: F.transform(
            F.sequence(F.lit(0), F.size(words) - window),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]).bitwiseAND(high).bitwiseOR(i)))
        return bound(F.sort_array(hashed), lambda runs: in_order(words, places, runs))

    def in_order(words: Column, places: Column, runs: Column) -> Column:
        # Two places as one number, as numbers are sifted faster than arrays.
        alike = F.array_distinct(F.zip_with(runs, F.slice(runs, 2, F.size(runs)), lambda one, two: F.when(
            one.bitwiseXOR(two) < places, one % places * places + two % places)))
        pairs = F.transform(F.filter(alike, lambda pair: pair.isNotNull()), lambda pair: F.array(
            F.floor(pair / places).cast("int"), (pair % places).cast("int")))
        same = F.filter(pairs, lambda pair: reduce(Column.__and__, [
            F.get(words, pair[0] + k) == F.get(words, pair[1] + k) for k in range(window)]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            F.array_distinct(F.flatten(same)), lambda at: F.array(*[at + k for k in range(window)])))))
    return F.when(F.size(words) >= window, bound(words, of)).otherwise(0)


def judged_documents(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with their measures in the struct ``quality`` beside the row itself in ``document``.

    Words are runs of characters other than ASCII white space; a NULL or blank text has none and fails.
    ``cleaned`` is the text without its failing lines; lines without words count neither for nor against it.  Repeated
    rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select(F.struct(*docs.columns).alias("document"), text.alias("whole"),
                        spaced_words(F.col("text")).alias("words"), lines.alias("lines"))
    good = F.filter("lines", lambda line: ~line_fails(line))
    measured = split.select(
        "document", "whole", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("whole"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "lines", good.alias("good"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.char_length(F.array_join("good", "\n")) >= LEAST_KEPT_SHARE * F.char_length(F.array_join("lines", "\n"))
    cleaned = F.when(F.size("good") < F.size("lines"), F.array_join("good", "\n")).otherwise(F.col("whole"))
    return measured.select("document", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & left).alias("kept"), cleaned.alias("cleaned")).alias("quality"))


def quality_report(docs: DataFrame) -> DataFrame:
    """The measures and the verdict for every row of ``docs(doc_id, text)``."""
    return judged_documents(docs.select("doc_id", "text")).select("document.doc_id", "quality.*").drop("cleaned")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``."""
    return judged_documents(docs).where("quality.kept").select(rewritten(docs.columns, F.col("quality.cleaned")))
