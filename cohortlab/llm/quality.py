"""Line-first quality rules.

Every line is judged on its own: lines that break a punctuation, navigation or
boilerplate rule are removed, and a document that loses too much of its text
that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, split_words, whole_text

#: Characters that mark up or separate text rather than being part of it.
SYMBOLS = "[#*$%&|<>]"
#: Last characters of a line that ends a sentence or introduces a list.
LINE_ENDS = (".", "!", "?", "…", ":", ";", ",", '"', "'", ")", "]", "”", "’", "»", "。", "！", "？")
#: Phrases of notices and page furniture, looked for in short lines only.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie",
    "javascript",
    "sign in",
    "log in",
    "subscribe",
    "lorem ipsum",
)
#: One of these phrases as whole words, in the singular or plural.
NOTICE = r"(?<![\p{L}\p{N}])(" + "|".join(BOILERPLATE) + r")s?(?![\p{L}\p{N}])"
#: What stands beside such a phrase in notices, but hardly in prose that happens to use its words.
NOTICE_CONTEXT = (
    r"©|(?<![\p{L}\p{N}])(?:copyright|(?:apache|mit|bsd|public) licen[cs]e|creative commons|cc by|"
    r"(?:our|this) (?:web)?site|we use|your (?:browser|account|experience|consent|inbox)|"
    r"(?:our|the|cookie) (?:newsletter|policy|settings)|you agree)(?![\p{L}\p{N}])"
)
NOTICE_CHARACTERS = 200
WINDOW = 8


def repeated_words(words: Column) -> Column:
    """Words that lie in an eight-word window found twice or more, each word once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        ),
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda e, j: (F.get(s, j + 1)["h"] == e["h"]) | ((j > 0) & (F.get(s, F.greatest(j - 1, F.lit(0)))["h"] == e["h"])),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    count = let(windows, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def is_notice(lowered: Column) -> Column:
    """Whether a lower-case line is a notice or page furniture, not a sentence that uses the same words.

    Next to a boilerplate phrase it has another one, words typical of notices,
    or hardly anything else.
    """
    phrases = F.array_distinct(F.regexp_extract_all(lowered, F.lit(NOTICE), F.lit(1)))
    rest = F.length(F.regexp_replace(lowered, NOTICE, ""))
    return let(
        F.size(phrases), lambda n: (n > 1) | ((n == 1) & (lowered.rlike(NOTICE_CONTEXT) | (2 * rest <= F.length(lowered))))
    )


def good_line(line: Column) -> Column:
    """Whether a line passes the line rules; a line without words always does."""
    stripped = F.rtrim(line, F.lit(" \t\n\x0b\f\r"))
    size = F.length(stripped)
    lowered = F.lower(stripped)
    ends = F.substring(stripped, -1, 1).isin(*LINE_ENDS)
    marked = F.regexp_count(stripped, F.lit(SYMBOLS)) * 20 > size
    shouted = (size >= 20) & (F.upper(stripped) == stripped) & (lowered != stripped)
    hinted = F.lit(False)
    for phrase in BOILERPLATE:
        hinted = hinted | F.contains(lowered, F.lit(phrase))
    notice = F.when((size <= NOTICE_CHARACTERS) & hinted, is_notice(lowered)).otherwise(False)
    return (size == 0) | (ends & ~notice & ~marked & ~shouted)


def apply_quality_rules(
    documents: DataFrame, text_column: str = "text", least_words: int = 20, most_repeated: int = 30, least_kept: float = 0.4
) -> DataFrame:
    """``documents`` with the counts, the cleaned text and the verdict of each row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text`` (the lines that pass), ``base_failed``
    (fewer than ``least_words`` words, or over ``most_repeated`` percent of them
    in repeated windows) and ``kept`` (not failed, and the passing lines hold at
    least ``least_kept`` of the characters).  Input columns of these names are
    replaced.  Null and empty texts have no words and are not kept.
    """
    added = (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept",
    )
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    text = whole_text(text_column)
    rows = documents.select(F.struct(*kept).alias("row"), text.alias("text"), split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = rows.select(
        "row",
        F.length("text").alias("size"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(F.split("text", "\n"), good_line), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.select(
        "row.*",
        *added[:6],
        failed.alias("base_failed"),
        (~failed & (F.length("clean_text") >= least_kept * F.col("size"))).alias("kept"),
    )
