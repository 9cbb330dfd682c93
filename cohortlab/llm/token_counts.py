"""Exact token counts of a byte-level BPE tokenizer, by looking up pre-tokens.

A text is cut into pre-tokens, which the tokenizer encodes one by one.  Their
token counts come from two tables: one of the corpus's frequent pre-tokens,
sent to every task, and a cache of each worker for the rest.  Only pre-tokens
that neither holds are encoded.  Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import whole_text

#: How byte-level BPE vocabularies of this family cut a text.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Scripts whose letters, digits and spaces all Unicode versions class alike; other texts are encoded whole.
OTHER_SCRIPTS = regex.compile(r"[^\x00-ɏΑ-ΡΣ-ώА-я‐-‧‰-›€一-龥]")
FREQUENT = 50_000
PER_TASK = 5_000
CACHE_ENTRIES = 1_000_000
CACHED_CHARACTERS = 64
BLOCK = 1 << 20


def pre_tokens(text: str) -> Iterator[list[str]]:
    """Pre-tokens of a text, a block at a time."""
    block: list[str] = []
    if len(text) <= BLOCK:
        yield PRE_TOKEN.findall(text)
        return
    for match in PRE_TOKEN.finditer(text):
        block.append(match[0])
        if len(block) >= BLOCK // 4:
            yield block
            block = []
    yield block


class TokenCounter:
    """Counts tokens with a table of frequent pre-tokens and a cache of its own."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.frequent: dict[str, int] = {}
        self.cache: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def lengths(self, found: list[str]) -> int:
        frequent, cache = self.frequent, self.cache
        rest = [t for t in found if t not in frequent]
        total = sum([frequent[t] for t in found if t in frequent])
        misses = list({t for t in rest if t not in cache})
        if len(cache) + len(misses) > CACHE_ENTRIES:
            cache.clear()
            misses = list(set(rest))
        new = dict(zip(misses, self.encode(misses), strict=True)) if misses else {}
        total += sum([new[t] if t in new else cache[t] for t in rest])
        cache.update((t, n) for t, n in new.items() if len(t) <= CACHED_CHARACTERS)
        return total

    def count(self, text: str) -> int:
        if OTHER_SCRIPTS.search(text) or any(s in text for s in self.special):
            return self.encode([text])[0]
        return sum(self.lengths(found) for found in pre_tokens(text))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """The worker's counter, whose cache serves all its later tasks."""
    return TokenCounter(definition)


def frequent_pre_tokens(documents: DataFrame, text_column: str = "text", most: int = FREQUENT) -> list[str]:
    """About the ``most`` most frequent pre-tokens of all texts.

    Every task counts its own and passes on its ``PER_TASK`` most frequent,
    whatever it has read.  The choice affects speed only.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for found in pre_tokens(text):
                    counts.update(found)
                if len(counts) > CACHE_ENTRIES:
                    counts = Counter(dict(counts.most_common(CACHE_ENTRIES // 4)))
        top = [(t, n) for t, n in counts.most_common(PER_TASK) if len(t) <= CACHED_CHARACTERS]
        yield pd.DataFrame(top, columns=["pre_token", "n"]).astype({"pre_token": str, "n": "int64"})

    rows = (
        documents.select(whole_text(text_column).alias("text"))
        .mapInPandas(summarise, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pre_token")
        .limit(most)
        .collect()
    )
    return [r["pre_token"] for r in rows]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024, text_column: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    Counts equal those of the tokenizers library without added begin or end
    tokens.  Null texts count as empty.  Input columns of these names are
    replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = frequent_pre_tokens(documents, text_column)
    known = dict(zip(frequent, TokenCounter(definition).encode(frequent), strict=True)) if frequent else {}
    shared = documents.sparkSession.sparkContext.broadcast((definition, known))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent = shared.value
        counter = _counter(definition)
        counter.frequent = frequent
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = whole_text(text_column)
    return (
        documents.withColumn("n_tokens", tokens(text))
        .withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
