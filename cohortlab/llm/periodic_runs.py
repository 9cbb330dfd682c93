"""Runs of repeated words, such as a phrase that a text says over and over.

A run is a longest stretch of words with one period.  Runs are caught as the text
is read: once a block of 2**k words is complete, a catcher stands on it, and with
each word that arrives compares the block with as many last words of the text.
If they agree, the text has just said the same words twice, a square; the squares
of one period that overlap merge into a run.  Blocks of a level overlap by half and
are watched for as long as they are, so each level makes two comparisons a word and
a text of n words takes n log n.  Fingerprints stand for blocks, doubled from level
to level; the words themselves decide what is reported.  NumPy makes the comparisons
of a level for all arriving words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import portions, whole_text

#: Repetitions that a run must have at least; the catchers find all runs with four or more.
EXPONENT = 4
LEAST_WORDS = 6
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _blend(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    mixed = a * _MIX[0] + b
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]


def _agreeing(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal those a period later."""
    begin, step = at, 64
    while True:
        later = words[at + period : at + period + step]
        differ = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differ) or len(later) < step:
            return at - begin + (int(differ[0]) if len(differ) else len(later))
        at, step = at + step, 2 * step


def find_runs(
    words: np.ndarray, exponent: int = EXPONENT, least_words: int = LEAST_WORDS, longest: int | None = None
) -> list[tuple[int, int, int]]:
    """Runs (start, length, smallest period) among numbered words, by start, then period.

    A run repeats its period at least ``exponent`` (4 or more) times and has
    ``least_words`` or more, up to ``longest`` if it is known that none has more.
    """
    if exponent < EXPONENT:
        raise ValueError(f"runs of under {EXPONENT} repetitions can slip between the catchers")
    longest, block, runs = len(words) if longest is None else longest, 1, []
    prints, backwards = _blend(words.astype(np.uint64), np.uint64(1)), words[::-1]
    while (block // 2 + 1) * exponent <= longest:
        # The catcher at a word sees its block again within as many words as the block has.
        step = max(1, block // 2)
        ahead = sliding_window_view(np.concatenate([prints[1:], np.zeros(block, np.uint64)]), block)[::step]
        caught = ahead == prints[::step, None]
        rows = np.flatnonzero(caught.any(axis=1))
        periods = caught[rows].argmax(axis=1) + 1
        new = 2 * periods > block  # shorter periods belong to earlier levels
        reached: dict[int, int] = {}
        for at, period in zip((rows[new] * step).tolist(), periods[new].tolist()):
            if at + period <= reached.get(period, 0):
                continue  # one more square of a known run
            onward = _agreeing(words, at, period)
            if onward < block:
                continue  # equal fingerprints of different words
            start, end = at - _agreeing(backwards, len(words) - at - period, period), at + onward + period
            reached[period] = end
            if end - start >= max(least_words, exponent * period):
                runs.append((start, end - start, period))
        if len(prints) <= block:
            break
        prints = _blend(prints[:-block], prints[block:])
        block *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_texts(texts: list[str], exponent: int = EXPONENT, least_words: int = LEAST_WORDS) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs of each text, and the text without their repetitions.

    The texts are searched end to end, parted by words that occur once and so are in no run.
    """
    words, numbers, joined = [t.encode("utf-8", "surrogatepass").split() for t in texts], {}, []
    for i, own in enumerate(words):
        joined += [numbers.setdefault(w, len(numbers)) for w in own]
        joined.append(-1 - i)
    ends = np.cumsum([len(own) + 1 for own in words])
    found = find_runs(np.array(joined, np.int64), exponent, least_words, max(map(len, words), default=0))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in found:
        i = int(np.searchsorted(ends, start, "right"))
        runs[i].append((start - int(ends[i]) + len(words[i]) + 1, length, period))
    return [(r, b" ".join(_kept(w, r)).decode("utf-8", "surrogatepass")) for w, r in zip(words, runs)]


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]


def collapse_runs(documents: DataFrame, text_column: str = "text", exponent: int = EXPONENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Words stand between ASCII white space; a run's start and length count words
    from 0.  The words kept are joined by single spaces.  Null texts are empty:
    they have no runs, and ``collapsed`` is empty.  Rows are treated one by one, so
    repeated rows get equal results; a text's whole length is searched, in memory
    of a few numbers per word.  Input columns of the two names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("runs", "collapsed")]
    columns = [F.col(f"`{c}`") for c in kept]
    schema = documents.select(*columns, F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    part = pa.int64()
    run_type = pa.list_(pa.struct([("start", part), ("length", part), ("period", part)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column(batch.num_columns - 1).to_pylist()):
                runs, collapsed = zip(*collapse_texts(texts, exponent, least_words))
                found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], run_type)
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found, pa.array(collapsed, pa.string())], names=[*kept, "runs", "collapsed"])

    return documents.select(*columns, whole_text(text_column).alias("text to search")).mapInArrow(run, schema)
