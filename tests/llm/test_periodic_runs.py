"""Runs of repeated words against a plain search (all texts are made up for the test)."""

import random

import numpy as np
import pytest

from cohortlab.llm.periodic_runs import collapse_runs, collapse_texts, find_runs


def plain_runs(words):
    """Longest stretches of each period, where the period is the smallest one, by direct comparison."""
    n, out = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            shorter = any(run[k:] == run[:-k] for k in range(1, period))
            if j > i and len(run) >= max(6, 4 * period) and not shorter:
                out.append((i, len(run), period))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    words = [rng.choice("abcde"[: rng.choice((1, 2, 3, 5))]) for _ in range(rng.randint(0, 90))]
    for _ in range(rng.randint(0, 3)):
        start = rng.randint(0, len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 4))
        for i in range(start, rng.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(1)
    texts = [repetitive_text(rng) for _ in range(1500)]
    expected = [plain_runs(t) for t in texts]
    assert sum(map(len, expected)) > 1000
    for words, runs in zip(texts, expected):
        assert find_runs(np.array([ord(w) for w in words], np.int64)) == runs
    # Texts searched together, with a run at the end of one and the same words at the start of the next.
    for (found, collapsed), words, runs in zip(collapse_texts([" ".join(t) for t in texts]), texts, expected):
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found == runs and collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_and_long_texts():
    rng = np.random.default_rng(2)
    phrase = rng.integers(0, 1 << 40, 3001)
    words = np.concatenate([rng.integers(0, 1 << 40, 500), np.tile(phrase, 5)[:14000], np.full(200_000, -5)])
    assert find_runs(words) == [(500, 14000, 3001), (14500, 200_000, 1)]


def test_fewer_repetitions_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), exponent=3)


def test_odd_documents(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "no\tno\nno no  no no", "x"), (2, "no\tno\nno no  no no", "x"), (None, "a\u00a0b c", None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, Runs string")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (2, [(0, 6, 1)], "no"), (2, [(0, 6, 1)], "no"), (None, [], "a\u00a0b c"),
    ]
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
