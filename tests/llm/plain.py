"""Plain Python versions of the text operators' definitions, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Strong credential spans as (start, kind number, end)."""
    spans = []
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern in enumerate((assign, r"AKIA[A-Z0-9]+", r"[0-9a-f]+")):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == 0 else m[0]) >= (12, 18, 16)[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def spans_digest(text: str) -> str:
    names = ("assign", "access", "hex")
    return hashlib.sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in base_spans(text)).encode()).hexdigest()


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def simhash(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], prints: list[int], reach: int) -> list[int]:
    """Smallest id reachable over links of at most ``reach`` differing bits."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= reach:
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, own in enumerate(ids):
        least[root(i)] = min(own, least.get(root(i), own))
    return [least[root(i)] for i in range(len(ids))]


def containment(item: str, text: str) -> float:
    """Share of the item's distinct five-word shingles that the text holds."""
    one, other = (_shingles(re.findall(r"\w+", t.lower().replace("_", " "))) for t in (item, text))
    return len(one & other) / len(one) if one else 0.0


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
