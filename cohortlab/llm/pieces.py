"""SentencePiece encoding and decoding with a Viterbi pass over shared prefixes.

A normalised text falls into marked words (a word with the spaces before it,
which the vocabulary writes as a mark).  The distinct words of a batch are
sorted, which is the depth-first order of their trie, and the forward table of
a word is reused for the prefix that the next word shares with it.

For a unigram vocabulary the forward score of a prefix is that of its best
segmentation.  For a BPE vocabulary pieces aren't chosen by a sum of scores but
by the order of merges; there a prefix has exactly one last piece that can
follow the pieces before it, and the table holds that piece.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import portions, whole_text

MARK = "▁"
WORD = re.compile(f"{MARK}({MARK}*[^{MARK}]*)")
CACHE_ENTRIES = 400_000
CACHED_CHARACTERS = 64


def split_words(text: str) -> list[str]:
    """What comes before the first mark, then the marked words, each without its first mark."""
    return [text.partition(MARK)[0], *WORD.findall(text)] if MARK * 2 in text else text.split(MARK)


class Entry(NamedTuple):
    """What the forward table holds for a prefix: its last piece, by length and ids."""

    length: int
    ids: bytes
    #: Score of the prefix's best segmentation; 0 for a BPE vocabulary.
    score: float
    #: Entries of the pieces that merging leaves whole after this one, and None for the others looked up so far.
    next: dict[str, Entry | None]


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model, and the encoder of its words."""

    def __init__(self, pieces: dict[str, int], scores: list[float], byte_ids: list[int], unknown: int, merges: bool):
        self.pieces, self.scores, self.byte_ids, self.unknown, self.merges = pieces, scores, byte_ids, unknown, merges
        #: Ids of all pieces, and None for what is only the end of one.
        self.endings = {p[i:]: None for p in pieces for i in range(1, len(p))} | pieces
        self.outside = min(scores, default=0.0) - 10
        self.histories: dict[str, list[tuple[float, str, str]] | None] = {}
        self.entries: dict[str, Entry] = {}
        self.looked_up = 0
        #: Ids of marked words, by the word without its first mark.
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, model) -> Vocabulary:
        """From a ``SentencePieceProcessor``; scores that mostly count down by one mark a BPE model."""
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in every]
        merges = sum(scores[b] == scores[a] - 1 for a, b in pairwise(plain)) > 0.5 * len(plain)
        names = {model.id_to_piece(i): i for i in plain}
        return cls(names, scores, [i for i in every if model.is_byte(i)], model.unk_id(), merges)

    def history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Merges that build ``piece`` from its characters, best score first, leftmost on ties.

        Each has its negated score and the first and last part after it.  None if they don't end in the whole piece.
        """
        if piece not in self.histories:
            parts, steps = list(piece), []
            while ranked := [(-self.scores[self.pieces[a + b]], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.pieces]:
                cost, at = min(ranked)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((cost, parts[0], parts[-1]))
            self.histories[piece] = steps if len(parts) == 1 else None
        return self.histories[piece]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole after ``before`` (empty at the start).

        Both are built side by side, and no merge across their border may come first.
        """
        right = self.history(piece)
        if right is None or not before:
            return right is not None
        left = self.history(before)
        if left is None:
            return False
        done = (inf, "", "")
        left, right, last, first = iter(left), iter(right), before[-1], piece[0]
        on_left, on_right = next(left, done), next(right, done)
        while True:
            across = self.pieces.get(last + first)
            if across is not None and -self.scores[across] < on_left[0] and -self.scores[across] <= on_right[0]:
                return False
            if on_left is on_right is done:
                return True
            if on_left[0] <= on_right[0]:
                last, on_left = on_left[2], next(left, done)
            else:
                first, on_right = on_right[1], next(right, done)

    def entry(self, piece: str) -> Entry:
        """The entry of a piece in a BPE vocabulary, the same after all prefixes."""
        if piece not in self.entries:
            self.entries[piece] = Entry(len(piece), self.ids_of(piece), 0.0, {})
        return self.entries[piece]

    def look_up(self, before: str, piece: str) -> Entry | None:
        """The entry of ``piece`` if it can follow ``before``, kept for the next time."""
        if self.looked_up >= CACHE_ENTRIES:
            for entry in self.entries.values():
                entry.next.clear()
            self.looked_up = 0
        self.looked_up += 1
        fits = piece in self.pieces and self.follows(before, piece)
        found = self.entry(before).next[piece] = self.entry(piece) if fits else None
        return found

    def extend_merged(self, word: str, table: list[Entry]) -> None:
        """Add the entries of ``word`` that ``table`` lacks, for a BPE vocabulary."""
        endings = self.endings
        for end in range(len(table), len(word) + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                found = table[start].next.get(piece, False)
                if found is False:
                    if piece not in endings:
                        break
                    found = self.look_up(word[start - table[start].length : start], piece)
                if found:
                    break
            # A character outside the vocabulary stands alone.
            table.append(found or self.entry(word[end - 1]))

    def extend_scored(self, word: str, table: list[Entry]) -> None:
        """Add the entries of ``word`` that ``table`` lacks, for a unigram vocabulary."""
        for end in range(len(table), len(word) + 1):
            # A character outside the vocabulary stands alone, at a cost beyond that of any piece.
            best, top = word[end - 1], None
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece not in self.endings:
                    break
                number = self.endings[piece]
                if number is not None and (top is None or table[start].score + self.scores[number] > top):
                    best, top = piece, table[start].score + self.scores[number]
            table.append(Entry(len(best), self.ids_of(best), table[end - 1].score + self.outside if top is None else top, {}))

    def encode_words(self, words: Iterable[str]) -> dict[str, array]:
        """Ids of distinct words, encoded in the depth-first order of their trie."""
        extend = self.extend_merged if self.merges else self.extend_scored
        out, last, table = {}, "", [self.entry("")]
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del table[shared + 1 :]
            extend(word, table)
            last, end, found = word, len(word), []
            while end:
                length, ids, _, _ = table[end]
                found.append(ids)
                end -= length
            found.reverse()
            out[word] = array("i", b"".join(found))
        return out

    def ids_of(self, piece: str) -> bytes:
        if piece in self.pieces:
            ids = [self.pieces[piece]]
        else:
            ids = [self.byte_ids[b] for b in piece.encode("utf-8")] if self.byte_ids else [self.unknown]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts end to end, and the offsets of the texts."""
        words, known = [split_words(t) for t in texts], self.known
        openings = [own.pop(0) for own in words]
        new = set(filterfalse(known.__contains__, chain.from_iterable(words)))
        if len(known) + len(new) > CACHE_ENTRIES:
            # Words of these texts are likely to come again.
            known = self.known = {word: known[word] for word in set(chain.from_iterable(words)) - new}
        known |= {word[1:]: ids.tobytes() for word, ids in self.encode_words(MARK + w for w in new).items()}
        unmarked = self.encode_words(set(openings))
        ids = [unmarked[opening].tobytes() + b"".join(map(known.__getitem__, own)) for opening, own in zip(openings, words)]
        offsets = [0]
        for own in ids:
            offsets.append(offsets[-1] + len(own) // 4)
        for word in [w for w in new if len(w) > CACHED_CHARACTERS]:
            del known[word]
        return np.frombuffer(b"".join(ids), np.int32), np.array(offsets, np.int32)

    def decoder(self) -> list[bytes]:
        """Text of every id in bytes; control pieces have none."""
        out = [b""] * len(self.scores)
        for piece, number in self.pieces.items():
            out[number] = piece.replace(MARK, " ").encode("utf-8")
        for value, number in enumerate(self.byte_ids):
            out[number] = bytes([value])
        return out


@lru_cache(maxsize=1)
def _load(model_bytes: bytes):
    """The model and its vocabulary, whose caches serve all later tasks of a worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    return model, Vocabulary.of(model)


def encode(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``documents`` with ``token_ids``, the ids that the model gives the whole text.

    Null and empty texts have no ids.  An input column of that name is replaced.
    """
    with open(model_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in documents.columns if c.lower() != "token_ids"]
    schema = documents.select(*[f"`{c}`" for c in kept], F.array(F.lit(1)).alias("token_ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, vocabulary = _load(shared.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column(batch.num_columns - 1).to_pylist(), 1 << 20):
                ids, offsets = vocabulary.encode([model.normalize(t) if t else "" for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=[*kept, "token_ids"])

    text = whole_text(text_column).alias("text to encode")
    return documents.select(*[F.col(f"`{c}`") for c in kept], text).mapInArrow(run, schema)


def decode(documents: DataFrame, model_file: str, ids_column: str = "token_ids") -> DataFrame:
    """``documents`` with ``decoded``, the text of their ids; null ids give an empty text.

    Bytes that aren't UTF-8 become replacement characters.
    """
    with open(model_file, "rb") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array(_load(shared.value)[1].decoder(), object)
        for batch in batches:
            texts = []
            for ids in batch:
                text = b"".join(table[ids.values.to_numpy()]) if ids.is_valid else b""
                texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return documents.withColumn("decoded", run(F.col(ids_column)))
