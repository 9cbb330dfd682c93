"""Formatting of conversations for training, with a loss mask.

A finite-state machine over roles checks the order of turns and emits the text
segments that a declarative template describes.  Each segment says whether the
loss counts it.  Control strings that occur inside texts are escaped, so that
the output can be parsed back into the same turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "start", "end"


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles follow which, and whose text is learnt.

    ``controls`` are the strings that must not occur in a text: those of this
    template and of other models.  The first character of each must not occur
    in the rest of any.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", END),
        }
    )
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.foreign)

    def __post_init__(self):
        firsts = {c[0] for c in self.controls}
        if any(firsts & set(c[1:]) or "\\" in c or len(c) < 2 for c in self.controls):
            raise ValueError("a control string holds the first character of another")

    def escape(self, text: str) -> str:
        """One backslash more after the first character of each control string, however many it has."""
        return self._stuffed().sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self._stuffed().sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)

    def _stuffed(self) -> re.Pattern:
        return re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in self.controls))


SEGMENT = "conv_id {}, turn long, part string, text string, learnt boolean, problem string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, characters: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 100 + len(row.get("text") or "")
        if size >= characters:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, size = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation, in order: the formatted text with its loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Segments of a conversation stand together, in order, in one
    partition; its turns are numbered anew from 0.  Turns that aren't in the
    order the template allows are formatted too, with ``problem`` on their first
    segment; an early end has it on the last.  Turns are sorted by ``turn``,
    then role and text; null sorts first.  Null roles and texts are empty, and
    rows with a null ``conv_id`` are one conversation.
    """
    template = template or ChatTemplate()
    kind = turns.schema["conv_id"].dataType
    id_type = pa.int64() if kind.typeName() in ("long", "integer", "short", "byte") else pa.string()
    schema = pa.schema(
        [("conv_id", id_type), ("turn", pa.int64()), ("part", pa.string()), ("text", pa.string()), ("learnt", pa.bool_()), ("problem", pa.string())]
    )

    def segments(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            state, number = START, -1
            for number, row in enumerate(own):
                role, at = row["role"], {"conv_id": conv_id, "turn": number, "learnt": False, "problem": None}
                problem = None if role in template.follows.get(state, ()) else f"{role or 'no role'} after {state}"
                head = template.turn_start + template.escape(role) + template.text_start
                yield at | {"part": "head", "text": head, "problem": problem}
                yield at | {"part": "text", "text": template.escape(row["text"]), "learnt": role in template.learnt}
                yield at | {"part": "tail", "text": template.turn_end}
                state = role
            problem = None if END in template.follows.get(state, ()) else f"end after {state or 'no role'}"
            yield {"conv_id": conv_id, "turn": number + 1, "part": "close", "text": "\n", "learnt": False, "problem": problem}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(segments(_rows(batches)), schema)

    return (
        turns.select(
            F.col("conv_id").cast("long" if id_type == pa.int64() else "string").alias("conv_id"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, SEGMENT.format("long" if id_type == pa.int64() else "string"))
    )


def read_conversations(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Turns parsed back from the output of ``format_conversations``.

    Only the formatted text and its mask are used: a turn runs from one start
    string to the next end string.  Returns ``conv_id``, ``turn``, ``role``,
    ``text``, ``learnt`` (the unescaped text under the mask) and ``characters``
    (code points of the turn as formatted), in the order of the segments.
    """
    template = template or ChatTemplate()
    id_type = segments.schema["conv_id"].dataType.typeName()
    schema = pa.schema(
        [("conv_id", pa.int64() if id_type == "long" else pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("learnt", pa.string()), ("characters", pa.int64())]
    )

    def parsed(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            number, held, mask = 0, [], []
            for row in own:
                held.append(row["text"])
                if row["learnt"]:
                    mask.append(row["text"])
                if not held[-1].endswith(template.turn_end):
                    continue
                whole = "".join(held)
                at = whole.index(template.turn_start)
                role, _, text = whole[at + len(template.turn_start) :].partition(template.text_start)
                yield {
                    "conv_id": conv_id,
                    "turn": number,
                    "role": template.unescape(role),
                    "text": template.unescape(text.removesuffix(template.turn_end)),
                    "learnt": template.unescape("".join(mask)),
                    "characters": len(whole),
                }
                number, held, mask = number + 1, [], []
            yield {"conv_id": conv_id, "turn": None, "characters": len("".join(held))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(parsed(_rows(batches)), schema)

    return segments.mapInArrow(
        run, f"conv_id {id_type}, turn long, role string, text string, learnt string, characters long"
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of the text under the mask.

    Takes the output of ``read_conversations``.  ``turns_sha256`` covers role,
    line feed, text and line feed of each turn; ``loss_sha256`` the learnt text.
    """
    import hashlib

    id_type = turns.schema["conv_id"].dataType.typeName()
    schema = pa.schema(
        [("conv_id", pa.int64() if id_type == "long" else pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def digested(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda r: r["conv_id"]):
            whole, learnt = hashlib.sha256(), hashlib.sha256()
            n = loss = characters = 0
            for row in own:
                characters += row["characters"]
                if row["turn"] is None:
                    continue
                n, loss = n + 1, loss + len(row["learnt"])
                whole.update(f"{row['role']}\n{row['text']}\n".encode("utf-8", "surrogatepass"))
                learnt.update(row["learnt"].encode("utf-8", "surrogatepass"))
            yield {
                "conv_id": conv_id, "n_turns": n, "turns_sha256": whole.hexdigest(),
                "loss_chars": loss, "loss_sha256": learnt.hexdigest(), "formatted_chars": characters,
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digested(_rows(batches)), schema)

    return turns.mapInArrow(
        run,
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
