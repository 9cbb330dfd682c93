"""Personal data in texts: mail addresses, network addresses, payment cards and telephone numbers.

Strict patterns find what is written in full.  Generators with high recall propose
further, overlapping candidates: numbers in any grouping, and addresses with their
signs spelt out.  Boosted trees judge each by its format and its surroundings, and
only candidates above a threshold are taken, the likeliest of those that overlap.

The trees learn from the whole corpus.  In every document, what the strict patterns
find is rewritten in looser ways, or into numbers of other sorts; the generators then
run over the rewritten text, and what they propose there is right or wrong.  Thresholds are set on documents that the scoring trees haven't seen, so that a
given share of what passes is right; a kind with too few examples to tell adds nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.boosting import BoostedTrees, Growth, grow
from .common import portions, whole_text, written

KINDS = ("email", "ip", "card", "phone")
#: Kinds of what the trees add.
LIKELY = ("likely_email", "likely_card", "likely_phone")
PRECISION = 0.98
GROWTH = Growth(rounds=20, depth=3)
FOLDS = 3

DIGIT = re.compile("[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Numbers of seven or more digits, and the parts of them that hold together.
GROUPED = re.compile(r"\(?[0-9](?:[\x20().\-/]{0,3}[0-9]){6,}+")
PART = re.compile(r"[0-9](?:[.\-/]?[0-9]){6,}+")
SPELT = re.compile(r"(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)[A-Za-z0-9-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]++)++", re.I)
CUES = [re.compile(p, re.I) for p in (r"tel|phone|call|mobil|fax|ruf|appel|llam", r"mail|contact|write|kontakt|correo", r"card|visa|pay|karte|carte|tarjeta")]

Span = tuple[str, int, int]


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(d // 5 + 2 * d % 10 for d in digits[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _back(text: str, at: int, least: int) -> int:
    """Start of the local part of an address that ends at ``at``."""
    while at > least and text[at - 1] in LOCAL:
        at -= 1
    return at


def strict_spans(text: str) -> list[Span]:
    """What is written in full, leftmost first and without overlaps within a kind; by kind, then start."""
    spans: list[Span] = []
    last = 0
    for m in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = _back(text, m.start(), last)
        if start < m.start():
            spans.append(("email", start, m.end()))
            last = m.end()
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() > 15 and 16 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def candidates(text: str) -> list[Span]:
    """Whatever could be personal data; spans may overlap."""
    found: set[Span] = set()
    lowered = text.lower()
    for m in SPELT.finditer(text) if "at)" in lowered or "at]" in lowered or " dot " in lowered else ():
        start = _back(text, m.start(), 0)
        if start < m.start():
            found.add(("likely_email", start, m.end()))
    if DIGIT.search(text):
        for pattern in (GROUPED, PART):
            for m in pattern.finditer(text):
                # No number of these kinds has more than 19 digits, with up to three signs between them.
                if m.end() - m.start() <= 76 and len(number := _digits(m[0])) <= 19:
                    found.add(("likely_card" if len(number) > 12 else "likely_phone", *m.span()))
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate in numbers."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    number = _digits(own)
    groups = [len(g) for g in re.findall("[0-9]+", own)] or [0]
    signs = [own.count(c) for c in " .-/("]
    around = before + after
    return [
        float(LIKELY.index(kind)), len(own), len(number), len(groups), max(groups), min(groups), groups[-1], *signs,
        float(len(number) > 12 and luhn(number)), len(set(number)),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] == "+"),
        len(DIGIT.findall(around)), sum(c.isalpha() for c in around), sum(c in "#*$%&|<>=\"'" for c in around),
        *[float(bool(cue.search(before))) for cue in CUES],
    ]


def other_number(digits: str, way: int) -> str:
    """The digits as a date, a time, an amount, an order number or a version, which are nobody's telephone."""
    year, month, day = f"20{digits[-2:]}", f"{1 + int(digits[0]):02}", f"{10 + int(digits[1])}"
    forms = (
        f"{year}-{month}-{day} {day}.{digits[-2:]}", f"{day}.{month}.{year}", f"{year}/{month}/{day}", f"{year}{month}{day}-{digits[2:6]}",
        f"{digits[:2]}.{digits[2:5]}.{digits[5:8]}", digits[:9], f"{digits[:2]}.{digits[2]}.{digits[3]}.{digits[4:8]}", f"{digits[:4]}/{digits[4:]}",
    )
    return forms[way % len(forms)]


def rewritten(text: str) -> tuple[str, list[tuple[int, int, bool]]]:
    """The text with its strict spans written in looser ways: its new form, and each span with whether it is still right."""
    out, marks, size, last = [], [], 0, 0
    for kind, start, end in sorted(strict_spans(text), key=lambda s: s[1:]):
        if start < last or kind == "ip":
            continue
        own = text[start:end]
        way = zlib.crc32(f"{start}:{own}".encode("utf-8", "surrogatepass"))
        true = True
        if kind == "email":
            at, dot = ((" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "))[way % 4]
            name, domain = own.split("@")
            own = name + at + domain.replace(".", dot)
        elif kind == "phone" and way // 4 % 2:
            own, true = other_number(_digits(own), way // 8), False
        elif kind == "phone":
            parts = re.findall("[0-9]+", own)
            own = (" ", "-", "/", ".")[way % 4].join(parts[1:] if len("".join(parts[1:])) > 6 else parts)
        else:
            number = _digits(own)
            if way % 2:
                number, true = number[:-1] + str((int(number[-1]) + 1 + way // 2 % 9) % 10), False
            own = (".", "-", " ", "")[way // 2 % 4].join(number[i : i + 4] for i in range(0, len(number), 4))
        out += [text[last:start], own]
        size += start - last
        marks.append((size, size + len(own), true))
        size, last = size + len(own), end
    return "".join(out) + text[last:], marks


def _examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Candidates of the rewritten text, described, with whether they are right."""
    loose, marks = rewritten(text)
    right = [(a, b) for a, b, true in marks if true]
    # An address without a country's sign, or whatever else the strict patterns still find, is no example.
    strict = [s[1:] for s in strict_spans(loose)]
    for span in candidates(loose):
        if not any(a < span[2] and span[1] < b for a, b in strict):
            yield describe(loose, span), int(any(abs(span[1] - a) <= 1 and abs(span[2] - b) <= 1 for a, b in right))


@dataclass(frozen=True)
class Detector:
    """Trees that judge candidates, and the probability that each kind must reach."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def chances(self, described: list[list[float]]) -> np.ndarray:
        margins = self.trees.margins(np.array(described, float))
        return 1 / (1 + np.exp(margins[:, 0] - margins[:, 1]))

    def judge(self, texts: list[str]) -> Iterator[list[tuple[str, int, int, float]]]:
        """Spans of each text with their probability: the strict ones, then those added, each by kind and start."""
        strict, proposed, described = [strict_spans(t) for t in texts], [], []
        for text, own in zip(texts, strict):
            free = [c for c in candidates(text) if self.thresholds[c[0]] <= 1 and not any(a < c[2] and c[1] < b for _, a, b in own)]
            proposed.append(free)
            described += [describe(text, c) for c in free]
        chances = iter(self.chances(described).tolist() if described else [])
        for own, free in zip(strict, proposed):
            taken: list[tuple[str, int, int, float]] = []
            for (kind, start, end), chance in sorted(zip(free, chances), key=lambda c: (-c[1], c[0][1] - c[0][2], c[0])):
                if chance >= self.thresholds[kind] and all(end <= a or b <= start for _, a, b, _ in taken):
                    taken.append((kind, start, end, chance))
            yield [(*s, 1.0) for s in own] + sorted(taken, key=lambda s: (LIKELY.index(s[0]), s[1]))


def fit_detector(documents: DataFrame, text_column: str = "text", precision: float = PRECISION) -> Detector | None:
    """Learn from all documents; None if they hold no examples of both sorts."""
    text = whole_text(text_column)
    # Without a digit or an at sign the strict patterns find nothing.
    searched = documents.where(text.rlike("[0-9@]"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column(0).to_pylist()):
                found = [(x, y, zlib.crc32(t.encode("utf-8", "surrogatepass")) % FOLDS) for t in texts for x, y in _examples(t)]
                x, y, fold = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int32()), pa.array(fold, pa.int32())], ["x", "code", "fold"]
                )

    examples = written(searched.select(text.alias("text")).mapInArrow(run, "x array<double>, code int, fold int"), "examples")
    if examples.select("code").distinct().count() < 2:
        return None
    width = len(examples.first().x)
    rows = examples.withColumn("features", array_to_vector("x"))
    *seen, whole = grow(rows, 2, width, GROWTH, [*range(FOLDS), None], tasks=2)
    # Each example is scored by the trees that were grown without its fold.
    scored = [trees.add_margins(rows.where(F.col("fold") == i)) for i, trees in enumerate(seen)]
    chance = F.floor(1000 / (1 + F.exp(F.col("margins")[0] - F.col("margins")[1])))
    counts = None
    for part in scored:
        part = part.select(F.col("x")[0].cast("int").alias("kind"), chance.alias("chance"), "code")
        counts = part if counts is None else counts.unionByName(part)
    table = counts.groupBy("kind", "chance").agg(F.sum("code").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("chance")).collect()
    thresholds = dict.fromkeys(LIKELY, 2.0)
    for i, kind in enumerate(LIKELY):
        right = n = 0
        for row in (r for r in table if r.kind == i):
            right, n = right + row.right, n + row.n
            # One wrong example more than were seen, so that a few right ones prove little.
            if right / (n + 1) >= precision:
                thresholds[kind] = row.chance / 1000
    return Detector(whole, thresholds)


SPANS = "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"


def find_personal_data(documents: DataFrame, detector: Detector | None = None, text_column: str = "text") -> DataFrame:
    """``documents`` with ``personal``, the spans of personal data, and ``redacted``, the text with them blacked out.

    Spans count code points, ends excluded.  Without a detector only what is written
    in full is found.  Null texts are empty and have no spans; repeated rows get
    equal results; texts are searched whole, in time proportional to their length.
    Input columns of the two names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("personal", "redacted")]
    columns = [F.col(f"`{c}`") for c in kept]
    schema = documents.select(*columns, F.lit(None).cast(SPANS).alias("personal"), F.lit("").alias("redacted")).schema
    names = ("kind", "start", "end", "probability")
    span_type = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(batch.column(batch.num_columns - 1).to_pylist()):
                spans = list(detector.judge(texts)) if detector else [[(*s, 1.0) for s in strict_spans(t)] for t in texts]
                found = pa.array([[dict(zip(names, s)) for s in own] for own in spans], span_type)
                rows = batch.slice(at, len(texts))
                at += len(texts)
                hidden = pa.array([black_out(t, own) for t, own in zip(texts, spans)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found, hidden], names=[*kept, "personal", "redacted"])

    return documents.select(*columns, whole_text(text_column).alias("text to search")).mapInArrow(run, schema)


def black_out(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with a mark in place of each stretch of personal data; overlapping spans share one."""
    out, last = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: s[1:]):
        if start >= last:
            out += [text[last:start], f"[{kind.removeprefix('likely_')}]"]
        last = max(last, end)
    return "".join(out) + text[last:] if spans else text
