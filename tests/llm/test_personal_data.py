"""Personal data found in texts (all names, numbers and addresses are made up for the test)."""

import random
import re
import time

import pytest

from cohortlab.llm.personal_data import candidates, find_personal_data, fit_detector, luhn, rewritten, strict_spans


def plain_spans(text):
    """The strict patterns as plain regular expressions, each failing match dropped."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text) if holds(m)]


def card(rng):
    number = "".join(rng.choice("0123456789") for _ in range(15))
    return next(number + d for d in "0123456789" if luhn(number + d))


def phone(rng):
    return f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"


def email(rng):
    return f"{rng.choice('abcde')}.{rng.choice('fgh')}{rng.randint(1, 99)}@{rng.choice(['mail', 'post'])}{rng.randint(1, 9)}.example.{rng.choice(['com', 'org'])}"


def test_check_digit():
    assert luhn("79927398713") and not luhn("79927398710") and luhn("4111111111111111")


def test_strict_spans_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["@", ".", "a", "B-c", "_", " ", "-", "+", "(", ")", "7", "12", "255", "256", "0", "é", "x@y.z", "1.2.3.4", "@a.b@c.d", "00001.2.3.4"]
    found = 0
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) + rng.choice(["", card(rng), phone(rng), " " + card(rng)])
        assert strict_spans(text) == plain_spans(text)
        found += len(plain_spans(text))
    assert found > 4000


def test_long_texts_take_linear_time():
    started = time.time()
    for text in ("1" * 300_000, "a" * 300_000, "1-" * 150_000, "1." * 150_000, "+1" + "(" * 300_000, "a at " * 60_000):
        assert {kind for kind, _, _ in strict_spans(text)} <= {"ip"} and len(candidates(text)) < len(text)
    assert time.time() - started < 30  # quadratic searches would take hours


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    words = "the order of this report was sent to us on monday after lunch".split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(5, 20)))
    texts = [f"{prose()} {rng.choice((card, phone, email))(rng)} {prose()} {rng.choice((card, phone, email))(rng)} {prose()}" for _ in range(900)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts


def test_looser_forms_are_found_in_unseen_documents(spark, documents):
    rows, texts = documents
    detector = fit_detector(rows.where("doc_id < 600"))
    loose = [rewritten(t) for t in texts[600:]]
    found = find_personal_data(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(loose)], "doc_id long, text string"), detector).collect()
    right = caught = true = 0
    for row in found:
        text, marks = loose[row.doc_id]
        spans = [(s.start, s.end) for s in row.personal if s.kind.startswith("likely")]
        near = lambda a, b: abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
        right += sum(any(near(s, m) and m[2] for m in marks) for s in spans)
        caught += len(spans)
        strict = strict_spans(text)
        true += sum(m[2] and not any(a < m[1] and m[0] < b for _, a, b in strict) for m in marks)
    assert right / caught > 0.95 and right / true > 0.8 and true > 200, (right, caught, true)


def test_every_document_is_learned_from(spark, documents):
    rows, _ = documents
    few = rows.where("doc_id < 300")
    among_many = few.union(spark.range(1000, 61_000).selectExpr("id", "'nothing to find'"))
    alone, found = fit_detector(few), fit_detector(among_many)
    assert found.thresholds == alone.thresholds
    assert (found.trees.feature == alone.trees.feature).all() and (found.trees.value == alone.trees.value).all()


def test_odd_documents(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "x@y.zz, +1 555 010 0199", 5), (3, "x@y.zz, +1 555 010 0199", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, Personal long")
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.personal], r.redacted) for r in find_personal_data(frame, fit_detector(frame)).collect()]
    both = (3, [("email", 0, 6), ("phone", 8, 23)], "[email], [phone]")
    assert found == [(1, [], ""), (2, [], ""), both, both]
    empty = frame.where("doc_id > 9")
    assert fit_detector(empty) is None and find_personal_data(empty).count() == 0
