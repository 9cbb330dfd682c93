"""Openings shared by conversations, against a plain trie (all turns are made up for the test)."""

import hashlib
import random

import pytest

from cohortlab.llm import prefix_trie
from cohortlab.llm.prefix_trie import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(conversations):
    """Every opening of ``conversations`` (id to turns) by a dictionary of prefixes."""
    members = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = members[node[:-1]][0] if node else None
        out.add((own[0], len(node), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("slice_turns", [300_000, 60, 1])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, slice_turns):
    monkeypatch.setattr(prefix_trie, "SLICE_TURNS", slice_turns)
    rng = random.Random(7)
    conversations = {}
    for c in range(90):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bcd"])) for _ in range(rng.randint(0, 5))]
        conversations[c * 3 - 40] = [("user", "hello")] * 2 if c % 3 == 0 else turns  # a third are copies
    rows = [(c, i or None, r, t, "extra") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in shared_openings(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    expected = plain_nodes(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 5, "user", "b", ""), (1, 5, "user", "b", ""), (2, 9, "", "", "")]
    found = {tuple(r)[:7] for r in shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)}


def test_no_conversations(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
