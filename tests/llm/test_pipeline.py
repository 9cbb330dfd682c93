"""The whole corpus pipeline on a few documents made up for the test."""

import random

import pandas as pd

import corpus_pipeline


def sentences(seed, n, length=12):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeioubcdfgst") for _ in range(draw.randint(2, 8)))
    return [" ".join(word() for _ in range(length)) + "." for _ in range(n)]


def edited(lines, seed, changes):
    """The lines with one other word in some of them, behind the leading ones."""
    draw, lines = random.Random(seed), list(lines)
    for i in draw.sample(range(len(lines)), changes):
        words = lines[i].split(" ")
        words[draw.randint(4, 10)] = "xyz"
        lines[i] = " ".join(words)
    return lines


def test_near_copies_leave_no_fragments_and_unique_texts_stay(spark, tmp_path):
    base = sentences(1, 8)
    unique = [sentences(s, 6) for s in range(10, 16)]
    leak = sentences(99, 3)
    copies = [base, *[edited(base, i, 1 + i % 5) for i in range(6)], base]
    # Ids repeat between different texts, and two unique texts have none.
    rows = [*zip(range(8), copies), *zip([0, 1, 20, 21, None, None], unique), (30, sentences(50, 4) + leak), (31, None), (32, [])]
    docs = pd.DataFrame(
        [(i, None if t is None else "\n".join(t), "en", "s") for i, t in rows], columns=["doc_id", "text", "lang", "source"]
    ).astype({"doc_id": "Int64"})
    docs["n_chars"] = docs.text.str.len().astype("Int64")
    docs.to_parquet(tmp_path / "documents.parquet")
    pd.DataFrame({"item_id": [1], "text": [" ".join(leak)]}).to_parquet(tmp_path / "benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(out.text) == sorted("\n".join(t) for t in [base, *unique])
    assert (out.token_ids.str.len() > 20).all() and (out.n_chars == out.text.str.len()).all()
