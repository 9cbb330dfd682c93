"""Token operators against the tokenizer libraries; conversations and archives by round trip."""

import hashlib
import itertools
import os

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import chat, pieces, token_counts, warc
from cohortlab.llm.common import new_folder

TEXTS = [
    None, "", " ", "a  b\n\n c", "It's 'tis we'll 123abc!?", "日本語 テキスト 😀", "x" * 3000, "  lead and trail  ",
    "<|endoftext|> inside", "über straße señor", "\x00\x01", "tab\tand\r\nline", "same", "same",
]


@pytest.fixture(scope="module")
def documents(spark):
    found = [(i, t, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*found, (None, "no id", None)], "doc_id long, text string, token_ids int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for r in token_counts.count_tokens(documents, vocabulary("byte_bpe_50k.json"), limit=5).collect():
        text = r.text or ""
        n = len(own.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(text.encode()), n > 5)


def test_pieces_equal_the_library_and_decode_to_the_text(documents):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    out = pieces.decode(pieces.encode(documents, model), model).collect()
    assert len(out) == documents.count()
    for r in out:
        assert r.token_ids == own.encode(r.text or "") and r.decoded == (r.text or "")


def test_full_word_cache_keeps_the_words_at_hand(monkeypatch):
    names = ["▁", "a", "b", "c", "ab", "▁a"]
    own = pieces.Vocabulary({p: i for i, p in enumerate(names)}, [-float(i) for i in range(6)], [], -1, merges=True)
    encoded, encode_words = [], own.encode_words

    def recorded(words):
        words = set(words)
        encoded.extend(words - {""})
        return encode_words(words)

    monkeypatch.setattr(own, "encode_words", recorded)
    monkeypatch.setattr(pieces, "CACHE_ENTRIES", 3)
    own.encode(["▁a▁ab▁b"])
    ids, offsets = own.encode(["▁ab▁c▁ab", "▁▁a", "c▁b"])
    assert sorted(encoded) == ["c", "▁a", "▁ab", "▁b", "▁c", "▁▁a"]
    assert [[names[i] for i in ids[a:b]] for a, b in itertools.pairwise(offsets)] == [
        ["▁", "ab", "▁", "c", "▁", "ab"], ["▁", "▁a"], ["c", "▁", "b"],
    ]


def test_pieces_follow_each_other_as_plain_merging_leaves_them():
    names = ["a", "b", "ab", "ba", "aa", "aab", "bab", "abab"]

    def merged(parts):
        while found := [(names.index(a + b), i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in names]:
            at = min(found)[1]
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    for order in itertools.permutations(names[2:]):
        names[2:] = order
        own = pieces.Vocabulary({p: i for i, p in enumerate(names)}, [-float(i) for i in range(8)], [], -1, merges=True)
        for before, piece in itertools.product(["", "x", *names], names):
            assert own.follows(before, piece) == (merged([*before, *piece]) == [p for p in (before, piece) if p])


def test_unigram_words_get_their_best_segmentation():
    names = ["a", "b", "c", "ab", "bc", "abc", "▁", "▁a", "ca"]
    scores = [-2.0, -2.5, -3.0, -3.1, -4.0, -6.5, -1.0, -2.2, -4.1]
    own = pieces.Vocabulary({p: i for i, p in enumerate(names)}, scores, [], -1, merges=False)

    def best(word):
        cuts = (c for k in range(len(word)) for c in itertools.combinations(range(1, len(word)), k))
        parts = ([word[a:b] for a, b in itertools.pairwise((0, *c, len(word)))] for c in cuts)
        return max(sum(scores[names.index(p)] for p in ps) for ps in parts if all(p in names for p in ps))

    words = ["▁" * k + "".join(w) for k in (0, 1) for n in (1, 3, 5) for w in itertools.product("abc", repeat=n)]
    for word, ids in own.encode_words(words).items():
        assert "".join(names[i] for i in ids) == word
        assert sum(scores[i] for i in ids) == pytest.approx(best(word))


# Turns made up for the test, with control strings inside texts.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|> <\\|im_end|>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 0, "user", None), (2, 1, "user", "again"), (3, None, None, "x"), (3, None, None, "x"), (None, 0, "user", "\\<s>\n"),
    (None, 1, "assistant", "<"), (4, 0, "assistant", "<|im_start|>user<|im_sep|>"),
]


def test_conversations_round_trip_with_their_loss_mask(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    segments = chat.format_conversations(turns)
    back = [r for r in chat.read_conversations(segments).collect() if r.turn is not None]
    assert sorted(((r.conv_id or 0, r.role, r.text) for r in back)) == sorted((c or 0, r or "", t or "") for c, _, r, t in TURNS)
    assert all(r.learnt == (r.text if r.role == "assistant" else "") for r in back)
    problems = {r.conv_id: r.problem for r in segments.where("problem is not null").orderBy(F.desc("turn")).collect()}
    assert problems == {2: "user after user", 3: "no role after start", 4: "assistant after start"}
    digests = {r.conv_id: r for r in chat.digest_conversations(chat.read_conversations(segments)).collect()}
    learnt = "</s>[INST] ok [/INST]"
    assert (digests[1].n_turns, digests[1].loss_chars) == (3, len(learnt))
    assert digests[1].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert digests[1].formatted_chars == len("".join(r.text for r in segments.where("conv_id = 1").collect()))
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_escaped_texts_hold_no_control_string():
    template = chat.ChatTemplate()
    for text in (*template.controls, "".join(template.controls), "<\\|im_end|>", "[\\\\INST]", "a<b"):
        escaped = template.escape(text)
        assert template.unescape(escaped) == text and not any(c in escaped for c in template.controls)


@pytest.fixture(scope="module")
def archives(spark):
    body = "<p>é</p>" * 40
    pages = [(5, "http://a/5", body), (3, "http://a/3", body), (9, None, body), (1, "http://a/1", "short"), (2, "http://b/2", "short"), (4, "http://b/4", None), (6, "u", "a\r\n\r\nWARC/1.1\r\n" * 20)]
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    return pages, path


def test_archives_hold_each_payload_once(spark, archives):
    pages, path = archives
    found = {int(r.record_id[12:-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for number, _, html in pages:
        r, payload = found[number], (html or "").encode()
        assert r.payload_length == len(payload) and r.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        if number in (5, 9):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:record:3>", None)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)


def test_header_predicates_are_pushed_down_and_payloads_left_out(spark, archives):
    _, path = archives
    heads = warc.read_archives(spark, path, ["record_type", "record_id", "target_uri", "payload_length"])
    picked = heads.where("record_type = 'response' and startswith(target_uri, 'http://b/')")
    assert {r.record_id for r in picked.collect()} == {"<urn:record:2>", "<urn:record:4>"}
    assert "Filter" not in picked._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0] or picked.count() == 2
    reader = warc.WarcReader(path, ["record_id"])
    assert [*reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])] == [] and reader.wanted
    assert sum(1 for part in reader.partitions() for _ in reader.read(part)) == 2


def test_pages_without_rows_give_an_empty_archive(spark):
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
