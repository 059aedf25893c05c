import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from vaultline.llm import memory, sentence_pieces

# Made-up text: white space of all kinds, the mark that stands for it, characters beyond the vocabulary, names of control pieces.
ODD = [None, "", " ", "a", "   a   b ", "▁", "▁▁ x", "\t\n\r", "tab\tbed", "the end", "\x00", "中文 text", "😀 🤷‍♀️", "<s></s><unk><0x0A>", "é", "a" * 3000, " " * 999, "ﬁ ﬂ"]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.vocabulary()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def invented_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choice("  ▁\n\taeinrst theç中é.,'#0") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_ids_equal_the_librarys(model, library):
    texts = invented_texts(5000) + [t or "" for t in ODD]
    ids = [memoryview(x).cast("i").tolist() for x in sentence_pieces.pieces(model).encode(texts)]
    assert ids == library.encode(texts, add_eos=True)


def test_cuts_only_where_no_piece_goes_on():
    cut = sentence_pieces.word_pattern(["▁ab", "bc", "▁", "..", ".)", "x"]).findall
    assert cut("▁▁abca..)▁.xyz▁") == ["▁▁abca", "..)", "▁.", "xyz", "▁"]
    assert sentence_pieces.word_pattern(["a▁b"]).findall("a▁\nb c") == ["a▁\nb c"]


def test_full_memory_changes_nothing(model, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 2000)
    small = sentence_pieces.Pieces(model)
    texts = invented_texts(400)
    got = [x for i in range(0, 400, 20) for x in small.encode(texts[i:i + 20])]
    assert [memoryview(x).cast("i").tolist() for x in got] == library.encode(texts, add_eos=True)
    assert small.known.used < 200_000


def test_memory_keeps_what_it_is_asked_for():
    known = memory.Memory(300)
    for keys in ({"a", "b"}, {"b", "c"}, {"c", "d", "a"}):
        known.learn(keys, lambda new: [(k, k.encode()) for k in new])
        assert all(known[k] == k.encode() for k in keys)


def test_round_trip_and_digests(spark, model, library):
    texts = ODD + ["a", "a"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokens = sentence_pieces.encode(docs, model)
    expected = {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in tokens.collect()} == expected
    assert {r.doc_id: r.text for r in sentence_pieces.decode(tokens, model).collect()} == {i: library.decode(x) for i, x in expected.items()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {tuple(r) for r in sentence_pieces.piece_digests(docs, model).collect()} == {
        (i, len(x), sha(" ".join(map(str, x))), sha(library.decode(x)), True) for i, x in expected.items()}


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.piece_digests(docs, model).collect() == sentence_pieces.encode(docs, model).collect() == []
