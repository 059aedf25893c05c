import random
import re
from collections import Counter
from math import log

import pytest

from vaultline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    """Every document scored for every item."""
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    n_docs, n_terms, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    out = []
    for i, ts in wanted.items():
        scores = []
        for d, c in held:
            m = 50 + 50 * c.total() * n_docs // n_terms
            s = sum(int(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in ts if t in c)
            scores += [(-s, d)] if s > 0 else []
        out += [(i, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("bucket, top", [(16, 3), (4096, 50)])
def test_equals_scoring_everything(spark, monkeypatch, bucket, top):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rng = random.Random(top)
    vocabulary = ["".join(rng.choice("abCDé中1") for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice([5, 40, 300])]) + rng.choice([" ", "\n", "-", "_", "\x7f"]) for _ in range(n))
    docs = [(i * 7 % 1009, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(900)]
    docs += [(2000 + i, docs[4][1]) for i in range(120)] + [(5000, None), (5001, " .,-"), (5002, text(20_000))]
    items = [(i, text(rng.choice([1, 3, 10, 40]))) for i in range(25)] + [(3, "Ab é"), (30, None), (31, ""), (32, "unknownterm"), (None, "a b"), (33, docs[4][1])]
    got = lexical_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(6), spark.createDataFrame(items, "item_id long, text string"), top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert found(got) == plain_search(docs, items, top)


def test_items_in_turns(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 4)
    docs, items = [(1, "a b c"), (2, "b c d"), (3, "x")], [(1, "a"), (2, "b"), (3, "D c")]
    got = lexical_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found(got) == plain_search(docs, items, 50)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert found(lexical_search.ranked_search(docs, some.toDF("item_id", "text"))) == []
    assert found(lexical_search.ranked_search(some, items)) == []
