"""The pipeline on a small made-up corpus, odd rows included."""

import random

import numpy as np

import corpus_pipeline
from vaultline.llm import byte_bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_keeps_good_documents_once(spark, scratch):
    rng = random.Random(4)
    good, poor = (["".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(300)] for letters in ("aeinrst", "kqxz01"))
    text = lambda words, n=90: " ".join(rng.choices(words, k=n)) + "."
    docs = [(i, text(good if i % 2 else poor)) for i in range(400)]
    item = text(good, 30)
    odd = {500: docs[1][1], 501: docs[1][1] + " more", 502: text(good) + " " + item + " " + text(good), 503: None, 504: "",
           505: text(good) + " password = Xk29vQpL7mZt4Rw8 " + text(good)}
    docs += odd.items()
    write(spark, scratch, docs, [(i, i % 2, 0) for i in range(400)], [(1, item), (2, None)])
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = {i for i in got if i < 400}
    assert len(kept & set(range(1, 400, 2))) > 190 and len(kept & set(range(0, 400, 2))) < 10
    assert 1 in got and not {500, 501, 502} & set(got) and 505 in got
    codec = byte_bpe.codec(byte_bpe.vocabulary())
    assert codec.decode(np.array(got[1])).decode() == dict(docs)[1]
    assert b"Xk29vQpL7mZt4Rw8" not in codec.decode(np.array(got[505]))


def test_empty_tables(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
