"""Score documents by a masked language model.

Each word is predicted from the two words on either side; a document's score is
the sum of the log-probabilities of all its words (its pseudo-log-likelihood).
The network adds up an embedding for each neighbour, applies tanh and gives
every token a probability. Tokens are the most frequent words of the corpus;
other words share tokens by their ending. Among the words of an ending, each has
the share that it has in the corpus, and words that the corpus lacks have that of
one more word seen once. So the score depends on every word.

The counts of all words stay in Spark. Only the COMMON ones are sent to every
task; the other words of the documents are joined to their counts.

Training reads the whole corpus ROUNDS times. Every task trains on its own
documents, then the parameters are averaged by the tasks' word counts; Spark
adds them up, so the driver gets one set however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.words import mix, slices, text_bytes, words
from vaultline.session import work_dir

FREQUENT, ENDINGS = 80, 48
TOKENS, WIDTH = FREQUENT + ENDINGS, 16
PLACES = (-2, -1, 1, 2)
ROUNDS, RATE, BATCH = 2, 0.05, 2048
#: Most words whose counts every task holds.
COMMON = 200_000
#: The lowest bits of a word's hash give way to its ending.
_LOW = np.uint64(63)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


class Model(NamedTuple):
    """Hashes of the frequent words; neighbour embeddings (one more token stands for no word), output weights and biases, end to end.

    Then hashes of the common words with log(count + 1), the logarithm of each
    ending's sum of count + 1, and all counts (word, n).
    """

    frequent: np.ndarray
    values: np.ndarray
    common: np.ndarray
    common_logs: np.ndarray
    ending_logs: np.ndarray
    counts: DataFrame | None


SHAPES = [(len(PLACES), TOKENS + 1, WIDTH), (TOKENS, WIDTH), (TOKENS,)]
SIZE = sum(int(np.prod(s)) for s in SHAPES)


def _parts(values: np.ndarray) -> list[np.ndarray]:
    return [x.reshape(s) for x, s in zip(np.split(values, np.cumsum([np.prod(s) for s in SHAPES])[:-1]), SHAPES)]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash with its ending, and where each text's words begin; A-Z count as a-z."""
    data, at = text_bytes(batch.column("text"))
    w = words(data, at)
    if not len(w.hashes):
        return w.hashes, w.bounds
    last = _FOLD[data[w.ends - 1]] + _FOLD[data[np.maximum(w.ends - 2, w.starts)]] * np.uint64(256)
    return w.hashes & ~_LOW | mix(last) % np.uint64(ENDINGS), w.bounds


def _find(word: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
    place = np.searchsorted(table, word).clip(0, len(table) - 1)
    return place, table[place] == word


def _tokens(batch: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word, its token, its neighbours' tokens, and where each text's words begin."""
    word, bounds = _words(batch)
    if not len(word):
        return word, np.zeros(0, np.int64), np.zeros((0, len(PLACES)), np.int64), bounds
    place, there = _find(word, frequent)
    token = np.where(there, place, FREQUENT + (word & _LOW).astype(np.int64))
    row, i = np.repeat(np.arange(len(batch)), np.diff(bounds)), np.arange(len(token))
    near = np.full((len(token), len(PLACES)), TOKENS, np.uint8)
    for k, d in enumerate(PLACES):
        j = (i + d).clip(0, len(token) - 1)
        near[:, k] = np.where((i + d == j) & (row[j] == row), token[j], TOKENS)
    return word, token, near, bounds


def _forward(near: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer, and the score of every token (a row each), shifted alike for each word."""
    inward, outward, bias = parts
    hidden = inward[0].take(near[:, 0], 0)
    for k in range(1, len(PLACES)):
        hidden += inward[k].take(near[:, k], 0)
    np.tanh(hidden, hidden)
    logits = outward @ hidden.T
    logits += bias[:, None]
    logits -= logits.max(0)
    return hidden, logits


def _learn(token: np.ndarray, near: np.ndarray, values: np.ndarray, past: np.ndarray) -> None:
    """One step down the slope of the mean log-probability (AdaGrad), in place."""
    parts, slope = _parts(values), np.zeros_like(values)
    inward, outward, bias = _parts(slope)
    hidden, error = _forward(near, parts)
    np.exp(error, error)
    total = error.sum(0)
    error[token, np.arange(len(token))] -= total
    share = 1 / (total * np.float32(len(token)))
    outward[:], bias[:] = error @ (hidden * share[:, None]), error @ share
    back = (parts[1].T @ error).T * (share[:, None] * (1 - hidden**2))
    which = (near + np.arange(len(PLACES), dtype=np.uint16) * np.uint16(TOKENS + 1)).T.ravel()
    order = np.argsort(which, kind="stable")
    first = np.flatnonzero(np.diff(which[order].astype(np.int32), prepend=-1))
    inward.reshape(-1, WIDTH)[which[order[first]]] = np.add.reduceat(back.take(order % len(token), 0), first, 0)
    past += slope**2
    values -= RATE * slope / np.sqrt(past)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        h, n = np.unique(_words(b)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["word", "n"])


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """At most so many words: all whose count is of a high enough magnitude, which a short list of magnitudes tells."""
    magnitude = F.floor(8 * F.log2("n"))
    left, least = most, 0
    for m, words in sorted(counts.groupBy(magnitude).count().collect(), reverse=True):
        left -= words
        if left < 0:
            least = m + 1
            break
    return counts.where(magnitude >= least)


def fit(docs: DataFrame) -> Model:
    """Train on all documents (doc_id, text). Without any words the model is left as it starts."""
    spark, texts = docs.sparkSession, _texts(docs)
    path = f"{work_dir(spark, 'words')}/counts"
    texts.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    top = _most_frequent(counts, COMMON).toPandas().sort_values(["n", "word"], ascending=[False, True])
    common = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    rest = counts.where(~F.col("word").isin(top["word"][:FREQUENT].tolist())).groupBy(F.col("word").bitwiseAND(int(_LOW)).alias("ending"))
    sums = {r.ending: r.n for r in rest.agg((F.sum("n") + F.count("n")).alias("n")).collect()}
    model = Model(np.sort(common[:FREQUENT]), np.random.default_rng(3).normal(0, 0.1, SIZE).astype(np.float32),
                  common[order], np.log1p(top["n"].to_numpy(float))[order], np.log1p([sums.get(e, 0) for e in range(ENDINGS)]), counts)
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model._replace(counts=None))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            values, past, n = shared.value.values.copy(), np.full(SIZE, 1e-4, np.float32), 0
            for b in slices(batches, "text"):
                _, token, near, _ = _tokens(b, shared.value.frequent)
                for i in range(0, len(token), BATCH):
                    _learn(token[i:i + BATCH], near[i:i + BATCH], values, past)
                n += len(token)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([values.tolist()], pa.list_(pa.float32()))], ["n", "parameters"])

        mean = (texts.mapInArrow(train, "n long, parameters array<float>").select("n", F.posexplode("parameters").alias("place", "value"))
                .groupBy("place").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).toPandas())
        if len(mean):
            model.values[mean["place"].to_numpy()] = mean["value"].to_numpy()
    return model


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_words, log_likelihood (the sum over all words) and mean_log_likelihood of each document row.

    Texts without words have a sum of 0 and no mean. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model._replace(counts=None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        parts = _parts(m.values)
        for b in slices(batches, "text"):
            word, token, near, bounds = _tokens(b, m.frequent)
            logs = np.zeros(len(token) + 1)
            for i in range(0, len(token), BATCH):
                t = token[i:i + BATCH]
                _, logits = _forward(near[i:i + BATCH], parts)
                own = logits[t, np.arange(len(t))]
                logs[i + 1:i + 1 + len(t)] = own - np.log(np.exp(logits, logits).sum(0))
            rare = np.flatnonzero(token >= FREQUENT)
            place, there = _find(word[rare], m.common)
            logs[rare + 1] += np.where(there, m.common_logs[place] if len(m.common) else 0, 0) - m.ending_logs[token[rare] - FREQUENT]
            sums = np.cumsum(logs)
            rare = rare[~there]
            sent = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(word[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]), sent],
                                             ["doc_id", "n_words", "total", "rare"])

    path = f"{work_dir(spark, 'scores')}/scored"
    scored = _texts(docs).mapInArrow(run, "doc_id long, n_words long, total double, rare array<long>")
    scored.withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    counted = (scored.select("key", F.explode("rare").alias("word")).join(model.counts, "word")
               .groupBy("key").agg(F.sum(F.log1p("n")).alias("more")))
    sums = scored.drop("rare").join(counted, "key", "left").withColumn("log_likelihood", F.col("total") + F.coalesce("more", F.lit(0.0)))
    return sums.select("doc_id", "n_words", "log_likelihood",
                       F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model trained on them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return scores(docs, fit(docs))
