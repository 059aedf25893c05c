"""Grade documents by ordinal regression on hashed words.

The cumulative-link model has one weight for each hashed feature and ordered
thresholds between the grades: a text's score is the mean weight of its
features, and P(grade > j) = sigmoid(score - threshold j). From these follow the
expected grade and the probability of reaching the wanted grade, by which texts
are kept. Features are the words, the last two bytes of words (which show
clutter such as "!!") and words said twice in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.words import mix, slices, text_bytes, words

BITS = 18
#: Rated documents that the model learns from, at most; they are chosen by a hash of doc_id.
SAMPLE = 8_000
TURNS, RATE, DECAY, SCALE = 300, 0.3, 1e-6, 60.0


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word's three features."""
    data, at = text_bytes(batch.column("text"))
    w = words(data, at)
    row = np.repeat(np.arange(len(batch)), np.diff(w.bounds))
    last = data[w.ends - 1].astype(np.uint64) if len(row) else np.zeros(0, np.uint64)
    before = np.where(w.ends - w.starts > 1, data[w.ends - 2], 0).astype(np.uint64) if len(row) else last
    again = np.append(False, (w.hashes[1:] == w.hashes[:-1]) & (row[1:] == row[:-1])) if len(row) else np.zeros(0, bool)
    hashes = [w.hashes, mix(last + before * np.uint64(256) + np.uint64(1 << 20)), mix(again + np.uint64(1 << 21))]
    return np.tile(row, 3), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int32)


def _means(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    return SCALE * np.bincount(row, value, n) / np.maximum(np.bincount(row, minlength=n), 1)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        row, feature = _features(b)
        keys, counts = np.unique(row.astype(np.int64) << BITS | feature, return_counts=True)
        at = np.searchsorted(keys >> BITS, np.arange(len(b) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x.astype(np.int32))) for x in (keys & ((1 << BITS) - 1), counts)]
        yield pa.RecordBatch.from_arrays([b.column("grade"), *lists], ["grade", "features", "counts"])


def fit(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from documents (doc_id, text) rated (doc_id, grade), grades from 0 up.

    At most sample ratings are used. A document with several ratings counts by
    the lowest; null ratings don't count. None if there are not two grades.
    """
    rated = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rated), "doc_id").select("grade", "text")
    t = texts.mapInArrow(_sampled, "grade int, features array<int>, counts array<int>").toArrow()
    grade = t.column("grade").to_numpy()
    if len(np.unique(grade)) < 2:
        return None
    size = np.array([len(x) for x in t.column("counts")])
    row = np.repeat(np.arange(len(t)), size)
    feature, count = (t.column(c).combine_chunks().flatten().to_numpy() for c in ("features", "counts"))
    share = SCALE * count / np.maximum(np.bincount(row, count, len(t)), 1)[row]
    levels = int(grade.max())
    weights, gaps = np.zeros(1 << BITS), np.append(-2.0, np.zeros(levels - 1))
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, gaps)]
    for turn in range(1, TURNS + 1):
        limits = gaps[0] + np.append(0, np.cumsum(np.exp(gaps[1:])))
        p = 1 / (1 + np.exp(limits - np.bincount(row, share * weights[feature], len(t))[:, None]))
        # P(grade) = P(above the limit below) - P(above the limit over it); its log's slope in both limits.
        low, high = np.column_stack([np.ones(len(t)), p]), np.column_stack([p, np.zeros(len(t))])
        i = np.arange(len(t))
        own = np.maximum(low[i, grade] - high[i, grade], 1e-9)
        slope = np.zeros((len(t), levels))
        has = grade > 0
        slope[i[has], grade[has] - 1] -= (low * (1 - low))[i, grade][has] / own[has]
        has = grade < levels
        slope[i[has], grade[has]] += (high * (1 - high))[i, grade][has] / own[has]
        limit = slope.mean(0)
        pull = np.cumsum(limit[::-1])[::-1]
        steps = (np.bincount(feature, share * -slope.sum(1)[row], 1 << BITS) / len(t) - DECAY * weights,
                 np.append(pull[0], pull[1:] * np.exp(gaps[1:])))
        for x, g, (m, v) in zip((weights, gaps), steps, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += RATE * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8) * (0.1 if x is gaps else 1)
    return Model(weights.astype(np.float32), gaps[0] + np.append(0, np.cumsum(np.exp(gaps[1:]))))


def _tails(batch: pa.RecordBatch, model: Model) -> np.ndarray:
    """P(grade > j) of each row."""
    row, feature = _features(batch)
    return 1 / (1 + np.exp(model.thresholds - _means(row, model.weights[feature], len(batch))[:, None]))


def grades(docs: DataFrame, model: Model | None, wanted: int = 2, least: float = 0.4) -> DataFrame:
    """Each document's expected grade, and whether it reaches the wanted grade with a probability of least or more.

    Returns doc_id, expected_grade, p_wanted and kept for each row. A text
    without words scores 0. Without a model all are kept and the figures null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return texts.selectExpr("doc_id", "cast(null as double) expected_grade", "cast(null as double) p_wanted", "true kept")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            p = _tails(b, shared.value)
            top = p[:, min(wanted, p.shape[1]) - 1]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(p.sum(1)), pa.array(top), pa.array(top >= least)],
                                             ["doc_id", "expected_grade", "p_wanted", "kept"])
    return texts.mapInArrow(run, "doc_id long, expected_grade double, p_wanted double, kept boolean")


def good_documents(docs: DataFrame, model: Model | None, wanted: int = 2, least: float = 0.4) -> DataFrame:
    """docs, all columns, without those that grades rejects."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            p = _tails(b, shared.value)
            yield b.filter(pa.array(p[:, min(wanted, p.shape[1]) - 1] >= least))
    return docs.mapInArrow(run, docs.schema)


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality, toxic): 0 poor, 1 well written but toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades of all documents by a model that learns from the labels."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grades(docs, fit(docs, ratings(labels)))
