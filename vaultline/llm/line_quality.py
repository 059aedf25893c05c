"""Keep documents whose lines are mostly content.

A linear-chain conditional random field labels each line as content or
boilerplate from its make-up (letters, capitals, symbols, repeats, length), from
whether many documents share it, and from its neighbours' labels. Viterbi decoding
gives the best sequence; the share of words in content lines decides. Plain rules on
length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.words import mix, shingles, slices, text_bytes, words
from vaultline.session import work_dir

#: Labelled documents that the model learns from, at most; they are chosen by a hash of doc_id.
SAMPLE = 3_000
LEAST_WORDS, MOST_REPEATED, LEAST_CONTENT = 50, 50, 50
TURNS, RATE, DECAY = 150, 0.3, 1e-4
FEATURES = 14
#: A line is shared if it stands beside this many different neighbours, however many documents there are.
#: Copies of a document repeat the neighbours too: one in SHARED_COPIES must differ.
SHARED, SHARED_COPIES = 8, 5


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOL, _UPPER, _DIGIT = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b"0123456789")
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STOP, _FIRST = _table(b".?:;,\"')"), _table(bytes([*range(128), *range(192, 256)]))


class Model(NamedTuple):
    """Scores of content over boilerplate: by feature; scores of each pair of labels in a row.

    shared holds the hashes of the shared lines in the documents learned from, common those of all documents (line).
    """

    weights: np.ndarray
    moves: np.ndarray
    shared: np.ndarray | None = None
    common: DataFrame | None = None


class Lines(NamedTuple):
    """Lines with a word: text i has lines bounds[i] to bounds[i + 1]."""

    features: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray | None = None


def _line_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the words first[i] to last[i] of each line i, in their order."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first, last - first)
    return mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _STEP), first))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line, and a hash of the two words before it and after it."""
    for b in slices(batches, "text"):
        data, at = text_bytes(b.column("text"))
        w = words(data, at, fold=False)
        cuts = np.unique(np.concatenate([at, np.flatnonzero(data == 10) + 1]))
        first, last = np.searchsorted(w.starts, cuts[:-1]), np.searchsorted(w.starts, cuts[1:])
        first, last = first[last > first], last[last > first]
        row = np.searchsorted(w.bounds, first, "right") - 1
        beside = np.zeros(len(first), np.uint64)
        for k, word in enumerate((first - 2, first - 1, last, last + 1)):
            inside = (word >= w.bounds[row]) & (word < w.bounds[row + 1])
            beside[inside] += mix(w.hashes[word[inside]] + np.uint64(k))
        yield pa.RecordBatch.from_arrays([pa.array(_line_hashes(w.hashes, first, last).view(np.int64)), pa.array(beside.view(np.int64))], ["line", "beside"])


def _shared(docs: DataFrame) -> DataFrame:
    """line: hashes of the lines that many different documents (doc_id, text) share."""
    lines = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_neighbours, "line long, beside long")
    # Counted by line and neighbours first, so a very common line doesn't land in one task.
    counts = lines.groupBy("line", "beside").count().groupBy("line").agg(F.count("*").alias("places"), F.sum("count").alias("times"))
    path = f"{work_dir(docs.sparkSession, 'line_quality')}/shared"
    counts.where((F.col("places") >= SHARED) & (F.col("places") * SHARED_COPIES >= F.col("times"))).select("line").write.parquet(path)
    return docs.sparkSession.read.schema("line long").parquet(path)


def _hashes(lines: DataFrame) -> np.ndarray:
    return np.sort(lines.toArrow().column("line").to_numpy().view(np.uint64))


def shared_lines(docs: DataFrame) -> np.ndarray:
    """The hashes of all shared lines, in order; for documents whose shared lines fit in memory."""
    return _hashes(_shared(docs))


def _marks(known: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the line before, the line after and the line itself are shared; row is each line's text."""
    same = row[1:] == row[:-1]
    return np.column_stack([np.append(False, known[:-1] & same)[: len(row)], np.append(known[1:] & same, False)[: len(row)], known])


def measure(batch: pa.RecordBatch, shared: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts of each text, and its lines; shared holds the hashes of shared lines, in order."""
    data, at = text_bytes(batch.column("text"))
    w, n = words(data, at, fold=False), len(batch)
    h, when = shingles(w, 3)
    own = np.repeat(np.arange(n), np.diff(when))
    _, code, times = np.unique(mix(h + own.astype(np.uint64) * _STEP), return_inverse=True, return_counts=True)
    begin = w.bounds[own] + np.arange(len(h)) - when[own]
    begin = begin[times[code] > 1]
    covered = np.zeros(len(w.hashes) + 3, bool)
    for k in range(3):
        covered[begin + k] = True

    def total(mask: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask, dtype=np.int64))
        return sums[high] - sums[low]

    # Lines end at line feeds and at the ends of texts.
    cuts = np.unique(np.concatenate([at, np.flatnonzero(data == 10) + 1]))
    low, high = cuts[:-1], cuts[1:]
    first, last = np.searchsorted(w.starts, low), np.searchsorted(w.starts, high)
    has = last > first
    low, high, first, last = low[has], high[has], first[has], last[has]
    row = np.searchsorted(at, low, "right") - 1
    ends = np.where(data[high - 1] == 10, high - 1, high) if len(high) else high
    seen, repeated, raw = set(), np.zeros(len(low), bool), data.tobytes()
    for i, (r, a, b) in enumerate(zip(row.tolist(), low.tolist(), ends.tolist())):
        key = (r, raw[a:b])
        repeated[i] = key in seen
        seen.add(key)
    size, number = np.maximum(high - low, 1), last - first
    letters = np.maximum(total(_LETTER[data], low, high), 1)
    again = np.append(False, w.hashes[1:] == w.hashes[:-1])[: len(w.hashes)]
    hashes = _line_hashes(w.hashes, first, last)
    x = np.column_stack([
        np.ones(len(low)), total(_UPPER[data], low, high) / letters, 5 * total(_SYMBOL[data], low, high) / size, 5 * total(data == 33, low, high) / size,
        total(_DIGIT[data], low, high) / size, _STOP[data[w.ends[last - 1] - 1]] if len(low) else np.zeros(0), number <= 3, 1 / np.maximum(number, 1),
        total(again, first, last) / np.maximum(number, 1), repeated, total(covered[: len(w.hashes)], first, last) / np.maximum(number, 1),
        # Good documents begin and end with shared lines too, so these say little about the lines beside them.
        _marks(np.isin(hashes, shared), row)])
    inside = _FIRST[data]
    counts = {
        "n_words": np.diff(w.bounds), "word_chars": total(inside & ~_table(bytes([9, 10, 11, 12, 13, 32]))[data], at[:-1], at[1:]),
        "n_symbols": total(_SYMBOL[data], at[:-1], at[1:]), "n_dup_lines": np.bincount(row, repeated, n).astype(np.int64),
        "n_repeat_words": total(covered[: len(w.hashes)], w.bounds[:-1], w.bounds[1:])}
    return counts, Lines(x, number, np.searchsorted(row, np.arange(n + 1)), hashes)


def _in_step(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a sequence, the sequences that reach it (longest first) and their lines there."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    for k in range(int(size.max(initial=0))):
        n = np.searchsorted(-size[order], -k, "left")
        yield order[:n], bounds[order[:n]] + k


def viterbi(lines: Lines, model: Model) -> np.ndarray:
    """Whether each line is content, in the best sequence of labels."""
    score = lines.features @ model.weights
    own, back, steps = np.column_stack([np.zeros(len(score)), score]), np.zeros((len(score), 2), np.int8), list(_in_step(lines.bounds))
    best = np.zeros((len(lines.bounds) - 1, 2))
    for k, (doc, line) in enumerate(steps):
        if k:
            ways = best[doc][:, :, None] + model.moves
            back[line] = ways.argmax(1)
            best[doc] = ways.max(1)
        best[doc] += own[line]
    label, out = best.argmax(1), np.zeros(len(score), bool)
    for doc, line in reversed(steps):
        out[line] = label[doc]
        label[doc] = back[line, label[doc]]
    return out


def _expected(lines: Lines, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """P(content) of each line, and how often each pair of labels follows on average (forward-backward)."""
    score = lines.features @ model.weights
    own = np.column_stack([np.zeros(len(score)), score])
    ahead, behind, steps = np.zeros_like(own), np.zeros_like(own), list(_in_step(lines.bounds))
    for k, (_, line) in enumerate(steps):
        ahead[line] = own[line] + (np.logaddexp.reduce(ahead[line - 1][:, :, None] + model.moves, 1) if k else 0)
    pairs = np.zeros((2, 2))
    for k in range(len(steps) - 1, 0, -1):
        line = steps[k][1]
        after = own[line] + behind[line]
        behind[line - 1] = np.logaddexp.reduce(model.moves + after[:, None, :], 2)
        both = ahead[line - 1][:, :, None] + model.moves + after[:, None, :]
        pairs += np.exp(both - np.logaddexp.reduce(both, (1, 2))[:, None, None]).sum(0)
    sums = ahead + behind
    return np.exp(sums[:, 1] - np.logaddexp(sums[:, 0], sums[:, 1])), pairs


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from documents (doc_id, text) and labels (doc_id, quality).

    Lines that many documents share are boilerplate, wherever they stand, and so are
    all lines of poor documents; the other lines of good ones are content. At most
    sample labels are used, null ones never; shared lines are counted in all
    documents. None if there are not both kinds of documents.
    """
    common = _shared(docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            _, lines = measure(b, shared.value)
            at = pa.array((lines.bounds * FEATURES).astype(np.int32))
            yield pa.RecordBatch.from_arrays([b.column("good"), pa.ListArray.from_arrays(at, pa.array(lines.features.ravel().astype(np.float32)))], ["good", "lines"])

    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").select("good", "text")
    theirs = texts.select("text").mapInArrow(_neighbours, "line long, beside long").select("line").distinct()
    shared = docs.sparkSession.sparkContext.broadcast(_hashes(theirs.join(common, "line", "left_semi")))
    t = texts.mapInArrow(rows, "good boolean, lines array<float>").toArrow().combine_chunks()
    size = np.array([len(x) // FEATURES for x in t.column("lines")], np.int64)
    good = np.array(t.column("good").to_pylist(), bool)
    if len(np.unique(good[size > 0])) < 2:
        return None
    x = t.column("lines").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    bounds = np.append(0, np.cumsum(size))
    lines, content = Lines(x, np.zeros(0), bounds), np.repeat(good, size) & (x[:, -1] == 0)
    follows = np.ones(len(x), bool)
    follows[bounds[:-1][size > 0]] = False
    after = np.flatnonzero(follows)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (content[after - 1].astype(int), content[after].astype(int)), 1)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    past = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(TURNS):
        p, expected = _expected(lines, Model(weights, moves))
        for value, slope, sums in ((weights, x.T @ (content - p) / len(x) - DECAY * weights, past[0]), (moves, (pairs - expected) / len(x) - DECAY * moves, past[1])):
            sums += slope**2
            value += RATE * slope / np.sqrt(sums)
    return Model(weights, moves, shared.value, common)


def line_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Counts, rules and verdict of each document row (doc_id, text).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (equal to an earlier line), n_repeat_words (in three-word
    windows that occur twice), base_failed (fewer than 50 words, or over half
    of them repeated), kept and content_words (in content lines). Null and empty
    texts have no words and fail. Without a model the rules alone decide.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = f"doc_id long, {', '.join(f'{k} long' for k in names)}, base_failed boolean"
    weights, moves = (model.weights, model.moves) if model else (np.zeros(FEATURES), np.zeros((2, 2)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            c, lines = measure(b, np.zeros(0, np.uint64))
            failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > MOST_REPEATED * c["n_words"])
            at = pa.array(lines.bounds.astype(np.int32))
            each = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (lines.hashes.view(np.int64), lines.features @ weights, lines.words.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *[pa.array(c[k].astype(np.int64)) for k in names], pa.array(failed), *each],
                                             ["doc_id", *names, "base_failed", "lines", "scores", "sizes"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = b.column("lines").value_lengths().to_numpy()
            bounds, row = np.append(0, np.cumsum(size)), np.repeat(np.arange(len(b)), size)
            # Whatever is found in one text is shared in all of them.
            known = np.isin(b.column("lines").flatten().to_numpy(), b.column("shared").flatten().to_numpy())
            words = b.column("sizes").flatten().to_numpy().astype(np.int64)
            x = np.column_stack([b.column("scores").flatten().to_numpy(), _marks(known, row)])
            sums = np.append(0, np.cumsum(words * viterbi(Lines(x, words, bounds), Model(np.append(1, weights[-3:]), moves))))
            good = sums[bounds[1:]] - sums[bounds[:-1]]
            kept = ~b.column("base_failed").to_numpy(zero_copy_only=False) & (100 * good >= LEAST_CONTENT * b.column("n_words").to_numpy())
            columns = ["doc_id", *names, "base_failed"]
            yield pa.RecordBatch.from_arrays([*[b.column(k) for k in columns], pa.array(kept), pa.array(good)], [*columns, "kept", "content_words"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.mapInArrow(count, f"{counted}, lines array<long>, scores array<double>, sizes array<int>")
    if model is None:
        return texts.select("doc_id", *names, "base_failed", (~F.col("base_failed")).alias("kept"), F.col("n_words").alias("content_words"))
    # Shared lines grow with the documents, so they are joined to the lines; rows are numbered since doc_id may repeat.
    path = f"{work_dir(docs.sparkSession, 'line_quality')}/lines"
    texts.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    found = (texts.select("row", F.explode("lines").alias("line")).join(model.common, "line", "left_semi")
             .groupBy("row").agg(F.collect_set("line").alias("shared")))
    return texts.join(found, "row", "left").drop("row").mapInArrow(decide, f"{counted}, kept boolean, content_words long")


def line_quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on all documents by a model that learns from the labels."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    return line_quality(docs, fit(docs, labels))
