"""Find benchmark items inside documents, long ones included.

An item is a short set of word shingles, a document a long one, so the share of
the item that lies in the document counts, not their similarity. Items are
partitioned by size. For each size class the documents are read in windows of
twice that size, each overlapping the next by half, so that any passage as long
as an item lies in one window. Within a class, containment of 0.8 means a
Jaccard similarity of at least 0.19 between item and window, which 64 minwise
hashes in bands of one find but for one passage in 700,000. Then exact shingle
containment in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.words import shingles, slices, text_bytes, words

HASHES = 64
SMALLEST = 16
#: Shingles of items that one search holds in memory; more items take more searches over the documents.
AT_ONCE = 1_000_000
_FACTORS = np.random.default_rng(8).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class _Band(NamedTuple):
    values: np.ndarray
    items: np.ndarray
    maybe: np.ndarray


class _Index(NamedTuple):
    ids: list
    sets: list
    #: Blocks of SMALLEST shingles in half a window, with the bands of the items of that size.
    classes: dict


def _item_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            h, at = shingles(words(*text_bytes(b.column("text"))), shingle)
            sets = [np.unique(h[x:y]) for x, y in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column("item_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["item_id", "size", "shingles"])
    return run


def _index(rows: list) -> _Index:
    sets, classes = [np.frombuffer(r.shingles, np.uint64) for r in rows], {}
    blocks = np.array([1 << max(0, int(np.ceil(np.log2(len(s) / SMALLEST)))) for s in sets])
    for c in np.unique(blocks):
        own, bands = np.flatnonzero(blocks == c), []
        for f in _FACTORS:
            least = np.array([((sets[i] >> np.uint64(32)).astype(np.uint32) * f).min() for i in own])
            order, maybe = np.argsort(least, kind="stable"), np.zeros(1 << 16, bool)
            maybe[least >> np.uint32(16)] = True
            bands.append(_Band(least[order], own[order], maybe))
        classes[int(c)] = bands
    return _Index([r.item_id for r in rows], sets, classes)


def _found(batch: pa.RecordBatch, index: _Index, shingle: int, percent: int) -> list[tuple[int, int, int]]:
    """(row, item, shingles of the item in the row's text) for items contained to percent or more."""
    h, at = shingles(words(*text_bytes(batch.column("text"))), shingle)
    if not len(h):
        return []
    short, count = (h >> np.uint64(32)).astype(np.uint32), np.diff(at)
    number = -(-count // SMALLEST)
    first = np.append(0, np.cumsum(number))
    row = np.repeat(np.arange(len(count)), number)
    begins = at[row] + (np.arange(first[-1]) - first[row]) * SMALLEST
    halves = {}
    for c in index.classes:
        n = -(-number // c)
        own = np.repeat(np.arange(len(n)), n)
        f = np.append(0, np.cumsum(n))
        halves[c] = own, first[own] + (np.arange(f[-1]) - f[own]) * c, np.append(own[1:] == own[:-1], False)
    pairs = set()
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(short * factor, begins)
        for c, bands in index.classes.items():
            own, begin, goes_on = halves[c]
            half = np.minimum.reduceat(least, begin) if c > 1 else least
            window = np.where(goes_on, np.minimum(half, np.append(half[1:], half[-1])), half)
            at_hit = np.flatnonzero(bands[k].maybe[window >> np.uint32(16)])
            low, high = (np.searchsorted(bands[k].values, window[at_hit], side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                pairs.update((int(own[at_hit[i]]), int(x)) for x in bands[k].items[low[i]:high[i]])
    out, last, text = [], -1, h
    for r, item in sorted(pairs):
        if r != last:
            last, text = r, np.unique(h[at[r]:at[r + 1]])
        s = index.sets[item]
        both = int((text[np.searchsorted(text, s).clip(0, len(text) - 1)] == s).sum())
        if 100 * both >= percent * len(s):
            out.append((r, item, both))
    return out


def _searches(benchmark: DataFrame, shingle: int) -> Iterator:
    """The items' indexes, each of a bounded size, sent to every executor."""
    spark = benchmark.sparkSession
    sets = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_item_sets(shingle), "item_id long, size long, shingles binary").where("size > 0 and item_id is not null").distinct()
    parts = -(-(sets.agg(F.sum("size")).first()[0] or 0) // AT_ONCE)
    for p in range(parts):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(parts)) == p).collect()
        if rows:
            yield spark.sparkContext.broadcast(_index(rows))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The items (item_id, text) of which documents (doc_id, text) hold percent or more.

    Returns doc_id, item_id, n_shingles (of the item) and n_found, a row for
    each document row and item. Items without words or id, and documents
    without words, match nothing; repeated items count once, repeated documents
    each. Items shorter than a shingle match documents that are that sequence
    alone. Other columns are ignored.
    """
    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in slices(batches, "text"):
                found = _found(b, index.value, shingle, percent)
                ids = b.column("doc_id").to_pylist() if found else []
                columns = [[ids[r] for r, _, _ in found], [index.value.ids[i] for _, i, _ in found],
                           [len(index.value.sets[i]) for _, i, _ in found], [n for _, _, n in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shingles", "n_found"])
        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_shingles long, n_found long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _searches(benchmark, shingle):
        out = out.union(texts.mapInArrow(search(index), schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """docs, all columns, without those that benchmark_leaks finds."""
    def keep(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in slices(batches, "text"):
                clean = np.ones(len(b), bool)
                clean[[r for r, _, _ in _found(b, index.value, shingle, percent)]] = False
                yield b.filter(pa.array(clean))
        return run

    for index in _searches(benchmark, shingle):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def benchmark_leaks_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
