"""Ranked lexical search: the documents that match each item's terms best.

A document is a vector with one impact for each of its terms, an item the vector
of its terms' weights; the score is their inner product. Documents are kept in
order of the length of their vectors and searched in buckets. By Cauchy-Schwarz,
no score in a bucket exceeds the longest vector's length times the item's, so
most buckets are left out once good documents are known. Within a bucket, the
heaviest terms of an item are added up first. Where these and the lengths of what
remains can't reach the item's best documents so far, the document is dropped.
The others are scored exactly, in integers.

The longest vectors are searched first; what they score is the least that the
others must reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.words import slices, text_bytes, words
from vaultline.session import work_dir

TOP = 50
#: Share of the documents, those with the longest vectors, that is searched first.
FIRST = 0.02
#: Documents in a bucket.
BUCKET = 4096
#: Bytes of items that are searched for at once; more of them are searched for in turn.
ITEM_BYTES = 32_000_000

#: ASCII characters other than digits and letters end a term.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[[b for b in range(128) if not chr(b).isalnum()]] = 32

VECTOR = "doc_id long, n long, terms array<int>, counts array<int>"
IMPACTS = "doc_id long, length double, terms array<int>, impacts array<long>"
HITS = "item long, doc_id long, score long"


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of each text, and where each text's begin; only A-Z are lower-cased."""
    data, at = text_bytes(column)
    w = words(_TERM[data], at)
    return w.hashes, w.bounds


def _spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, end to end."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lists(at: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))


@dataclass
class Items:
    """Items by their terms: item i has terms[at[i]:at[i + 1]], numbers in vocabulary, the heaviest first."""

    ids: list[int | None]
    vocabulary: np.ndarray
    at: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None

    @staticmethod
    def of(rows: list) -> Items:
        """From rows (item_id, hashes); those that share an id are one item."""
        number: dict[int | None, int] = {}
        item = np.repeat([number.setdefault(r[0], len(number)) for r in rows], [len(r[1]) for r in rows]).astype(np.int64)
        hashes = np.array([h for r in rows for h in r[1]], np.int64).view(np.uint64)
        vocabulary, term = np.unique(hashes, return_inverse=True)
        pairs = np.unique(item * len(vocabulary) + term) if len(hashes) else np.zeros(0, np.int64)
        item, term = np.divmod(pairs, max(len(vocabulary), 1))
        return Items(list(number), vocabulary, np.searchsorted(item, np.arange(len(number) + 1)), term)

    def weigh(self, weights: np.ndarray) -> None:
        item = np.repeat(np.arange(len(self.ids)), np.diff(self.at))
        self.terms = self.terms[np.lexsort((-weights[self.terms], item))]
        self.weights = weights

    def of_item(self, i: int) -> np.ndarray:
        return self.terms[self.at[i]:self.at[i + 1]]


def count_terms(hashes: np.ndarray, at: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which terms of vocabulary each text holds, how often, and where each text's begin."""
    place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
    held = np.flatnonzero(vocabulary[place] == hashes)
    text = np.searchsorted(at, held, "right") - 1
    pairs, counts = np.unique(text * len(vocabulary) + place[held], return_counts=True)
    text, term = np.divmod(pairs, len(vocabulary))
    return term, counts, np.searchsorted(text, np.arange(len(at)))


class Best:
    """The best documents of each item among those seen; floor is the least score that can still be among them."""

    def __init__(self, items: Items, floor: np.ndarray, top: int):
        self.items, self.floor, self.top = items, floor.copy(), top
        root = np.sqrt(items.weights.astype(float))
        #: Length of each item's vector from its k-th term on.
        self.rest = [np.sqrt(np.append(np.cumsum((root[t] ** 2)[::-1])[::-1], 0)) for t in map(items.of_item, range(len(items.ids)))]
        self.length = np.array([r[0] for r in self.rest])
        self.inside = np.zeros(len(items.vocabulary), bool)
        self.hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]

    def search(self, doc: np.ndarray, length: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search a bucket: document i has impacts[at[i]:at[i + 1]] for terms."""
        longest = length.max(initial=0)
        alive = np.flatnonzero(self.length * longest >= self.floor)
        if not len(alive):
            return
        order = np.argsort(terms, kind="stable")
        row = np.repeat(np.arange(len(doc)), np.diff(at))[order]
        value = impacts[order].astype(float)
        begin = np.searchsorted(terms[order], np.arange(len(self.items.vocabulary) + 1))
        for i in alive:
            own, rest, floor = self.items.of_item(i), self.rest[i], self.floor[i]
            first = int(np.searchsorted(-rest * longest, -floor, "right")) if floor > 0 else len(own)
            focus = own[:first]
            sizes = begin[focus + 1] - begin[focus]
            found = _spans(begin[focus], sizes)
            sums = np.bincount(row[found], value[found], len(doc))
            if first < len(own):
                squares = value[found] ** 2 / np.repeat(np.maximum(self.items.weights[focus], 1), sizes)
                left = length ** 2 - np.bincount(row[found], squares, len(doc))
                bound = sums + rest[first] * np.sqrt(np.maximum(left, 0))
            else:
                bound = sums
            able = np.flatnonzero((sums > 0) & (bound * (1 + 1e-9) >= floor))
            if len(able):
                self.add(i, doc[able], self.exact(own, at, terms, impacts, able))

    def exact(self, own: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray, able: np.ndarray) -> np.ndarray:
        sizes = at[able + 1] - at[able]
        of = _spans(at[able], sizes)
        self.inside[own] = True
        score = np.add.reduceat(np.where(self.inside[terms[of]], impacts[of], 0), np.cumsum(sizes) - sizes)
        self.inside[own] = False
        return score

    def add(self, i: int, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.floor[i]
        doc, score = np.append(self.hits[i][0], doc[good]), np.append(self.hits[i][1], score[good])
        best = np.lexsort((doc, -score))[: self.top]
        self.hits[i] = doc[best], score[best]
        if len(best) == self.top:
            self.floor[i] = max(self.floor[i], score[best[-1]])

    def batch(self) -> pa.RecordBatch:
        item = np.repeat(np.arange(len(self.hits)), [len(d) for d, _ in self.hits])
        doc, score = (np.concatenate([h[k] for h in self.hits]) if self.hits else np.zeros(0, np.int64) for k in (0, 1))
        good = score > 0
        return pa.RecordBatch.from_arrays([pa.array(c[good], pa.int64()) for c in (item, doc, score)], ["item", "doc_id", "score"])


def _search_items(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """item (its number), doc_id and score of each item's best documents, a few too many."""
    spark = docs.sparkSession
    folder = work_dir(spark, "search")
    vocabulary = spark.sparkContext.broadcast(items.vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            hashes, at = term_hashes(b.column("text"))
            terms, counts, begins = count_terms(hashes, at, vocabulary.value)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.diff(at), pa.int64()), _lists(begins, terms, pa.int32()),
                                              _lists(begins, counts, pa.int32())], ["doc_id", "n", "terms", "counts"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value), np.int64)
        for b in batches:
            total += np.bincount(b.column("terms").flatten(), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "df"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(vectors, VECTOR).where("n > 0").write.parquet(f"{folder}/vectors")
    plain = spark.read.schema(VECTOR).parquet(f"{folder}/vectors")
    n_docs, n_terms = plain.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(items.vocabulary), np.int64)
    counted = plain.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df[counted["term"].to_numpy(np.int64)] = counted["df"].to_numpy(np.int64)
    items.weigh(np.array([int(1000 * log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64))
    shared = spark.sparkContext.broadcast(items)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists, tf = b.column("terms"), b.column("counts").flatten().to_numpy().astype(np.int64)
            at, terms = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
            m = 50 + 50 * b.column("n").to_numpy() * n_docs // n_terms
            share = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, np.diff(at)))
            weight = shared.value.weights[terms]
            squares = np.append(0, np.cumsum(weight * share.astype(float) ** 2))
            length = np.sqrt((squares[at[1:]] - squares[at[:-1]]) * (1 + 1e-9))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(length), _lists(at, terms, pa.int32()), _lists(at, weight * share, pa.int64())],
                                             ["doc_id", "length", "terms", "impacts"])

    def search(floor: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(shared.value, floor, top)
            for b in batches:
                for k in range(0, len(b), BUCKET):
                    some = b.slice(k, BUCKET)
                    lists = some.column("terms")
                    best.search(some.column("doc_id").to_numpy(zero_copy_only=False), some.column("length").to_numpy(),
                                lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy(), some.column("impacts").flatten().to_numpy())
            yield best.batch()
        return run

    (plain.where(F.size("terms") > 0).mapInArrow(weighted, IMPACTS).repartitionByRange(F.desc("length"), "doc_id")
     .sortWithinPartitions(F.desc("length")).write.parquet(f"{folder}/impacts"))
    impacts = spark.read.schema(IMPACTS).parquet(f"{folder}/impacts")
    long = impacts.agg(F.percentile_approx("length", 1 - FIRST, 1000)).first()[0] or 0.0
    impacts.where(F.col("length") >= long).mapInArrow(search(np.zeros(len(items.ids), np.int64)), HITS).write.parquet(f"{folder}/first")
    first = spark.read.schema(HITS).parquet(f"{folder}/first")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    floor = np.zeros(len(items.ids), np.int64)
    for r in first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == top).collect():
        floor[r["item"]] = r["score"]
    lengths = Best(items, floor, top).length
    least = float(np.min(floor / np.maximum(lengths, 1e-300), initial=np.inf)) * (1 - 1e-9)
    rest = impacts.where((F.col("length") < long) & (F.col("length") >= least)).mapInArrow(search(floor), HITS)
    return first.union(rest)


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents (doc_id, text) for each item (item_id, text).

    A term is a run of ASCII letters, digits and any other characters beyond
    ASCII. Of N documents with terms, holding L terms in all, df hold a given one:
    it weighs w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms that
    holds it tf times adds w (10^9 tf div (1000 tf + 20 m)) to the score of items
    with this term, where m = 50 + 50 n N div L. Equal scores rank by doc_id.

    Null texts have no terms. Documents that score 0 are left out, so an item
    without known terms has no rows. Item rows with the same id are one item with
    the terms of all of them. Rows that repeat a doc_id are ranked one by one.
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = ceil(size / ITEM_BYTES)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            hashes, at = term_hashes(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("item_id"), _lists(at, hashes.view(np.int64), pa.int64())], ["item_id", "terms"])

    found = []
    for turn in range(turns):
        some = known.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).mapInArrow(hashed, "item_id long, terms array<long>")
        some = Items.of(some.collect())
        if not len(some.vocabulary):
            continue
        ids = spark.createDataFrame(list(enumerate(some.ids)), "item int, item_id long")
        found.append(_search_items(docs, some, top).join(F.broadcast(ids), "item").drop("item"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
