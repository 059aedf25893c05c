"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles. 64 minwise tokens sketch
each set. A tree starts with the documents that share one token; a node of more
than LEAF documents branches on further tokens, chosen by the node, and a child
holds those that share a token there. Small nodes are compared exhaustively:
first the sketches, then the full sets of those that may be alike. Ten
independent trees reach the wanted recall: two sets of similarity 0.8 miss one
another in all of them less than once in 10,000 pairs, closer ones more rarely.

Large groups of copies stay cheap. Equal sets count once. Two first trees deal
large nodes out in random parts, which already connects most of a group. Later
trees leave out every node whose documents are all connected, and where one
component fills a node but for a few documents, only these meet the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.components import components
from vaultline.llm.words import mix, shingles, slices, text_bytes, words
from vaultline.session import work_dir

TOKENS = 64
LEAF = 1024
FIRST_TREES, TREES = 2, 10
BRANCHES = 2
DEEPEST = 8
#: Share of equal minwise tokens from which full sets are compared; at a similarity of 0.8, one pair in 10 million has less.
MAYBE = 0.5
_FACTORS = np.random.default_rng(5).integers(0, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in ascending order, and where each text's begin."""
    h, at = shingles(words(*text_bytes(batch.column("text"))), n)
    parts = [np.unique(h[a:b]) for a, b in zip(at[:-1], at[1:])]
    return np.concatenate([h[:0], *parts]), np.append(0, np.cumsum([len(x) for x in parts], dtype=np.int64))


def _sketch(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            h, at = _sets(b, n)
            some = np.diff(at) > 0
            first, tokens = at[:-1][some], np.full((len(b), TOKENS), -1, np.int32)
            keys = np.zeros((2, len(b)), np.int64)
            if len(first):
                short = (h >> np.uint64(32)).astype(np.uint32)
                for k in range(TOKENS):
                    tokens[some, k] = np.minimum.reduceat(short * _FACTORS[k], first).view(np.int32)
                keys[0, some] = np.add.reduceat(h, first).view(np.int64)
                keys[1, some] = np.add.reduceat(mix(h ^ np.uint64(77)), first).view(np.int64)
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32)), pa.array(tokens.ravel()))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_hash"), pa.array(np.diff(at)), pa.array(keys[0]), pa.array(keys[1]), sketch],
                ["doc_id", "text_hash", "n_shingles", "key1", "key2", "tokens"])
    return run


def _full_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            h, at = _sets(b, n)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([h[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())], ["rep", "shingles"])
    return run


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by node, cut only between nodes."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not len(b):
            continue
        node = b.column("node").to_numpy()
        cut = int(np.argmax(node == node[-1]))
        if cut or held and held[-1].column("node")[-1].as_py() != node[0]:
            done = [*held, b.slice(0, cut)]
            held = [b.slice(cut)]
            yield pa.Table.from_batches(done)
        else:
            held.append(b)
    if held:
        yield pa.Table.from_batches(held)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents whose sketch is near that of another component's document in their node."""
    for t in _whole_nodes(batches):
        node, rep, comp = (t.column(c).to_numpy() for c in ("node", "rep", "comp"))
        tokens = t.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        near, left = np.zeros(len(node), bool), np.arange(len(node))
        for d in range(1, len(node)):
            left = left[: np.searchsorted(left, len(node) - d)]
            left = left[node[left] == node[left + d]]
            if not len(left):
                break
            i = left[comp[left] != comp[left + d]]
            i = i[(tokens[i] == tokens[i + d]).sum(1) >= MAYBE * TOKENS]
            near[i] = near[i + d] = True
        yield pa.RecordBatch.from_arrays([pa.array(node[near]), pa.array(rep[near])], ["node", "rep"])


def _links_of(rep: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents with 100 * intersection >= percent * union, directly or by others."""
    size = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(size)[:-1])
    mark, left, links = np.zeros(len(values), np.int64), np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            mark[parts[i]] = 1
            both = np.add.reduceat(mark[np.concatenate([parts[j] for j in left])], np.append(0, np.cumsum(size[left])[:-1]))
            mark[parts[i]] = 0
            found = 100 * both >= percent * (size[i] + size[left] - both)
            links += [(rep[i], rep[j]) for j in left[found]]
            queue += list(left[found])
            left = left[~found]
    return links


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _whole_nodes(batches):
            node, rep = t.column("node").to_numpy(), t.column("rep").to_numpy()
            blobs, links = t.column("shingles"), []
            cuts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            for a, b in zip(cuts, np.append(cuts[1:], len(node))):
                if b - a > 1:
                    links += _links_of(rep[a:b], [np.frombuffer(x.as_buffer(), np.uint64) for x in blobs[int(a):int(b)]], percent)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def _open_nodes(members: DataFrame) -> DataFrame:
    """members (node, rep, comp) of nodes that still hold more than one component.

    Adds the node's size, its largest component (major) and how many documents are outside it (minor).
    """
    sizes = (members.groupBy("node", "comp").agg(F.count("*").alias("n")).groupBy("node")
             .agg(F.sum("n").alias("size"), F.max(F.struct("n", "comp")).alias("top")))
    return members.join(sizes.where("top.n < size").select(
        "node", "size", F.col("top.comp").alias("major"), (F.col("size") - F.col("top.n")).alias("minor")), "node")


def _dealt(rows: DataFrame) -> DataFrame:
    """Deal nodes above LEAF out in random parts."""
    parts = F.ceil(F.col("size") / LEAF)
    return rows.withColumn("node", F.when(F.col("size") > LEAF, F.xxhash64("node", F.pmod(F.xxhash64("rep", "node"), parts))).otherwise(F.col("node")))


def _around_major(rows: DataFrame) -> DataFrame:
    """Deal the largest component out in parts and copy the node's few other documents into each part."""
    parts = F.ceil((F.col("size") - F.col("minor")) / LEAF)
    mine = F.array(F.pmod(F.xxhash64("rep"), parts))
    every = F.sequence(F.lit(0).cast("long"), parts - 1)
    return (rows.withColumn("part", F.explode(F.when(F.col("comp") == F.col("major"), mine).otherwise(every)))
            .withColumn("node", F.xxhash64("node", "part")))


def _in_pairs_of_parts(rows: DataFrame) -> DataFrame:
    """Copy each document into a node for each pair of parts: whole, though slow."""
    parts = F.ceil(F.col("size") * 2 / LEAF)
    return (rows.withColumn("mine", F.pmod(F.xxhash64("rep"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("node", F.xxhash64("node", F.least("mine", "other"), F.greatest("mine", "other"))))


def _leaves(members: DataFrame, sketches: DataFrame, folder: str) -> DataFrame:
    """Branch the nodes until each is small or nearly all one component; rows (node, rep, comp, tokens)."""
    spark, columns, parts = members.sparkSession, ["node", "rep", "comp", "tokens"], []
    rows = _open_nodes(members).join(sketches, "rep")
    for depth in range(DEEPEST + 1):
        path = f"{folder}/depth-{depth}"
        rows.write.parquet(path)
        level = spark.read.schema(rows.schema).parquet(path)
        small, few = F.col("size") <= LEAF, F.col("minor") <= LEAF
        parts += [level.where(small).select(columns), _around_major(level.where(~small & few)).select(columns)]
        large = level.where(~small & ~few)
        if large.isEmpty():
            break
        if depth == DEEPEST:
            parts.append(_in_pairs_of_parts(large).select(columns))
            break
        first, step = (F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS // BRANCHES)) for i in range(2))
        chosen = F.explode(F.array(*[F.pmod(first * BRANCHES + step * BRANCHES * i + i, F.lit(TOKENS)) for i in range(BRANCHES)]))
        child = F.xxhash64("node", "place", F.element_at("tokens", (F.col("place") + 1).cast("int")))
        rows = _open_nodes(large.select(*columns, chosen.alias("place")).withColumn("node", child).select(columns))
    return reduce(DataFrame.union, parts)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Returns a row for each row of docs: doc_id, text_hash, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (doc_id is
    component_id). A text without words has no shingles and no links. A text
    with fewer words than a shingle is one shingle. Rows without doc_id link to
    nothing: their component_id is null and they are kept. Repeated rows get
    the same result each; rows that share a doc_id but not the text are one
    document in the links. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    texts.mapInArrow(_sketch(shingle), "doc_id long, text_hash long, n_shingles long, key1 long, key2 long, tokens array<int>") \
        .write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    linked = rows.where("doc_id is not null and n_shingles > 0")
    # Equal sets have equal tokens, so any row's will do.
    (linked.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "text_hash")).alias("r"), F.first("tokens").alias("tokens"))
     .select("key1", "key2", F.col("r.doc_id").alias("rep"), F.col("r.text_hash").alias("rep_hash"), "tokens")
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    def nodes(source: DataFrame, trees: range) -> DataFrame:
        token = F.posexplode(F.array(*[F.element_at("tokens", t + 1) for t in trees]))
        return source.select("rep", *[c for c in ("rep_hash", "comp") if c in source.columns], token.alias("tree", "token")) \
            .withColumn("node", F.xxhash64(F.col("tree") + trees[0], "token"))

    # Full sets are needed only of documents that share a token with another in two trees at least.
    every = nodes(sets, range(TREES))
    shared = every.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    asked = every.join(shared, "node").groupBy("rep", "rep_hash").agg(F.count("*").alias("n")).where("n > 1")
    (texts.join(asked.select(F.col("rep").alias("doc_id"), F.col("rep_hash").alias("text_hash")), ["doc_id", "text_hash"])
     .select("doc_id", "text").mapInArrow(_full_sets(shingle), "rep long, shingles binary").write.parquet(f"{folder}/shingles"))
    full = spark.read.parquet(f"{folder}/shingles")
    asked = full.select("rep").distinct()
    sketches = sets.join(asked, "rep").select("rep", "tokens")
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    found = None
    comp = sketches.select("rep", F.col("rep").alias("comp"))
    for name, trees in (("first", range(FIRST_TREES)), ("rest", range(FIRST_TREES, TREES))):
        members = nodes(sketches.join(comp, "rep"), trees).select("node", "rep", "comp")
        if name == "first":
            leaves = _dealt(_open_nodes(members)).join(sketches, "rep").select("node", "rep", "comp", "tokens")
        else:
            leaves = _leaves(members, sketches, f"{folder}/{name}")
        alike = _by_node(leaves).mapInArrow(_alike, "node long, rep long")
        _by_node(alike.join(full, "rep")).mapInArrow(_confirm(percent), "a long, b long").write.parquet(f"{folder}/{name}-links")
        links = spark.read.parquet(f"{folder}/{name}-links")
        found = links if found is None else found.union(links)
        reached = components(found, f"{folder}/{name}-components").withColumnRenamed("node", "rep")
        comp = sketches.select("rep").join(reached, "rep", "left").select("rep", F.coalesce("component", "rep").alias("comp"))

    labels = sets.select("key1", "key2", "rep").join(reached, "rep", "left").select("key1", "key2", F.coalesce("component", "rep").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.drop("tokens").join(labels, ["key1", "key2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, own).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each near-duplicate group, and one of each repeated row."""
    gone = near_duplicates(docs, shingle, percent).where("not kept").select("doc_id", "text_hash").distinct()
    keep = docs.withColumn("__hash", F.xxhash64("text")).join(
        gone.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text")),
        (F.col("doc_id") == F.col("__id")) & (F.col("__hash") == F.col("__text")), "left_anti")
    return keep.dropDuplicates(["doc_id", "__hash"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=4, percent=80)
