"""Token ids of a corpus in compact files.

Ids are Huffman-coded: frequent ones take few bits. The code is canonical (the
lengths alone define it) and no code is longer than LONGEST bits, so a table of
2^LONGEST entries decodes one id at each look. Lengths come from the counts of
all ids.

A written folder holds
  code       id, length: the code
  documents  part=N/..., sorted by doc_id: doc_id, n_tokens, first (ids before
             the document in its part), bits (the ids' codes, padded to whole
             bytes) and checkpoints (where every BLOCK-th id begins, in bits)
Documents are ascending within a part and from part to part. Each block decodes
without the others. Spark writes the files, so a task that is lost is done again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from vaultline.llm.memory import Memory, encoded
from vaultline.llm.words import slices
from vaultline.session import work_dir

VOCABULARY = "word_bpe_49k.json"
LONGEST, BLOCK = 16, 1024
END = 2
#: Bytes of pieces of words that a process remembers.
REMEMBERED = 200_000_000

#: Words with other characters than ASCII and the Latin letters up to U+00FF.
_ODD = r"[^\x00-\x7F\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]"
#: How VOCABULARY splits all other words, in lower case; a line feed is a piece too.
_PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^\sa-z0-9\xdf-\xf6\xf8-\xff]+", re.ASCII)


class _Encoder:
    """VOCABULARY's tokenizer with a memory of pieces.

    No token crosses white space or a piece, so each piece is encoded once and found
    again in other words.
    """

    def __init__(self, source: str) -> None:
        self.whole = Tokenizer.from_str(source)
        self.whole.encode_special_tokens = True
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(1 << 16, bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.known = Memory(REMEMBERED)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as unsigned 16-bit integers, end to end."""
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        return _joined(words.offsets, self._words(found.dictionary).take(found.indices))

    def _words(self, words: pa.Array) -> pa.Array:
        odd = pc.match_substring_regex(words, _ODD)
        lines = "\n".join([*pc.if_else(odd, "", words).to_numpy(False), ""]).lower()
        pieces = pa.array(_PIECES.findall(lines), pa.string()).dictionary_encode()
        ends = np.flatnonzero(pc.equal(pieces, "\n").to_numpy(False)) + 1
        ids = _joined(pa.array(np.append(0, ends).astype(np.int32)), self._remembered(pieces.dictionary, self._pieces).take(pieces.indices))
        return pc.replace_with_mask(ids, odd, self._remembered(words.filter(odd), self._odd))

    def _remembered(self, keys: pa.Array, results: Callable[[list[str]], Iterable[tuple[str, bytes]]]) -> pa.Array:
        keys = keys.to_numpy(False).tolist()
        self.known.learn(set(keys), results)
        return pa.array(list(map(self.known.__getitem__, keys)), pa.binary())

    def _pieces(self, new: list[str]) -> Iterator[tuple[str, bytes]]:
        """Many pieces share one text, as the last token of each is marked as such; a line feed has no ids."""
        for some in batched((p for p in new if p != "\n"), 10_000):
            ids = np.array(self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint16)
            ends = (2 * np.flatnonzero(self.last[ids]) + 2).tolist()
            data = ids.tobytes()
            yield from zip(some, (data[x:y] for x, y in pairwise([0, *ends])), strict=True)
        if "\n" in new:
            yield "\n", b""

    def _odd(self, new: list[str]) -> Iterator[tuple[str, bytes]]:
        for w, ids in encoded(self.whole, new):
            yield w, array("H", ids).tobytes()


def _joined(offsets: pa.Array, parts: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


@lru_cache(1)
def _encoder(source: str) -> _Encoder:
    return _Encoder(source)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code of at most longest bits (package-merge); 0 for counts of 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.int64)
    levels = [np.ones(len(coins), bool)]
    values = coins
    for _ in range(longest - 1):
        packages = values[: len(values) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.append(coins, packages)
        rank = np.argsort(merged, kind="stable")
        values = merged[rank]
        levels.append(rank < len(coins))
    take = 2 * len(coins) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.int64), 0, 0
    for i in sorted(np.flatnonzero(lengths), key=lambda i: (lengths[i], i)):
        code <<= int(lengths[i]) - last
        codes[i], last = code, int(lengths[i])
        code += 1
    return codes


def pack(ids: np.ndarray, at: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the documents ids[at[i]:at[i + 1]], where each document's begin, and each id's first bit in its document."""
    size = lengths[ids]
    bits = np.append(0, np.cumsum(size))
    whole = (bits[at[1:]] - bits[at[:-1]] + 7) // 8
    begin = np.append(0, np.cumsum(whole))
    inner = bits[:-1] - np.repeat(bits[at[:-1]], np.diff(at))
    place = inner + np.repeat(begin[:-1] * 8, np.diff(at))
    value = codes[ids] << (24 - size - (place & 7))
    out = sum(np.bincount((place >> 3) + k, (value >> (16 - 8 * k)) & 255, begin[-1] + 3) for k in range(3))
    return out[: begin[-1]].astype(np.uint8), begin, inner


def unpack(data: np.ndarray, begins: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of blocks that begin at bits begins and hold counts ids, end to end; all blocks advance together."""
    order = np.array(sorted(np.flatnonzero(lengths), key=lambda i: (lengths[i], i)), np.int64)
    symbol = np.repeat(order, 1 << (LONGEST - lengths[order]))
    symbol = np.append(symbol, np.zeros((1 << LONGEST) - len(symbol), np.int64)).astype(np.uint16)
    step = lengths[symbol]
    data = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
    window = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    rank = np.argsort(-counts, kind="stable")
    place, left = begins[rank].copy(), counts[rank]
    target = (np.cumsum(counts) - counts)[rank]
    out = np.zeros(int(counts.sum()), np.uint16)
    for k in range(int(counts.max(initial=0))):
        n = np.searchsorted(-left, -k, "left")
        p = place[:n]
        look = (window[p >> 3] >> (8 - (p & 7))) & 0xFFFF
        out[target[:n] + k] = symbol[look]
        p += step[look]
    return out


def _checkpoints(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, block) of every block of documents with n ids."""
    blocks = -(-n // BLOCK)
    doc = np.repeat(np.arange(len(n)), blocks)
    return doc, np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode documents (doc_id, text) by VOCABULARY (tokenizer holds its JSON text) and write them to folder.

    Each document ends with the id END; one without text holds only that.
    Documents without doc_id come first. Rows that share a doc_id all stay, in a
    fixed order.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END], np.uint16).tobytes()
        for b in slices(batches, "text", 8_000_000):
            ids = _encoder(source.value).ids(b.column("text").fill_null(""))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pc.binary_join_element_wise(ids, end, b"")], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for b in batches:
            for first in range(0, len(b), 500):
                ids = b.column("ids").slice(first, 500).to_pylist()
                total += np.bincount(np.frombuffer(b"".join(ids), np.uint16), minlength=1 << 16)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    plain = f"{work_dir(spark, 'tokens')}/ids"
    texts.mapInArrow(tokens, "doc_id long, ids binary").write.option("compression", "zstd").parquet(plain)
    plain = spark.read.schema("doc_id long, ids binary").parquet(plain)
    counted = plain.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << 16, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1).write.parquet(f"{folder}/code")
    code = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                b = whole.slice(first, 500)
                blobs = b.column("ids").to_pylist()
                n = np.array([len(x) // 2 for x in blobs])
                at = np.append(0, np.cumsum(n))
                data, begin, inner = pack(np.frombuffer(b"".join(blobs), np.uint16), at, *code.value)
                doc, block = _checkpoints(n)
                marks = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(n) + 1)).astype(np.int32)), pa.array(inner[at[doc] + block * BLOCK]))
                yield pa.RecordBatch.from_arrays(
                    [b.column("part"), b.column("doc_id"), pa.array(n), pa.array([data[x:y].tobytes() for x, y in zip(begin[:-1], begin[1:])], pa.binary()), marks],
                    ["part", "doc_id", "n_tokens", "bits", "checkpoints"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = None, 0
        for b in batches:
            parts, n, first = b.column("part").to_numpy(), b.column("n_tokens").to_numpy(), np.zeros(len(b), np.int64)
            for p in np.unique(parts):
                own = parts == p
                before = before if p == part else 0
                first[own] = before + np.cumsum(n[own]) - n[own]
                part, before = p, before + int(n[own].sum())
            yield b.append_column("first", pa.array(first))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = plain.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    part = F.lit(0)
    if bounds:
        edges = F.array(*[F.lit(int(x)) for x in sorted(set(bounds))])
        part = F.coalesce(F.size(F.filter(edges, lambda x: x < F.col("doc_id"))), F.lit(0))
    rows = plain.withColumn("part", part).mapInArrow(coded, "part int, doc_id long, n_tokens long, bits binary, checkpoints array<long>")
    (rows.repartition(parts, "part").sortWithinPartitions("part", "doc_id", "n_tokens", "bits")
     .mapInArrow(numbered, "part int, doc_id long, n_tokens long, bits binary, checkpoints array<long>, first long")
     .write.partitionBy("part").parquet(f"{folder}/documents"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written folder: doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit, little-endian)."""
    lengths = np.zeros(1 << 16, np.int64)
    for r in spark.read.parquet(f"{folder}/code").collect():
        lengths[r.id] = r.length
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                b = whole.slice(first, 1000)
                blobs, n = b.column("bits").to_pylist(), b.column("n_tokens").to_numpy()
                begin = np.cumsum([0] + [len(x) for x in blobs])
                doc, block = _checkpoints(n)
                marks = b.column("checkpoints").flatten().to_numpy() + 8 * begin[doc]
                ids = unpack(np.frombuffer(b"".join(blobs), np.uint8), marks, np.minimum(BLOCK, n[doc] - block * BLOCK), shared.value).astype("<u4")
                at = np.append(0, np.cumsum(n))
                yield pa.RecordBatch.from_arrays([b.column("part"), b.column("doc_id"), b.column("first"), b.column("n_tokens"),
                                                  pa.array([ids[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())], ["part", "doc_id", "first", "n_tokens", "ids"])

    schema = "doc_id long, n_tokens long, bits binary, checkpoints array<long>, first long, part int"
    rows = spark.read.schema(schema).parquet(f"{folder}/documents")
    # One row for each part: few enough for one window.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    ids = rows.select("part", "doc_id", "first", "n_tokens", "bits", "checkpoints").mapInArrow(run, "part int, doc_id long, first long, n_tokens long, ids binary")
    return ids.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """The rows of read_tokens with the unsigned crc32 of the ids in their place."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vocabulary(path: str | None = None) -> str:
    """The tokenizer's JSON text, by default VOCABULARY in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def token_files_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tokens of all documents and read them back."""
    folder = work_dir(spark, "token-files")
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary(), folder)
    return token_checksums(read_tokens(spark, folder))
