"""Byte-level BPE: whole texts to token ids and back.

The vocabulary is a file of ranks: on each line a token's bytes in base 64 and
its id. The tokenizers library merges on characters, so every byte stands for a
character (the byte table). Texts are cut by PATTERN, each distinct piece is
encoded once for each task process, and a text's ids are its pieces' ids in a
row. Decoding reverses the byte table and joins the bytes, so a character that
is split between tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from vaultline.llm.memory import Memory, encoded
from vaultline.llm.words import slices

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of pieces that a process remembers.
REMEMBERED = 48_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 ones themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Codec:
    """Encodes texts to ids and decodes ids to bytes, by one vocabulary."""

    def __init__(self, ranks: bytes):
        of = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines()) if token}
        characters = byte_characters()
        name = {token: "".join(characters[b] for b in token) for token in of}
        merges = sorted((of[t], of[t[:k]], of[t[k:]], t[:k], t[k:]) for t in of for k in range(1, len(t)) if t[:k] in of and t[k:] in of)
        self.tokenizer = Tokenizer(models.BPE({name[t]: i for t, i in of.items()}, [(name[a], name[b]) for *_, a, b in merges]))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {c: b for b, c in enumerate(characters)}
        self.bytes_of = {i: bytes(byte_of[c] for c in name[t]) for t, i in of.items()}
        self.known = Memory(REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [PATTERN.findall(t) for t in texts]
        self.known.learn(set().union(*cut), self._ids)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _ids(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        for piece, ids in encoded(self.tokenizer, pieces):
            yield piece, array("I", ids).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The character in which each token begins; a token may begin inside one that is split."""
        lengths = np.array([len(self.bytes_of[i]) for i in ids.tolist()], np.int64)
        data = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(lengths) - lengths] if len(ids) else lengths


@lru_cache(1)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def vocabulary(path: str | None = None) -> bytes:
    """The file of ranks, by default RANKS in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _encoded(b: pa.RecordBatch, ranks: bytes) -> list[bytes]:
    return codec(ranks).encode(b.column("text").fill_null("").to_pylist())


def encode(docs: DataFrame, ranks: bytes, offsets: bool = False) -> DataFrame:
    """doc_id and ids of each document (doc_id, text), with offsets the character at which each token begins too.

    Null texts count as empty and have no ids. Repeated rows each have a result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            blobs = _encoded(b, shared.value)
            at = pa.array(np.append(0, np.cumsum([len(x) // 4 for x in blobs])).astype(np.int32))
            columns = [b.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(np.frombuffer(b"".join(blobs), np.int32)))]
            if offsets:
                begins = [codec(shared.value).offsets(np.frombuffer(x, "<u4")) for x in blobs]
                columns.append(pa.ListArray.from_arrays(at, pa.array(np.concatenate(begins).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "offsets"][: len(columns)])
    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>" + ", offsets array<int>" * offsets)


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and text of token ids (doc_id, ids); bytes that are no UTF-8, as in a cut document, become U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [codec(shared.value).decode(np.array(x, np.int64)).decode("utf-8", "replace") for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    return tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to, to compare runs and check the round trip.

    Returns doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids), decoded_sha256 and same (the bytes are the text's).
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            blobs = _encoded(b, shared.value)
            back = [codec(shared.value).decode(np.frombuffer(x, "<u4")) for x in blobs]
            texts = b.column("text").fill_null("").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([len(x) // 4 for x in blobs], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in blobs], pa.string()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in back], pa.string()), pa.array([x == y for x, y in zip(back, texts)], pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "same"])
    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, same boolean")


def byte_tokens_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the tokens of all documents."""
    return token_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary())
