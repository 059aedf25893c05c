"""SentencePiece tokens for vocabularies of the merge kind: whole texts to ids and back.

A text is normalised (white space becomes U+2581, one more leads the text) and
starts as single characters. An agenda holds the adjacent pairs that form a
piece of the vocabulary, highest score first, the leftmost among equals. The
best pair merges and offers its new neighbours, until the agenda is empty.
Characters that no piece holds are written as pieces of single bytes.

Texts are cut into words where no piece of the vocabulary can go on, so each
distinct word is merged once and remembered. Short words are merged together:
each turn takes the first pair off every word's agenda. The sentencepiece library
normalises and decodes; piece_digests also compares every document's ids with the
library's own.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vaultline.llm.memory import Memory
from vaultline.llm.words import slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Longer words are merged one by one.
SHORT = 48
#: Bytes of words that a process remembers.
REMEMBERED = 128_000_000


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a normalised text between characters that are neighbours in no piece, so no merge crosses a cut.

    Characters that are neighbours in some piece are of one kind, and so are
    neighbours of these; a word is a run of one kind after any white space.
    """
    kind: dict[str, set[str]] = {}
    for piece in pieces:
        piece = piece.lstrip(SPACE)
        if SPACE in piece:
            return re.compile(".+", re.DOTALL)
        for a, b in pairwise(piece):
            one, other = kind.setdefault(a, {a}), kind.setdefault(b, {b})
            if one is not other:
                one |= other
                kind |= dict.fromkeys(other, one)
    kinds = ["".join(map(re.escape, sorted(k))) for k in {id(k): k for k in kind.values()}.values()]
    runs = "|".join([*(f"[{k}]+" for k in kinds), f"[^{SPACE}{''.join(kinds)}]+"])
    return re.compile(f"{SPACE}*(?:{runs})|{SPACE}+")


class Pieces:
    """Encodes texts by one vocabulary; ids are 32-bit integers."""

    def __init__(self, model: bytes):
        self.library = p = SentencePieceProcessor(model_proto=model)
        ids = range(p.vocab_size())
        if any(map(p.is_unused, ids)):
            raise ValueError("vocabularies with unused pieces aren't supported")
        merged = [i for i in ids if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.id_of = {p.id_to_piece(i): i for i in merged}
        self.cost = {p.id_to_piece(i): -p.get_score(i) for i in merged}
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words = word_pattern(self.id_of)
        self.decimal = [str(i) for i in ids]
        self.known = Memory(REMEMBERED)
        self.character = np.full(0x110000, -1, np.int64)
        for piece, i in self.id_of.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        pairs = sorted((self.id_of[t[:k]] * len(ids) + self.id_of[t[k:]], i) for t, i in self.id_of.items() for k in range(1, len(t)) if t[:k] in self.id_of and t[k:] in self.id_of)
        self.pairs, self.joined = np.array(pairs + [(2**62, 0)], np.int64).T
        self.rank = np.unique([self.cost.get(p.id_to_piece(i), 0) for i in ids], return_inverse=True)[1]

    def merge(self, word: str) -> list[str]:
        """The pieces of a normalised word."""
        cost, symbols = self.cost, list(word)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in cost]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j == n or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in cost:
                    heappush(agenda, (cost[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in cost:
                heappush(agenda, (cost[new], h, new))
        return [s for s in symbols if s]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form, or -1."""
        key = left * len(self.decimal) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.joined[at], -1)

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Ids of short words; none for words with a character that is no piece itself."""
        symbol = self.character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        known = np.bincount(word, symbol < 0) == 0
        symbol, word = symbol[known[word]], word[known[word]]
        place = np.arange(len(symbol))
        pair = np.append(np.where(word[1:] == word[:-1], self._pair(symbol[:-1], symbol[1:]), -1), -1)
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            agenda = np.where(pair >= 0, self.rank[pair], len(self.rank)) * len(pair) + np.arange(len(pair))
            rank, best = np.divmod(np.minimum.reduceat(agenda, starts), len(pair))
            merges = rank < len(self.rank)
            ended = np.repeat(~merges, np.diff(np.append(starts, len(word))))
            done.append((place[ended], word[ended], symbol[ended]))
            best = best[merges]
            symbol[best] = pair[best]
            stays = ~ended
            stays[best + 1] = False
            best = (np.cumsum(stays) - 1)[best]
            symbol, word, place, pair = symbol[stays], word[stays], place[stays], pair[stays]
            for left in (best[best > 0] - 1, best):
                right = np.minimum(left + 1, len(word) - 1)
                pair[left] = np.where((word[left] == word[right]) & (left < right), self._pair(symbol[left], symbol[right]), -1)
        if not done:
            return [b""] * len(words)
        place, word, symbol = map(np.concatenate, zip(*done))
        order = np.argsort(place)
        ids, size = symbol[order].astype(np.int32).tobytes(), np.bincount(word, minlength=len(words))
        ends = (4 * np.cumsum(size)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        words.sort(key=len)
        n = bisect_right(words, SHORT, key=len)
        together = self.merge_together(words[:n]) if n else []
        return zip(words, chain((x or self._one(w) for w, x in zip(words, together)), map(self._one, words[n:])))

    def _one(self, word: str) -> bytes:
        ids = ([i] if (i := self.id_of.get(s)) is not None else [self.byte_ids[b] for b in s.encode()] for s in self.merge(word))
        return array("i", chain.from_iterable(ids)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, the end id last."""
        end = array("i", [self.library.eos_id()]).tobytes()
        cut = [self.words.findall(t) for t in self.library.normalize(texts)]
        self.known.learn(set().union(*cut), self._ids)
        return [b"".join(map(self.known.__getitem__, x)) + end for x in cut]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def vocabulary(path: str | None = None) -> bytes:
    """The model file, by default MODEL in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids of each document (doc_id, text), the end id last.

    A null text counts as empty and has only the end id. Repeated rows each have
    a result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            blobs = pieces(shared.value).encode(b.column("text").fill_null("").to_pylist())
            at = pa.array(np.append(0, np.cumsum([len(x) // 4 for x in blobs])).astype(np.int32))
            ids = pa.ListArray.from_arrays(at, pa.array(np.frombuffer(b"".join(blobs), np.int32)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), ids], ["doc_id", "ids"])
    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of token ids (doc_id, ids); null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pieces(shared.value).decode(b.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])
    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), ids).mapInArrow(run, "doc_id long, text string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to, and whether the library gives the same ids.

    Returns doc_id, n_tokens, ids_sha256 (of decimal ids with a space between),
    decoded_sha256 (of UTF-8) and agrees.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sha(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            p = pieces(shared.value)
            texts = b.column("text").fill_null("").to_pylist()
            ids = [np.frombuffer(x, np.int32).tolist() for x in p.encode(texts)]
            agrees = [x == y for x, y in zip(ids, p.library.encode(texts, add_eos=True, num_threads=1))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([sha(" ".join(map(p.decimal.__getitem__, x)).encode()) for x in ids], pa.string()),
                 pa.array([sha(t.encode()) for t in p.decode(ids)], pa.string()), pa.array(agrees, pa.bool_())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agrees"])
    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean")


def piece_tokens_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the SentencePiece tokens of all documents."""
    return piece_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), vocabulary())
