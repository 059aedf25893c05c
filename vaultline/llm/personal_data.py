"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Kinds that their form or checksum settles are always reported: e-mail and IPv4
addresses, payment cards (Luhn) and international phone numbers. Bank accounts
(IBAN, mod 97) and phone numbers without a country code need a score of
ENOUGH, which words near them raise or lower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.words import slices

KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]
ENOUGH = 0.6
#: Score of a confirmed span before its neighbours are read.
BASE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "local_phone": 0.4}
#: Words that speak for a kind, in English, German, French and Spanish, and words that speak against any.
FOR = {
    "email": {"email", "mail", "e-mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"},
    "iban": {"iban", "bank", "account", "konto", "compte", "cuenta"},
}
FOR["local_phone"] = FOR["phone"]
AGAINST = {"version", "isbn", "order", "invoice", "id", "serial", "example"}
NEAR = 40

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: What follows these four signs, by the length that each country gives its accounts; other codes take all that follows.
_REST = {c[:2]: re.compile(rf"(?: ?[A-Z0-9]){{{int(c[2:]) - 4}}}(?![A-Za-z0-9])") for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}
_ANY_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_WORD = re.compile(r"[\w-]+")


class Span(NamedTuple):
    """A find at characters start to end, end exclusive."""

    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether every second digit from the right doubled, with digit sums, gives a multiple of 10."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces has the remainder 1, letters as 10 to 35 and the first four signs last."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with a domain, and the local part before it as far as it reaches."""
    free = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Each IBAN, whatever capitals and digits come after it."""
    free = 0
    for m in _IBAN.finditer(text):
        rest = _REST.get(m[0][:2], _ANY_REST).match(text, m.end())
        if m.start() >= free and rest and mod97((m[0] + rest[0]).replace(" ", "")):
            free = rest.end()
            yield m.start(), free


def _score(text: str, start: int, end: int, kind: str) -> float:
    near = {w.lower() for w in _WORD.findall(text[max(0, start - NEAR): start] + " " + text[end: end + NEAR])}
    return round(min(1.0, max(0.0, BASE[kind] + 0.3 * bool(near & FOR[kind]) - 0.3 * bool(near & AGAINST))), 2)


def spans(text: str) -> list[Span]:
    """All personal data of a text, by start, then in the order of KINDS."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    out = [Span(a, KINDS.index(k), b, _score(text, a, b, k)) for k, a, b in found]
    more = [("iban", a, b) for a, b in _accounts(text)]
    more += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    for k, a, b in more:
        if (score := _score(text, a, b, k)) >= ENOUGH and not any(s.start < b and a < s.end for s in out):
            out.append(Span(a, KINDS.index(k), b, score))
    return sorted(out)


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and found, an array of (kind, start, end, score), for each document row (doc_id, text).

    Positions count characters of the whole text. Null and empty texts have no
    finds; repeated rows each have theirs. Other columns are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            found = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in spans(t or "")]
                     for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "found"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>")


def _is(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of the always reported kinds, a digest of their spans, and all spans as kind:start:end."""
    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    settled = KINDS[:4]
    base = F.filter("found", lambda s: s["kind"].isin(settled))
    counts = [F.size(F.filter("found", partial(_is, k))).cast("long").alias(f"n_{k}") for k in settled]
    return personal_data(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), "found")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
