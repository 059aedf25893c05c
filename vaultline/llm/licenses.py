"""Find licence notices in texts, with Spark's own functions only.

Texts are read in overlapping windows of twice the longest notice. A window and
a notice collide when one of their HASHES minwise hashes is equal (bands of one
row): a whole notice shares at least a quarter of its window's shingles, so it
is missed less than once in 900 times, and most are longer. Each collision is
then checked by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices by which works name their licence, with SPDX identifiers.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under CC BY 4.0."],
}
SHINGLE, HALF, HASHES, PERCENT = 2, 8, 24, 80


def _with_shingles(texts: DataFrame, name: str) -> DataFrame:
    """Add the hashes of every two words in a row of column text, and a null; case and punctuation don't count."""
    second = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(0)))
    pairs = F.zip_with("words", second, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return texts.withColumn("words", F.split(F.translate(F.lower("text"), ".,;:\"'()[]!?", ""), r"\s+")).withColumn(name, pairs).drop("words")


def _least(part: Column) -> Column:
    """The minwise hashes of some shingles."""
    return F.transform(F.array(*map(F.lit, range(HASHES))), lambda k: F.array_min(F.transform(part, lambda h: F.when(h.isNotNull(), F.xxhash64(h, k)))))


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, percent: int = PERCENT) -> DataFrame:
    """Licences named in documents (doc_id, text): doc_id, license, n_found and n_shingles (of the notice that fits best).

    A row for each doc_id and licence of which a window holds percent or more
    of a notice's shingles. Null and empty texts name none; repeated rows and
    repeated notices count once. A notice has at most HALF shingles.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    templates = _with_shingles(spark.createDataFrame(rows, "license string, text string"), "own").withColumn("own", F.array_distinct(F.array_compact("own")))
    found = [r for r in templates.select("license", "own", _least(F.col("own")).alias("bands")).collect() if r.own]
    if any(len(r.own) > HALF for r in found):
        raise ValueError(f"a notice has at most {HALF} shingles")
    keys = sorted({b for r in found for b in r.bands})
    table = spark.createDataFrame([(b, r.license, r.own) for r in found for b in r.bands], "band long, license string, own array<long>")

    halves = F.transform(F.sequence(F.lit(0), F.floor((F.size("h") - 1) / HALF).cast("int")), lambda i: F.slice("h", i * HALF + 1, F.lit(HALF)))
    # A window is a half and the next; the last one has none after it.
    windows = F.transform("mins", lambda m, i: F.struct(
        i.alias("i"), F.filter(F.zip_with(m, F.coalesce(F.get("mins", i + 1), m), lambda a, b: F.least(a, b)), lambda v: v.isin(keys)).alias("bands")))
    hits = (_with_shingles(docs.select("doc_id", F.col("text").cast("string").alias("text")), "h").drop("text")
            .withColumn("mins", F.transform(halves, _least))
            .withColumn("hit", F.explode(F.filter(windows, lambda w: F.size(w["bands"]) > 0)))
            .select("doc_id", F.slice("h", F.col("hit.i") * HALF + 1, F.lit(2 * HALF)).alias("window"), F.explode("hit.bands").alias("band")))
    both = F.size(F.array_intersect("own", "window"))
    best = F.max(F.struct((both / F.size("own")).alias("share"), both.alias("n_found"), F.size("own").alias("n_shingles")))
    return (hits.join(F.broadcast(table), "band").where(100 * both >= percent * F.size("own"))
            .groupBy("doc_id", "license").agg(best.alias("best")).select("doc_id", "license", "best.n_found", "best.n_shingles"))


def license_notices_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
