"""Find credentials in texts, with Spark's own functions and Spark ML only.

Candidates are long tokens that could be keys, private key blocks, and any value
given to a name such as password. Most are not credentials: numbers, names, long
words. A random forest removes these by the candidate's length, the changes
between its characters, how much of it is words of the corpus, the path it came
from and the words beside it. It learns from labelled findings; without any,
candidates that are clearly credentials or clearly harmless stand for them
(known_formats), each in several lengths and surroundings (variants), so that
neither gives the answer away. The forest alone decides on every candidate.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.session import work_dir

#: Formats that providers publish: AWS, GitHub, Slack, Google and Stripe keys, web tokens and private key blocks.
FORMATS = (r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[rs]k_(live|test)_[A-Za-z0-9]{16,}"
           r"|eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*|-----BEGIN [\s\S]+)$")
_NAMES = r"(?:password|passwd|passphrase|pwd|secret|token|api_?key|accesskey|[_-]key|credential)s?[\"']?"
ASSIGNED = rf"(?i)({_NAMES}\s*(:|=>?)\s*[\"']?|\bbearer\s+)$"
#: Numbers, and plain words alone or joined as in names and paths.
HARMLESS = r"^(?:[0-9+/_-]++|[/_-]*+(?:(?:[A-Z]++|[A-Z]?+[a-z]++)[0-9]{0,4}+(?:[/_-]++|$|(?=[A-Z][a-z]{2}))){1,500}+)$"
#: Stands for a value that is filled in elsewhere.
PLACEHOLDER = r"^(?:\$?[{(<\[].*|\$[A-Z_]+|\*+|[\w.]+[(\[].*)$"
_PEM = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s{0,4}[A-Za-z0-9+/=]{16,}+){1,200})"
_WEB = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+"
#: Whatever follows a name such as password: up to the closing quote, or unbroken.
_VALUE = (rf"(?<=[ \t:=>\"'])(?<=[:=>][ \t]{{0,3}}[\"']?)(?<=(?i:{_NAMES})[ \t]{{0,3}}(?::|=>?)[ \t]{{0,3}}[\"']?)"
          r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|[^\s\"'>=]\S*(?<![,;\"']))")
#: A token of 12 characters or more with a digit, or of 20 or more.
_TOKEN = r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+|[A-Za-z0-9+/_-]{20,}+)"
#: All start after another kind of sign, which rules out most places at once.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:{_PEM}|{_WEB}|{_VALUE}|{_TOKEN})"
NAMED = r"(?i)(password|passwd|pwd|secret|token|key|credential|auth)"
TEST_PATH = r"(?i)(test|example|sample|mock|fixture|\.lock)"
NEAR = 40
#: A word belongs to the dictionary if it occurs this often, and makes up one in WORD_PART of all words or more.
WORD_TIMES, WORD_PART = 3, 1_000_000
#: The most frequent pairs of letters in the dictionary's words count as usual; findings that the forest learns from, at most.
PAIRS, SAMPLE = 300, 20_000
FEATURES = ["length", "changes", "digits", "usual_pairs", "covered", "test_path", "named", "assigned"]
#: Lengths and preceding texts in which the forest sees each finding that it learns from.
LENGTHS, BEFORE = [4, 8, 12, 16, 20, 24, 32, 40, 64], ["", "the key ", "token = "]
MASK = "[SECRET]"


def candidates(docs: DataFrame) -> DataFrame:
    """Each candidate of documents (doc_id, text, source): row (text_hash, doc_id), start, candidate, before and after (nearby text).

    start counts characters from 0. Null and empty texts have none.
    """
    path = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), path.alias("path")).where(F.col("text").rlike(CANDIDATE))
    cut = (texts.withColumn("pieces", F.split("text", CANDIDATE, -1)).withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
           .select("doc_id", "path", F.xxhash64("text").alias("text_hash"), F.zip_with(
               "found", F.transform("pieces", lambda p, i: F.struct(F.length(p).alias("gap"), F.right(F.concat(F.coalesce(F.right(F.get("found", i - 1), F.lit(NEAR)), F.lit("")), F.right(p, F.lit(NEAR))), F.lit(NEAR)).alias("before"), F.left(F.get("pieces", i + 1), F.lit(NEAR)).alias("after"))),
               lambda f, p: F.struct(f.alias("candidate"), p["gap"].alias("gap"), p["before"].alias("before"), p["after"].alias("after"))).alias("all")))
    # The outer form keeps Spark from splitting every text once more to filter out empty arrays.
    rows = cut.select("doc_id", "path", "text_hash", F.posexplode_outer("all").alias("place", "c")).where("c.candidate is not null").select(
        "doc_id", "path", "text_hash", "place", "c.*").dropDuplicates(["doc_id", "text_hash", "place"])
    so_far = Window.partitionBy("doc_id", "text_hash").orderBy("place")
    end = F.sum(F.col("gap") + F.length("candidate")).over(so_far)
    return rows.withColumn("start", end - F.length("candidate")).drop("place", "gap")


def dictionary(docs: DataFrame) -> DataFrame:
    """Words of three letters or more that all documents together use often: word, pairs (its letter pairs)."""
    word = F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+"))
    path = f"{work_dir(docs.sparkSession, 'secrets')}/words"
    docs.select(word.alias("word")).where(F.length("word") >= 3).groupBy("word").count().where(f"count >= {WORD_TIMES}").write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    least = (counts.agg(F.sum("count")).first()[0] or 0) // WORD_PART
    return counts.where(F.col("count") >= least).select("word", _pairs(F.col("word")).alias("pairs"))


def _pairs(text: Column) -> Column:
    """Every two characters in a row."""
    signs = F.split(text, "")
    before_last = F.greatest(F.size(signs) - 1, F.lit(0))
    return F.zip_with(F.slice(signs, 1, before_last), F.slice(signs, 2, before_last), lambda a, b: F.concat(a, b))


def usual_pairs(words: DataFrame) -> list[str]:
    """The PAIRS letter pairs that most words of a dictionary have."""
    counts = words.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    return [r.pair for r in counts.orderBy(F.desc("count"), "pair").limit(PAIRS).collect()]


def _share(part: Column) -> Column:
    return part / F.greatest(F.length("candidate"), F.lit(1))


def with_features(found: DataFrame, words: DataFrame, pairs: list[str]) -> DataFrame:
    """Add the columns FEATURES to candidates, by a dictionary and its usual pairs of letters."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    parts = F.regexp_extract_all("candidate", F.lit(r"\p{Lu}?\p{Ll}{2,}|\p{L}{3,}"), F.lit(0))
    known = (found.select("candidate").distinct().select("candidate", F.explode(parts).alias("part")).withColumn("word", F.lower("part"))
             .join(words.select("word"), "word").groupBy("candidate").agg(F.sum(F.length("part")).alias("in_words")))
    usual = F.size(F.filter(_pairs(F.lower("candidate")), lambda p: p.isin(pairs))) if pairs else F.lit(0)
    return found.join(known, "candidate", "left").withColumns({
        "length": F.length("candidate").cast("double"), "changes": _share(runs - 1), "digits": _share(F.length(F.regexp_replace("candidate", "[^0-9]", ""))),
        "usual_pairs": _share(usual), "covered": _share(F.coalesce("in_words", F.lit(0))), "test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("double"),
        "named": (F.col("before").rlike(NAMED) | F.coalesce(F.col("after").rlike(NAMED), F.lit(False))).cast("double"),
        "assigned": F.col("before").rlike(ASSIGNED).cast("double")}).drop("in_words")


def known_formats(found: DataFrame) -> DataFrame:
    """Label candidates with FEATURES: 1 for credentials by format or by the name before them, 0 for harmless ones, null for unclear ones."""
    text, assigned = F.col("candidate"), F.col("assigned") > 0
    sure = text.rlike(FORMATS) | (assigned & (F.col("length") >= 6) & text.rlike(r"[^A-Za-z\s]") & ~text.rlike(PLACEHOLDER) & ~text.rlike(r"^[A-Za-z]+[.!?:)]+$"))
    harmless = (~assigned & text.rlike(HARMLESS)) | (F.col("covered") >= 0.9)
    return found.withColumn("label", F.when(sure, 1.0).when(harmless, 0.0))


def variants(known: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Labelled candidates in LENGTHS and after BEFORE: candidate, path, before, after, label.

    Longer ones repeat the candidate. Under 12 characters only assigned values are
    candidates at all. Harmless ones with digits are never shown as assigned: a
    number may well be a password. At most sample rows, half of each label.
    """
    one = known.where("label is not null").select("label", "candidate", "path").distinct()
    each = len(LENGTHS) * len(BEFORE)
    halves = [one.where(F.col("label") == k).orderBy(F.xxhash64("candidate", "path")).limit(max(1, sample // 2 // each)) for k in (0.0, 1.0)]
    shown = (halves[0].union(halves[1]).withColumn("size", F.explode(F.array(*map(F.lit, LENGTHS)))).withColumn("before", F.explode(F.array(*map(F.lit, BEFORE))))
             .withColumn("candidate", F.expr("left(repeat(left(candidate, size), CAST(ceil(size / length(candidate)) AS INT)), size)")))
    assigned = F.col("before").rlike(ASSIGNED)
    possible = (assigned | (F.col("size") >= 12)) & ((F.col("label") == 1) | ~assigned | ~F.col("candidate").rlike("[0-9]"))
    mixed = (F.col("label") == 0) | F.col("candidate").rlike("[^A-Za-z]")
    return shown.where(possible & mixed).select("candidate", "path", "before", F.lit("").alias("after"), "label")


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (candidate, FEATURES, label); as many of either label as there are, up to half the sample. Repeated ones count once. None if a label is missing."""
    halves = [labelled.where(F.col("label") == k).select("label", *FEATURES, "candidate").distinct().orderBy(F.xxhash64("candidate", *FEATURES)).limit(sample // 2) for k in (0.0, 1.0)]
    if any(h.isEmpty() for h in halves):
        return None
    return RandomForestClassifier(numTrees=40, maxDepth=6, seed=7, featureSubsetStrategy="onethird", subsamplingRate=0.7).fit(_vectors(halves[0].union(halves[1])))


def secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The candidates that the forest takes for credentials.

    Returns doc_id, start, end (characters, end exclusive), secret, probability
    and text_hash. Rows repeated in docs count once. If there are no findings of
    both labels to learn from, the known formats themselves decide.
    """
    words = dictionary(docs)
    pairs = usual_pairs(words)
    folder = work_dir(docs.sparkSession, "secrets")
    with_features(candidates(docs), words, pairs).write.parquet(f"{folder}/candidates")
    found = docs.sparkSession.read.parquet(f"{folder}/candidates")
    if labelled is None:
        # Written once, as the training reads them many times.
        with_features(variants(known_formats(found)), words, pairs).write.parquet(f"{folder}/variants")
        labelled = docs.sparkSession.read.parquet(f"{folder}/variants")
    forest = fit(labelled)
    if forest is None:
        scored = known_formats(found).withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        scored = forest.transform(_vectors(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where("probability >= 0.5").select(
        "doc_id", "start", (F.col("start") + F.length("candidate")).alias("end"), F.col("candidate").alias("secret"), "probability", "text_hash")


def without_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """docs, all columns and rows, with MASK in place of each credential; n_chars, if there, follows the text."""
    found = secrets(docs, labelled).groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias("__spans"))
    both = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__hash")), "left")
    masked = F.aggregate("__spans", F.col("text").cast("string"), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")), F.lit(MASK), F.substring(t, (s["end"] + 1).cast("int"), F.length(t))))
    out = both.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
