"""Secrets in texts: candidates by form, judged by a random forest.

Any long word with a digit may be a secret, and so may any value given to a
credential's name, so most candidates are addresses, numbers or names.  A random forest trained on labelled findings removes those.
It sees the candidate's length, how its characters alternate, how much of it
is made of known words, where the text is from and which words stand around it.
All steps are DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.array_rows import with_once
from estatelens.llm.lineage import cut_lineage

LEAST_LENGTH = 12
#: A run of letters counts as a known word if it stands in this share of documents, and in two at least.
KNOWN_SHARE = 0.001
#: Numbers that stand for origins and neighbouring words.
GROUPS = 32
#: Words that name a credential, and the forms of keys that issuers hand out.
CREDENTIAL_NAMES = r"(?i)(?:passw(?:or)?d|secret|token|api_?key|credential)"
ISSUED_KEY = r"((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,})"
ISSUED_KEYS = f"^{ISSUED_KEY}$"
#: A credential's name with the sign that gives it a value, as in ``password=``, ``"token":`` or ``api_key =``.
GIVES = CREDENTIAL_NAMES + r"""[\w.-]{0,40}["')\]]* ?[=:]+"""
#: Between the values in a word such as ``{"name":"value","name":"value"}`` or ``name=value&name=value``.
NEXT_NAME = r"""[{&?,;](?=["']?[\w.-]{1,60}["']?[=:])"""
#: The value in a word such as ``name="value",``, and in quotes after a credential's name, whatever follows.
VALUE = rf"""^(?:.*?{GIVES}["']*|["'(\[]*(?:[\w.-]+[=:]["']*)?)(.*?)["')\],;.!?]*$"""
QUOTED_VALUE = rf"""{GIVES}(["'])(.+?)\1"""

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
TRANSITIONS = ["aa", "AA", "00", "a0", "0a", "A0", "0A", "aA", "Aa"]
FEATURES = ["length", "signs", *(f"from_{x[0]}_to_{x[1]}_{k}" for k, x in enumerate(TRANSITIONS)), "known", "origin", "named", "assigned", "word_before", "word_after"]


def find_candidates(docs: DataFrame, origin: str = "source") -> DataFrame:
    """``(doc_id, origin, at, word, value, before, after)`` for each value in ``docs(doc_id, text)`` that may be a secret.

    Those are long words with a digit, keys in an issuer's format, and values of
    any length and form that are given to a credential's name.
    A word that gives values to several names, like compact JSON, is taken apart.
    ``at`` counts words from 0, and ``before`` holds the two words before.
    ``origin`` names the column with a text's path or source; without it, the
    origin is null.  A null or empty text has no candidates.
    """
    place = F.col(origin).cast("string") if origin in docs.columns else F.lit(None).cast("string")
    words = with_once(docs.select("doc_id", place.alias("origin"), "text"), "words", F.split("text", r"\s+")).drop("text")
    word = lambda i: F.get("words", i)
    two_before = lambda i: F.concat_ws(" ", word(i - 2), word(i - 1))

    def suspect(w: Column, i: Column) -> Column:
        long = (F.length(w) >= LEAST_LENGTH) & (w.rlike("[0-9]") | w.rlike(ISSUED_KEY))
        # The cheap test for a sign comes first, as it rules out most words.
        return long | (w.rlike("[=:]") & _holds_given(w)) | (word(i - 1).rlike("[=:]$") & _follows_name(two_before(i)))

    found = F.filter(F.transform("words", lambda w, i: F.when(suspect(w, i), i)), lambda i: i.isNotNull())
    found = words.select("doc_id", "origin", "words", F.explode(found).alias("at")).select(
        "doc_id",
        "origin",
        "at",
        word(F.col("at")).alias("word"),
        two_before(F.col("at")).alias("before"),
        F.coalesce(word(F.col("at") + 1), F.lit("")).alias("after"),
    ).withColumn("word", F.explode(F.split("word", NEXT_NAME)))
    quoted = F.regexp_extract("word", QUOTED_VALUE, 2)
    value = F.when(quoted != "", quoted).otherwise(F.regexp_extract("word", VALUE, 1))
    given = _holds_given(F.col("word")) | _follows_name(F.col("before"))
    long = (F.length("value") >= LEAST_LENGTH) & (F.col("value").rlike("[0-9]") | F.col("value").rlike(ISSUED_KEY))
    return found.withColumn("value", value).where(long | (given & (F.col("value") != "")))


def _holds_given(word: Column) -> Column:
    return word.rlike(GIVES + """["']*[^"']""")


def _follows_name(before: Column) -> Column:
    return before.rlike(GIVES + "$")


def _assigned() -> Column:
    return F.col("before").rlike(r"[=:]$") | F.col("word").rlike(r"^[\w.-]+[=:]") | _holds_given(F.col("word"))


def _named() -> Column:
    return F.concat_ws(" ", "before", F.substring_index("word", "=", 1)).rlike(CREDENTIAL_NAMES)


def label_by_format(candidates: DataFrame) -> DataFrame:
    """``candidates`` with a ``label`` where their form leaves no doubt, for use until findings are reviewed by hand.

    1: keys in an issuer's format and unbroken values with a digit assigned to a
    credential's name.  0: mail addresses, URLs and plain numbers.  Others, and
    all short values, are left out.
    """
    value = F.col("value")
    candidates = candidates.where(F.length("value") >= LEAST_LENGTH)
    secret = value.rlike(ISSUED_KEYS) | (_named() & _assigned() & value.rlike("^[0-9A-Za-z+/_-]*[0-9][0-9A-Za-z+/_-]*$"))
    harmless = value.rlike(r"@[\w-]+\.|://|^[0-9().+/-]+$")
    return candidates.withColumn("label", F.when(secret, 1).when(harmless, 0)).where("label IS NOT NULL")


def _known_words(docs: DataFrame) -> DataFrame:
    """``(run)``: the runs of letters that are common among documents, whatever their number."""
    runs = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}"), F.lit(0)))
    least = max(2, KNOWN_SHARE * docs.count())
    return docs.select(F.explode(runs).alias("run")).groupBy("run").count().where(F.col("count") >= least).select("run")


def _with_features(candidates: DataFrame, known: DataFrame) -> DataFrame:
    kinds = F.translate("value", LOWER + UPPER + DIGITS, "a" * 26 + "A" * 26 + "0" * 10)
    rows = with_once(candidates, "kinds", F.regexp_replace(kinds, "[^aA0]", "-"))
    # Doubling each inner sign makes every pair of neighbours a separate piece.
    rows = with_once(rows, "pairs", F.regexp_replace("kinds", "(?<=.)(.)(?=.)", "$1 $1"))
    count = lambda column, piece: (F.length(column) - F.length(F.replace(F.col(column), F.lit(piece), F.lit("")))) / len(piece)
    own = rows.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("run")).distinct()
    covered = own.join(known, "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered"))
    # The forest reads these numbers as names, not as an order.
    named = {"ml_attr": {"type": "nominal", "num_vals": GROUPS}}
    spread = lambda column, name: F.pmod(F.xxhash64(column), F.lit(GROUPS)).cast("double").alias(name, metadata=named)
    length = F.length("value")
    shares = [(count("pairs", pair) / length).alias(name) for name, pair in zip(FEATURES[2:], TRANSITIONS, strict=False)]
    return rows.join(covered, "value", "left").select(
        *candidates.columns,
        length.cast("double").alias("length"),
        (count("kinds", "-") / length).alias("signs"),
        *shares,
        (F.coalesce("covered", F.lit(0)) / length).alias("known"),
        spread("origin", "origin_group"),
        _named().cast("double").alias("named"),
        _assigned().cast("double").alias("assigned"),
        spread(F.substring_index("before", " ", -1), "word_before"),
        spread("after", "word_after"),
    )


def _sample(labelled: DataFrame, most: int) -> tuple[DataFrame, list[int]]:
    """At most ``most`` rows of ``labelled``, chosen by a hash, and the labels they have.

    Each label has half of the places, and those that the other leaves free, so
    that a rare label is never crowded out.
    """
    counts = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}  # 0 and 1
    order = [F.xxhash64("doc_id", "at"), "doc_id", "at", "value"]
    places = lambda label: max(most // 2, most - counts.get(1 - label, 0))
    return reduce(DataFrame.unionByName, [labelled.where(F.col("label") == k).orderBy(*order).limit(places(k)) for k in (0, 1)]), list(counts)


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, origin: str = "source", most: int = 10_000) -> DataFrame:
    """``(doc_id, at, value, score, is_secret)`` for each candidate in ``docs(doc_id, text)``.

    ``findings`` are reviewed candidates: the columns of
    :func:`find_candidates` and a ``label`` of 1 for secrets and 0 for others.
    Without them, those labelled by format are used.  The forest is
    fitted to at most ``most`` findings, chosen by a hash within each label, and
    both labels weigh the same, however rare one is.  ``score`` is its
    probability of a secret, and ``is_secret`` says that it is 0.5 or more.
    If all findings have one label, every score is that label; without any
    findings it is 0.5.  Repeated rows give repeated findings.
    """
    candidates = cut_lineage(find_candidates(docs, origin))
    known = cut_lineage(_known_words(docs))
    labelled = findings if findings is not None else label_by_format(candidates)
    labelled, kinds = _sample(labelled.where("label IS NOT NULL"), most)
    names = [name if name != "origin" else "origin_group" for name in FEATURES]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    sample = cut_lineage(assembler.transform(_with_features(labelled, known)).select("features", F.col("label").cast("double").alias("label")))
    rows = _with_features(candidates, known)
    if len(kinds) == 2:
        share = sample.agg(F.avg("label")).first()[0]
        sample = sample.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, weightCol="weight").fit(sample)
        scored = forest.transform(assembler.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("score", F.lit(reduce(lambda _, kind: kind, kinds, 0.5)))
    return scored.select("doc_id", "at", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret of :func:`scan_secrets` replaced by ``mark``, wherever it stands in its text.

    A short secret is replaced only where it isn't part of a longer word.
    """
    name = "secrets"
    while name in docs.columns:
        name += "_"
    secrets = found.where("is_secret").groupBy("doc_id").agg(F.sort_array(F.collect_set("value"), asc=False).alias(name))
    literal = lambda secret: F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = lambda secret: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal(secret), F.lit(r"(?![\p{L}\p{N}])"))
    in_pattern = F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))
    hide = lambda text, secret: F.when(F.length(secret) >= LEAST_LENGTH, F.replace(text, secret, F.lit(mark))).otherwise(
        F.regexp_replace(text, whole(secret), in_pattern)
    )
    text = F.aggregate(name, F.col("text"), hide)
    clean = F.when(F.col(name).isNull(), F.col("text")).otherwise(text)
    return docs.join(secrets, "doc_id", "left").withColumn("text", clean).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and rejected candidates in all documents, the values as digests."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "at", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
