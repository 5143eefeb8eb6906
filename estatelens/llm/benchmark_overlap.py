"""Words of documents that repeat passages of a benchmark, found by winnowing.

Every run of ``window`` words holds several k-grams, and the one with the
smallest hash is its fingerprint.  A passage shared by a document and an item
has the same fingerprint in both, so a join on fingerprints finds each shared
passage of ``window`` words or more.  The hits are then extended word by word.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.array_rows import with_once
from estatelens.llm.lineage import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything ASCII but digits and letters stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text, A-Z in lower case; none for a null."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.filter(split, lambda word: word != "")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def _gram_words(window: int) -> int:
    return (window + 1) // 2


def _gram_hashes(words: str, window: int) -> Column:
    """The hash of the k-gram at each position."""
    k = _gram_words(window)
    return F.transform(_positions(F.size(words) - (k - 1)), lambda i: F.xxhash64(*(F.get(F.col(words), i + j) for j in range(k))))


def _window_minima(hashes: str, window: int) -> Column:
    """The smallest k-gram hash of each run of ``window`` words."""
    grams = window - _gram_words(window) + 1
    at = lambda i: [F.get(F.col(hashes), i + j) for j in range(grams)]
    return F.transform(_positions(F.size(hashes) - (grams - 1)), lambda i: F.least(*at(i)) if grams > 1 else at(i)[0])


def _fingerprints(rows: DataFrame, window: int) -> DataFrame:
    """``rows(..., words)`` with the hashes of all k-grams and the distinct fingerprints."""
    rows = with_once(rows, "hashes", _gram_hashes("words", window))
    return with_once(rows, "fingerprints", F.array_distinct(_window_minima("hashes", window)))


def _seeds(rows: DataFrame, keys: list[str], window: int, side: str) -> DataFrame:
    """One row per fingerprint and position, with the k-gram and the words that a window around it could reach."""
    k = _gram_words(window)
    reach = window - k
    rows = with_once(rows, "hashes", _gram_hashes("words", window))
    rows = with_once(rows, "minima", _window_minima("hashes", window))
    # A k-gram counts where it is the smallest of a window around it.
    smallest = lambda h, i: F.coalesce(*(F.when(F.get("minima", i - back) == h, F.struct(h.alias("fingerprint"), i.alias("at"))) for back in range(reach + 1)))
    rows = with_once(rows, "places", F.filter(F.transform("hashes", smallest), lambda place: place.isNotNull()))
    start = lambda place: F.greatest(place["at"] - reach, F.lit(0))
    around = F.transform(
        "places",
        lambda place: F.struct(
            place["fingerprint"].alias("fingerprint"),
            place["at"].alias(f"{side}_at"),
            F.reverse(F.slice("words", start(place) + 1, place["at"] - start(place))).alias(f"{side}_before"),
            F.slice("words", place["at"] + 1, k + reach).alias(f"{side}_after"),
        ),
    )
    return rows.select(*keys, F.inline(around))


def _equal_from_start(left: str, right: str, most: int) -> Column:
    """How many words two lists have in common from their start on, up to ``most``."""
    equal = F.lit(0)
    for k in reversed(range(most)):
        equal = F.when(F.get(left, F.lit(k)) == F.get(right, F.lit(k)), equal + 1).otherwise(F.lit(0))
    return equal


def _hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, item_id, first, last)``: word positions of documents in passages of ``window`` words of an item.

    A document is read for places only if it has a fingerprint of the items at all.
    """
    prints = _fingerprints(items, window).select(F.explode("fingerprints").alias("fingerprint")).distinct()
    found = _fingerprints(with_once(docs, "words", words_of("text")).drop("text"), window).select(
        "doc_id", "text_key", F.explode("fingerprints").alias("fingerprint")
    )
    found = cut_lineage(found.join(prints, "fingerprint").select("doc_id", "text_key").distinct())
    suspects = docs.join(found, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
    suspects = with_once(suspects, "words", words_of("text")).drop("text")

    k = _gram_words(window)
    # Where a passage stands in an item doesn't matter, so repeated ones count once.
    known = _seeds(items, ["item_id"], window, "item").drop("item_at").distinct()
    seeds = _seeds(suspects, ["doc_id", "text_key"], window, "doc").join(known, "fingerprint")
    seeds = seeds.withColumn("back", _equal_from_start("doc_before", "item_before", window - k))
    seeds = seeds.withColumn("ahead", _equal_from_start("doc_after", "item_after", window))
    return seeds.where((F.col("ahead") >= k) & (F.col("back") + F.col("ahead") >= window)).select(
        "doc_id", "text_key", "item_id", (F.col("doc_at") - F.col("back")).alias("first"), (F.col("doc_at") + F.col("ahead") - 1).alias("last")
    )


def _covered(intervals: str) -> Column:
    """How many positions the intervals ``(first, last)`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-1).alias("until"))
    step = lambda state, hit: F.struct(
        (state["covered"] + F.greatest(hit["last"] - F.greatest(hit["first"] - 1, state["until"]), F.lit(0))).alias("covered"),
        F.greatest(state["until"], hit["last"]).alias("until"),
    )
    return F.aggregate(F.sort_array(intervals), start, step, lambda state: state["covered"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, text_key, n_hit, item_ids)`` of the documents that repeat a passage of ``items``.

    See :func:`benchmark_overlap`.  ``text_key`` is the hash of the text, which
    tells apart rows that share an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("doc_id IS NOT NULL")
    items = with_once(items.select("item_id", "text"), "words", words_of("text")).drop("text")
    items = cut_lineage(items.withColumn("window", F.least(F.size("words"), F.lit(window))).where("window > 0"))
    hits = docs.sparkSession.createDataFrame([], "doc_id long, text_key long, item_id long, first int, last int")
    for row in items.select("window").distinct().collect():  # at most ``window`` rows
        hits = hits.unionByName(_hits(docs, items.where(F.col("window") == row.window).drop("window"), row.window))
    hits = cut_lineage(hits)
    # The intervals of a document are bounded by its length, and its items by the benchmark.
    spans = hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    named = hits.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return spans.join(named, ["doc_id", "text_key"]).select("doc_id", "text_key", _covered("spans").alias("n_hit"), "item_ids")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which documents of ``docs(doc_id, text)`` repeat passages of ``items(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or the whole item
    if it has fewer.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a passage), ``n_items`` and ``item_ids`` (the items
    that have a passage in it, sorted as strings) and ``contaminated``
    (``n_hit > 0``).  Texts that are null or without words have no passages and
    no hits.  Repeated rows are kept, and so are rows that share an id.  A row
    without an id has no hits.  Items that repeat a text are each counted.
    Other columns are ignored.
    """
    counts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words_of("text")).cast("long").alias("n_words"))
    return counts.join(cut_lineage(find_passages(docs, items, window)), ["doc_id", "text_key"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("item_ids").isNotNull().alias("contaminated"),
    )


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, the item ids as a digest."""
    overlap = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return overlap.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
