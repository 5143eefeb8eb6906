"""Reviews that best answer a batch of search texts, ranked by BM25.

A review is only ever scored for words of the batch, of which it keeps the counts.  Each task
then passes on its best reviews for each text, so a word that most reviews hold sends few of them on.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.sources.tables import as_tables

TEXTS = ("damp heating", "noisy street", "friendly agent", "too expensive", "grădină")
#: How soon repeated words stop to count, and how much long reviews are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_in(text: "str | Column") -> Column:
    """The longest runs of letters in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def search_reviews(spark: SparkSession, source, texts: Sequence[str] = TEXTS, k: int = 10) -> DataFrame:
    """The ``k`` best reviews for each of ``texts``, with rank and score.

    Exact repeated reviews count once, and those without a word not at all.  Equal scores are ordered by
    ``mongo_id`` and text.  A text whose words no review holds has no rows.  ``texts`` are sent to every task.
    """
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "text string").select("text", F.array_distinct(words_in("text")).alias("words")).collect()
    vocabulary = sorted({word for row in asked for word in row.words})
    if not vocabulary:
        return spark.createDataFrame([], "search_text string, rank int, score double, mongo_id string, comment_text string")
    reviews = as_tables(spark, source).property_reviews.distinct().select("mongo_id", "comment_text", words_in("comment_text").alias("words"))
    count = lambda word: F.size(F.filter("words", lambda own: own == word))
    counted = reviews.where(F.size("words") > 0).select(
        "mongo_id", "comment_text", F.size("words").alias("length"), *(count(word).alias(f"n{i}") for i, word in enumerate(vocabulary))
    )
    total, length, *holders = counted.agg(F.count("*"), F.avg("length"), *(F.count_if(F.col(f"n{i}") > 0) for i in range(len(vocabulary)))).first()

    def gain(word: str) -> Column:
        i = vocabulary.index(word)
        weight = log(1 + (total - holders[i] + 0.5) / (holders[i] + 0.5))
        held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (length or 1.0))
        return weight * (SATURATION + 1) * F.col(f"n{i}") / (F.col(f"n{i}") + held_back)

    scores = [F.struct(F.lit(row.text).alias("search_text"), F.round(sum(map(gain, row.words), F.lit(0.0)), 6).alias("score")) for row in asked]
    found = counted.select("mongo_id", "comment_text", F.inline(F.array(*scores))).where("score > 0")
    order = Window.partitionBy("search_text").orderBy(F.desc("score"), F.asc_nulls_last("mongo_id"), F.asc_nulls_last("comment_text"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search_text", "rank", "score", "mongo_id", "comment_text")


SEARCH_REVIEWS_SQL = r"""
WITH reviews AS (
  SELECT row_number() OVER () AS number, mongo_id, comment_text, words, len(words) AS d
  FROM (SELECT *, list_transform(regexp_extract_all(comment_text, '\p{L}+'), lambda w: lower(w)) AS words
        FROM (SELECT DISTINCT * FROM property_reviews))
  WHERE len(words) > 0),
asked AS (
  SELECT t AS search_text, unnest(list_distinct(list_transform(regexp_extract_all(t, '\p{L}+'), lambda w: lower(w)))) AS word
  FROM (VALUES ('damp heating'), ('noisy street'), ('friendly agent'), ('too expensive'), ('grădină')) v(t)),
held AS (
  SELECT search_text, word, number, mongo_id, comment_text, d, len(list_filter(words, lambda w: w = word)) AS f
  FROM reviews JOIN asked ON list_contains(words, word)),
scored AS (
  SELECT search_text, number, mongo_id, comment_text,
         round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / mean))), 6) AS score
  FROM held JOIN (SELECT word, count(DISTINCT number) AS n FROM held GROUP BY word) USING (word),
       (SELECT count(*) AS total, avg(d) AS mean FROM reviews)
  GROUP BY search_text, number, mongo_id, comment_text)
SELECT search_text, CAST(rank AS INTEGER) AS rank, score, mongo_id, comment_text
FROM (SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY score DESC, mongo_id NULLS LAST, comment_text NULLS LAST) AS rank FROM scored)
WHERE rank <= 10 AND score > 0
"""
