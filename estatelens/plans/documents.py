"""Aggregations over the four document collections.

Repeated documents are kept: every stored document counts.  Text is compared
as stored (``'Renovation'`` is not ``'renovation'``).  Top-k reports order by
their measure and then by every column ascending with NULLs last, so the
chosen rows are the same on every run; Spark plans ``orderBy().limit(k)`` as
a per-partition top-k and a merge of k rows per partition.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import plain_mean
from estatelens.functions.predicates import bracket
from estatelens.operators.ranking import tie_break, top_k
from estatelens.plans.sqltext import mean
from estatelens.plans.star_schema import dim_properties_extended
from estatelens.sources.tables import as_tables

#: Labels of the three price brackets, lowest first.
BRACKETS = ("Low", "Medium", "High")


def _ordered_sql(table: str, columns: list[str], first: str, k: int) -> str:
    order = ", ".join([first] + [f"{c} ASC NULLS LAST" for c in columns])
    return f"SELECT * FROM {table} WHERE {first.split()[0]} IS NOT NULL ORDER BY {order} LIMIT {k}"


# --- price history ----------------------------------------------------------

def count_by_reason(spark: SparkSession, source) -> DataFrame:
    """Price changes per reason, most frequent first."""
    t = as_tables(spark, source)
    counts = t.property_history.groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc())


COUNT_BY_REASON_SQL = """
SELECT reason, count(*) AS count FROM property_history GROUP BY reason ORDER BY count DESC
"""


def changes_for_reason(spark: SparkSession, source, reason: str = "renovation") -> DataFrame:
    """Price-change documents whose reason is exactly ``reason``."""
    t = as_tables(spark, source)
    return t.property_history.filter(F.col("reason") == reason)


CHANGES_FOR_REASON_SQL = "SELECT * FROM property_history WHERE reason = 'renovation'"


def price_drops(spark: SparkSession, source) -> DataFrame:
    """Price-change documents whose new price is below the previous one."""
    t = as_tables(spark, source)
    return t.property_history.filter(F.col("new_price") < F.col("previous_price"))


PRICE_DROPS_SQL = "SELECT * FROM property_history WHERE new_price < previous_price"


def recent_price_changes(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` latest price changes by modification date."""
    t = as_tables(spark, source)
    h = t.property_history.filter(F.col("modification_date").isNotNull())
    return top_k(h, [F.col("modification_date").desc(), *tie_break(h)], k)


RECENT_PRICE_CHANGES_SQL = _ordered_sql(
    "property_history",
    ["mongo_id", "property_id", "oracle_id", "modification_date", "previous_price", "new_price",
     "reason"],
    "modification_date DESC",
    6,
)


def top_price_increases(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` largest ``new_price - previous_price`` differences."""
    t = as_tables(spark, source)
    diffs = t.property_history.select(
        "mongo_id", "property_id", (F.col("new_price") - F.col("previous_price")).alias("diff")
    ).filter(F.col("diff").isNotNull())
    order = [F.col("diff").desc(), F.col("mongo_id").asc_nulls_last(),
             F.col("property_id").asc_nulls_last()]
    return top_k(diffs, order, k)


TOP_PRICE_INCREASES_SQL = """
SELECT mongo_id, property_id, new_price - previous_price AS diff FROM property_history
WHERE new_price IS NOT NULL AND previous_price IS NOT NULL
ORDER BY diff DESC, mongo_id ASC NULLS LAST, property_id ASC NULLS LAST LIMIT 5
"""


def avg_diff_by_bracket(
    spark: SparkSession, source, low: float = 200000, high: float = 400000
) -> DataFrame:
    """Unrounded mean price change per bracket of the previous price."""
    t = as_tables(spark, source)
    h = t.property_history.filter(F.col("previous_price").isNotNull()).select(
        bracket("previous_price", [low, high], BRACKETS).alias("bracket"),
        (F.col("new_price") - F.col("previous_price")).alias("diff"),
    )
    return h.groupBy("bracket").agg(plain_mean("diff").alias("avg_diff"))


AVG_DIFF_BY_BRACKET_SQL = f"""
SELECT CASE WHEN previous_price < 200000 THEN 'Low'
            WHEN previous_price < 400000 THEN 'Medium' ELSE 'High' END AS bracket,
       {mean('new_price - previous_price')} AS avg_diff
FROM property_history WHERE previous_price IS NOT NULL GROUP BY 1
"""


# --- market insights ----------------------------------------------------------

def avg_price_by_city(spark: SparkSession, source) -> DataFrame:
    """Unrounded mean of the snapshots' average price per city, highest first."""
    t = as_tables(spark, source)
    means = t.market_insights.groupBy("city").agg(plain_mean("average_price").alias("avg_price"))
    return means.orderBy(F.col("avg_price").desc_nulls_last())


AVG_PRICE_BY_CITY_SQL = f"""
SELECT city, {mean('average_price')} AS avg_price FROM market_insights GROUP BY city
ORDER BY avg_price DESC NULLS LAST
"""


def price_range_classes(
    spark: SparkSession, source, low: float = 200000, high: float = 400000
) -> DataFrame:
    """Unrounded mean average price per price class of the snapshot itself."""
    t = as_tables(spark, source)
    m = t.market_insights.filter(F.col("average_price").isNotNull()).select(
        bracket("average_price", [low, high], BRACKETS).alias("range"), "average_price"
    )
    return m.groupBy("range").agg(plain_mean("average_price").alias("avg_price"))


PRICE_RANGE_CLASSES_SQL = f"""
SELECT CASE WHEN average_price < 200000 THEN 'Low'
            WHEN average_price < 400000 THEN 'Medium' ELSE 'High' END AS range,
       {mean('average_price')} AS avg_price
FROM market_insights WHERE average_price IS NOT NULL GROUP BY 1
"""


def recent_insights(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` latest market snapshots."""
    t = as_tables(spark, source)
    m = t.market_insights.filter(F.col("timestamp").isNotNull())
    return top_k(m, [F.col("timestamp").desc(), *tie_break(m)], k)


RECENT_INSIGHTS_SQL = _ordered_sql(
    "market_insights",
    ["mongo_id", "oracle_id", "city", "average_price", "average_surface", "timestamp", "trend"],
    "timestamp DESC",
    6,
)


def markets_by_listings(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` market cities with most listings of the same city name.

    Listings are counted per city name with a partial aggregate over the
    listing dimension, then matched to the distinct market city texts.
    """
    t = as_tables(spark, source)
    listings = dim_properties_extended(spark, t).groupBy(F.col("city_name").alias("city")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    markets = t.market_insights.filter(F.col("city").isNotNull()).select("city").distinct()
    counted = markets.join(listings, "city", "left").select(
        "city", F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings")
    )
    return top_k(counted, [F.col("listings").desc(), F.col("city").asc()], k)


MARKETS_BY_LISTINGS_SQL = """
WITH l AS (
  SELECT c.city_name, count(*) AS n
  FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
  GROUP BY c.city_name),
m AS (SELECT DISTINCT city FROM market_insights WHERE city IS NOT NULL)
SELECT m.city, coalesce(l.n, 0) AS listings FROM m LEFT JOIN l ON m.city = l.city_name
ORDER BY listings DESC, m.city LIMIT 6
"""


def markets_by_growth(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` cities whose mean average price grew most, first to last snapshot.

    Snapshots are first averaged per (city, timestamp); the earliest and the
    latest of each city are then picked with ``min_by``/``max_by``, both
    partial aggregates, so a city with many snapshots is never gathered.  A
    city with a single timestamp has not grown.
    """
    t = as_tables(spark, source)
    snaps = t.market_insights.filter(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("average_price").isNotNull()
    ).groupBy("city", "timestamp").agg(
        (F.sum("average_price").cast("double") / F.count(F.lit(1))).alias("mean_price")
    )
    ends = snaps.groupBy("city").agg(
        F.min_by("mean_price", "timestamp").alias("first"),
        F.max_by("mean_price", "timestamp").alias("last"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    change = F.try_divide(F.col("last"), F.col("first")) - 1
    growth = ends.select("city", F.when(F.col("snapshots") == 1, 0.0).otherwise(change).alias("growth"))
    return top_k(growth, [F.col("growth").desc_nulls_last(), F.col("city").asc()], k)


MARKETS_BY_GROWTH_SQL = """
WITH s AS (
  SELECT city, timestamp, CAST(sum(average_price) AS DOUBLE) / count(*) AS mean_price
  FROM market_insights
  WHERE city IS NOT NULL AND timestamp IS NOT NULL AND average_price IS NOT NULL
  GROUP BY city, timestamp),
e AS (SELECT city, arg_min(mean_price, timestamp) AS first, arg_max(mean_price, timestamp) AS last,
             count(*) AS snapshots
      FROM s GROUP BY city)
SELECT city, CASE WHEN snapshots = 1 THEN 0 ELSE last / NULLIF(first, 0) - 1 END AS growth FROM e
ORDER BY growth DESC NULLS LAST, city LIMIT 6
"""


# --- reviews ----------------------------------------------------------------

def avg_rating_per_property(spark: SparkSession, source) -> DataFrame:
    """Unrounded mean rating per property UUID, highest first."""
    t = as_tables(spark, source)
    means = t.property_reviews.groupBy("property_id").agg(plain_mean("rating").alias("avg_rating"))
    # Equal means are common; the id spreads them over the sort's tasks.
    return means.orderBy(F.col("avg_rating").desc_nulls_last(), "property_id")


AVG_RATING_PER_PROPERTY_SQL = f"""
SELECT property_id, {mean('rating')} AS avg_rating FROM property_reviews GROUP BY property_id
ORDER BY avg_rating DESC NULLS LAST
"""


def review_count_per_property(spark: SparkSession, source) -> DataFrame:
    """Reviews per property UUID."""
    t = as_tables(spark, source)
    return t.property_reviews.groupBy("property_id").agg(F.count(F.lit(1)).alias("total_reviews"))


REVIEW_COUNT_PER_PROPERTY_SQL = """
SELECT property_id, count(*) AS total_reviews FROM property_reviews GROUP BY property_id
"""


def rating_distribution(spark: SparkSession, source) -> DataFrame:
    """Reviews per stored rating value, ascending, NULL first."""
    t = as_tables(spark, source)
    counts = t.property_reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("rating").asc_nulls_first())


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS count FROM property_reviews GROUP BY rating ORDER BY rating NULLS FIRST
"""


def review_terms(spark: SparkSession, source) -> DataFrame:
    """Per word of the review texts: reviews that use it, and how many of them are rated low or high.

    A word is a longest run of letters of any script, in lower case, and counts
    once per review.  Low is a rating of 2 or less, high one of 4 or more.
    """
    t = as_tables(spark, source)
    found = F.regexp_extract_all("comment_text", F.lit(r"(\p{L}+)"))
    words = t.property_reviews.select("rating", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") <= 2).alias("low_reviews"),
        F.count_if(F.col("rating") >= 4).alias("high_reviews"),
    )


REVIEW_TERMS_SQL = r"""
WITH w AS (
  SELECT rating, unnest(list_distinct(list_transform(regexp_extract_all(comment_text, '\p{L}+'), lambda x: lower(x)))) AS word
  FROM property_reviews)
SELECT word, count(*) AS reviews, count(*) FILTER (rating <= 2) AS low_reviews,
       count(*) FILTER (rating >= 4) AS high_reviews
FROM w GROUP BY word
"""


def top_rated_reviews(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` review documents with the highest stored rating."""
    t = as_tables(spark, source)
    v = t.property_reviews.filter(F.col("rating").isNotNull())
    return top_k(v, [F.col("rating").desc(), *tie_break(v)], k)


TOP_RATED_REVIEWS_SQL = _ordered_sql(
    "property_reviews",
    ["mongo_id", "property_id", "oracle_id", "review_date", "rating", "reviewer", "comment_text"],
    "rating DESC",
    6,
)


def _load_order(df: DataFrame) -> list:
    """Columns giving the order in which rows were stored (file, then row)."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException as error:
        raise ValueError("rows that are not read from files have no load order") from error
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def bad_reviews(spark: SparkSession, source, max_rating: int = 2, k: int = 5) -> DataFrame:
    """The first ``k`` reviews in load order rated ``max_rating`` or less."""
    t = as_tables(spark, source)
    v = t.property_reviews
    order = _load_order(v)
    low = v.filter(F.col("rating") <= max_rating)
    return low.orderBy(*order).limit(k).select(*v.columns)


BAD_REVIEWS_SQL = "SELECT * FROM property_reviews WHERE rating <= 2 LIMIT 5"


def low_rating_refs(spark: SparkSession, source, max_rating: int = 2) -> DataFrame:
    """Id, property and rating of every review rated ``max_rating`` or less."""
    t = as_tables(spark, source)
    return t.property_reviews.filter(F.col("rating") <= max_rating).select(
        "mongo_id", "property_id", "rating"
    )


LOW_RATING_REFS_SQL = "SELECT mongo_id, property_id, rating FROM property_reviews WHERE rating <= 2"


# --- site activity ------------------------------------------------------------

def activity_by_day(spark: SparkSession, source) -> DataFrame:
    """Site events per calendar day, in date order."""
    t = as_tables(spark, source)
    days = t.site_activity_logs.filter(F.col("timestamp").isNotNull()).groupBy(
        F.to_date("timestamp").alias("day")
    ).agg(F.count(F.lit(1)).alias("count"))
    return days.orderBy("day")


ACTIVITY_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS count FROM site_activity_logs
WHERE timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def last_actions(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` latest site events."""
    t = as_tables(spark, source)
    logs = t.site_activity_logs.filter(F.col("timestamp").isNotNull())
    return top_k(logs, [F.col("timestamp").desc(), *tie_break(logs)], k)


LAST_ACTIONS_SQL = _ordered_sql(
    "site_activity_logs",
    ["mongo_id", "user_id", "oracle_id", "action", "timestamp", "ip_address"],
    "timestamp DESC",
    10,
)


def most_active_users(spark: SparkSession, source, k: int = 6) -> DataFrame:
    """The ``k`` users with most site events (ties by user id)."""
    t = as_tables(spark, source)
    counts = t.site_activity_logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    return top_k(counts, [F.col("actions").desc(), F.col("user_id").asc()], k)


MOST_ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS actions FROM site_activity_logs GROUP BY user_id
ORDER BY actions DESC, user_id LIMIT 6
"""


def recent_logins(spark: SparkSession, source, action: str = "login") -> DataFrame:
    """Every event whose action is exactly ``action``, newest first."""
    t = as_tables(spark, source)
    logins = t.site_activity_logs.filter(F.col("action") == action)
    return logins.orderBy(F.col("timestamp").desc_nulls_last(), *tie_break(logins))


RECENT_LOGINS_SQL = """
SELECT * FROM site_activity_logs WHERE action = 'login' ORDER BY timestamp DESC NULLS LAST
"""
