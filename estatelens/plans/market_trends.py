"""Trend and portfolio reports: demand, price changes, review sentiment,
owners' listings.

These follow the same rules as the other reports: distinct requests,
every document counted, exact rounded means, and aggregation per listing
before any join to the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import rounded_mean
from estatelens.functions.predicates import month_label, valid_budget
from estatelens.operators.dedupe import requests
from estatelens.plans.sqltext import REQUESTS, rmean
from estatelens.plans.star_schema import dim_properties_extended
from estatelens.sources.tables import as_tables


def monthly_request_trend(spark: SparkSession, source) -> DataFrame:
    """Requests and mean valid budget per request month and preferred city.

    ``request_month`` is ``yyyy-MM`` (NULL for undated requests); the mean
    uses only budgets passing the guard (non-NULL, at least 0), while
    ``total_requests`` counts every distinct request.
    """
    t = as_tables(spark, source)
    reqs = requests(t, "request_date", "preferred_city", "max_budget")
    return reqs.groupBy(
        month_label("request_date").alias("request_month"), "preferred_city"
    ).agg(
        F.count(F.lit(1)).alias("total_requests"),
        rounded_mean(F.when(valid_budget("max_budget"), F.col("max_budget"))).alias("avg_max_budget"),
    )


MONTHLY_REQUEST_TREND_SQL = f"""
SELECT strftime(request_date, '%Y-%m') AS request_month, preferred_city, count(*) AS total_requests,
       {rmean('CASE WHEN max_budget >= 0 THEN max_budget END')} AS avg_max_budget
FROM {REQUESTS} GROUP BY 1, 2
"""


def price_change_velocity(spark: SparkSession, source) -> DataFrame:
    """Per listing: number of price changes, first and last change date,
    mean days between dated changes and the net change of price.

    The mean gap of sorted dates is ``(last - first) / (dated changes - 1)``,
    so no per-listing ordering is needed: history is aggregated per listing
    (partially, map-side) and only then joined to the listings.
    """
    t = as_tables(spark, source)
    per_listing = t.property_history.groupBy(F.col("oracle_id").alias("property_id")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("modification_date").alias("first_change"),
        F.max("modification_date").alias("last_change"),
        F.count("modification_date").alias("_dated"),
        F.sum(F.col("new_price") - F.col("previous_price")).cast("decimal(18,2)").alias("net_change"),
    )
    listings = t.real_estate.select(F.col("id").alias("property_id"), F.col("price").alias("current_price"))
    gap = F.try_divide(
        F.datediff("last_change", "first_change").cast("double"), F.col("_dated") - 1
    )
    return listings.join(per_listing, "property_id").select(
        "property_id", "current_price", "changes", "first_change", "last_change",
        gap.alias("mean_days_between"), "net_change",
    )


PRICE_CHANGE_VELOCITY_SQL = """
SELECT e.id AS property_id, e.price AS current_price, count(*) AS changes,
       min(h.modification_date) AS first_change, max(h.modification_date) AS last_change,
       CAST(date_diff('day', min(h.modification_date), max(h.modification_date)) AS DOUBLE)
         / NULLIF(count(h.modification_date) - 1, 0) AS mean_days_between,
       CAST(sum(h.new_price - h.previous_price) AS DECIMAL(18, 2)) AS net_change
FROM real_estate e JOIN property_history h ON h.oracle_id = e.id
GROUP BY e.id, e.price
"""


def review_sentiment_by_city(spark: SparkSession, source, positive_from: int = 4) -> DataFrame:
    """Per listing city name: reviews, share rated ``positive_from`` or more,
    and the rounded mean asking price of all the city's listings.

    Cities sharing a name merge.  Reviews are summed per listing first, then
    joined to the listing's city and the city names.
    """
    t = as_tables(spark, source)
    per_listing = t.property_reviews.groupBy(F.col("oracle_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("rated"),
        F.count(F.when(F.col("rating") >= positive_from, 1)).alias("positive"),
    )
    cities = t.cities.select(F.col("id").alias("city_id"), "city_name")
    listings = t.real_estate.select("id", "city_id", "price").join(cities, "city_id")
    sentiment = listings.join(per_listing, "id").groupBy("city_name").agg(
        F.sum("n").alias("reviews"),
        F.try_divide(F.sum("positive").cast("double"), F.sum("rated")).alias("positive_share"),
    )
    prices = listings.groupBy("city_name").agg(
        rounded_mean("price").alias("avg_listing_price")
    )
    return sentiment.join(prices, "city_name", "left").select(
        "city_name", F.col("reviews").cast("bigint"), "positive_share", "avg_listing_price"
    )


REVIEW_SENTIMENT_BY_CITY_SQL = f"""
WITH s AS (
  SELECT c.city_name, count(*) AS reviews,
         CAST(count(CASE WHEN v.rating >= 4 THEN 1 END) AS DOUBLE) / NULLIF(count(v.rating), 0)
           AS positive_share
  FROM real_estate e JOIN cities c ON e.city_id = c.id
  JOIN property_reviews v ON v.oracle_id = e.id
  GROUP BY c.city_name),
p AS (
  SELECT c.city_name, {rmean('e.price')} AS avg_listing_price
  FROM real_estate e JOIN cities c ON e.city_id = c.id GROUP BY c.city_name)
SELECT s.city_name, s.reviews, s.positive_share, p.avg_listing_price
FROM s LEFT JOIN p ON s.city_name = p.city_name
"""


def owner_portfolio(spark: SparkSession, source) -> DataFrame:
    """Per owner: listings, available listings, mean asking price, price changes.

    Every owner appears, with zero counts when they list nothing.  Price
    changes are counted per listing first and listings per owner next, so
    an owner or a listing with many rows is collapsed map-side before any
    join.
    """
    t = as_tables(spark, source)
    changes = t.property_history.groupBy(F.col("oracle_id").alias("id")).agg(
        F.count(F.lit(1)).alias("changes")
    )
    listings = t.real_estate.select("id", "owner_id", "price", "is_available").join(
        changes, "id", "left"
    )
    per_owner = listings.groupBy(F.col("owner_id").alias("id")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("is_available"), 1)).alias("available_listings"),
        rounded_mean("price").alias("avg_price"),
        F.sum("changes").alias("price_changes"),
    )
    owners = t.owners.select("id", "full_name").join(per_owner, "id", "left")
    return owners.select(
        F.col("id").alias("owner_id"),
        "full_name",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("available_listings", F.lit(0)).cast("bigint").alias("available_listings"),
        "avg_price",
        F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes"),
    )


OWNER_PORTFOLIO_SQL = f"""
WITH h AS (SELECT oracle_id, count(*) AS n FROM property_history GROUP BY oracle_id),
l AS (
  SELECT e.owner_id, count(*) AS listings,
         count(CASE WHEN e.is_available THEN 1 END) AS available_listings,
         {rmean('e.price')} AS avg_price, sum(h.n) AS price_changes
  FROM real_estate e LEFT JOIN h ON h.oracle_id = e.id GROUP BY e.owner_id)
SELECT o.id AS owner_id, o.full_name, coalesce(l.listings, 0) AS listings,
       coalesce(l.available_listings, 0) AS available_listings, l.avg_price,
       CAST(coalesce(l.price_changes, 0) AS BIGINT) AS price_changes
FROM owners o LEFT JOIN l ON l.owner_id = o.id
"""


def market_snapshot_vs_listings(spark: SparkSession, source) -> DataFrame:
    """Per market city: the latest snapshot's mean average price next to the
    listings of that city name, their rounded mean asking price, and the
    premium of asking prices over the market (``asking / market - 1``).

    Snapshots are averaged per (city, timestamp) and the latest picked with
    ``max_by``; listings are the listing dimension counted per city name.
    Cities are compared as stored; a market city without listings has 0.
    """
    t = as_tables(spark, source)
    snaps = t.market_insights.filter(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("average_price").isNotNull()
    ).groupBy("city", "timestamp").agg(
        (F.sum("average_price").cast("double") / F.count(F.lit(1))).alias("mean_price")
    )
    latest = snaps.groupBy("city").agg(
        F.max("timestamp").alias("latest_at"),
        F.max_by("mean_price", "timestamp").alias("latest_avg_price"),
    )
    listings = dim_properties_extended(spark, t).groupBy(F.col("city_name").alias("city")).agg(
        F.count(F.lit(1)).alias("listings"), rounded_mean("price").alias("avg_listing_price")
    )
    joined = latest.join(listings, "city", "left")
    return joined.select(
        "city",
        "latest_at",
        "latest_avg_price",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        "avg_listing_price",
        (F.try_divide(F.col("avg_listing_price"), F.col("latest_avg_price")) - 1).alias("premium"),
    )


MARKET_SNAPSHOT_VS_LISTINGS_SQL = f"""
WITH s AS (
  SELECT city, timestamp, CAST(sum(average_price) AS DOUBLE) / count(*) AS mean_price
  FROM market_insights
  WHERE city IS NOT NULL AND timestamp IS NOT NULL AND average_price IS NOT NULL
  GROUP BY city, timestamp),
m AS (SELECT city, max(timestamp) AS latest_at, arg_max(mean_price, timestamp) AS latest_avg_price
      FROM s GROUP BY city),
l AS (
  SELECT c.city_name, count(*) AS listings, {rmean('e.price')} AS avg_listing_price
  FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
  GROUP BY c.city_name)
SELECT m.city, m.latest_at, m.latest_avg_price, coalesce(l.listings, 0) AS listings,
       l.avg_listing_price, l.avg_listing_price / NULLIF(m.latest_avg_price, 0) - 1 AS premium
FROM m LEFT JOIN l ON m.city = l.city_name
"""
