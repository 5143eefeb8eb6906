"""Requests matched with the listings on offer: how many would suit each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.counting import count_at_most
from estatelens.operators.dedupe import requests
from estatelens.plans.sqltext import REQUESTS
from estatelens.plans.star_schema import dim_properties_extended
from estatelens.sources.tables import as_tables


def affordable_listings(spark: SparkSession, source, band_width: int = 10000) -> DataFrame:
    """Per request: available listings of the wanted type in the preferred
    city whose asking price is within the request's budget.

    Counting is done without pairing requests with listings: see
    :func:`estatelens.operators.counting.count_at_most`, where ``band_width``
    is a width of prices.  Requests with a NULL city, type or budget match
    nothing.
    """
    t = as_tables(spark, source)
    wanted = ["preferred_city", "property_type", "max_budget"]
    prices = _offers(spark, t).groupBy(*wanted).agg(F.count(F.lit(1)).alias("n"))
    reqs = requests(t, *wanted)
    counted = count_at_most(prices, reqs.select(*wanted).distinct(), wanted[:2], "max_budget", band_width)
    return reqs.join(counted, wanted, "left").select(
        "request_id", *wanted, F.coalesce("n", F.lit(0)).cast("bigint").alias("matching_listings")
    )


AFFORDABLE_LISTINGS_SQL = f"""
WITH l AS (
  SELECT c.city_name, p.type_name, e.price
  FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
  WHERE e.is_available AND e.price IS NOT NULL)
SELECT r.request_id, r.preferred_city, r.property_type, r.max_budget,
       (SELECT count(*) FROM l WHERE l.city_name = r.preferred_city AND l.type_name = r.property_type
          AND l.price <= r.max_budget) AS matching_listings
FROM {REQUESTS} r
"""


def _offers(spark: SparkSession, t) -> DataFrame:
    """The available listings, under the column names of the requests they answer."""
    return dim_properties_extended(spark, t).filter("is_available").select(
        F.col("city_name").alias("preferred_city"),
        F.col("type_name").alias("property_type"),
        F.col("price").alias("max_budget"),
        "house_size",
    )


#: Sizes are shifted by this much, so that every INT becomes a positive number of BITS bits.
_SHIFT = 1 << 32
_BITS = 33


def _ranges_with(size: Column) -> Column:
    """The starts of the ranges that hold ``size``.  A range starts at a number and is as long as its lowest set bit."""
    shifted = size.cast("bigint") + _SHIFT
    ranges = [F.when(shifted.bitwiseAND(1 << i) != 0, shifted.bitwiseAND(-(1 << i))) for i in range(_BITS)]
    return F.array_compact(F.array(*ranges))


def _ranges_from(size: Column) -> Column:
    """The starts of ranges that together hold each number from ``size`` up once."""
    last = size.cast("bigint") + (_SHIFT - 1)
    ranges = [
        F.when(last.bitwiseAND(1 << i) == 0, last.bitwiseAND(-(1 << i)) + (1 << i)) for i in range(_BITS)
    ]
    return F.array_compact(F.array(*ranges))


def request_match_candidates(spark: SparkSession, source, band_width: int = 10000) -> DataFrame:
    """Per request: available listings that fit its city, type, budget and minimum surface.

    A listing fits if its city and type names equal the request's, its price
    is at most the budget and its size at least the minimum surface; NULL on
    either side never fits.  Sizes are put into ranges whose lengths are powers
    of two.  A listing lies in a few of them, and those that a minimum surface
    needs do not overlap, so a request's count is the sum of its ranges'
    counts by price.  No request is paired with a listing.
    """
    t = as_tables(spark, source)
    place = ["preferred_city", "property_type"]
    points = _offers(spark, t).dropna().groupBy(*place, "house_size", "max_budget").agg(F.count(F.lit(1)).alias("n")).select(
        *place, "max_budget", "n", F.explode(_ranges_with(F.col("house_size"))).alias("range")
    ).groupBy(*place, "range", "max_budget").agg(F.sum("n").alias("n"))

    wanted = [*place, "max_budget", "min_surface"]
    reqs = requests(t, *wanted)
    asked = reqs.select(*wanted).dropna().distinct().withColumn("range", F.explode(_ranges_from(F.col("min_surface"))))
    # Most ranges of large sizes hold no listing.
    asked = asked.join(points.select(*place, "range").distinct(), [*place, "range"], "left_semi")
    probes = asked.select(*place, "range", "max_budget").distinct()
    in_range = count_at_most(points, probes, [*place, "range"], "max_budget", band_width)
    counted = asked.join(in_range, [*place, "range", "max_budget"]).groupBy(*wanted).agg(F.sum("n").alias("n"))
    return reqs.join(counted, wanted, "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates")
    )


REQUEST_MATCH_CANDIDATES_SQL = f"""
WITH l AS (
  SELECT c.city_name, p.type_name, e.price, e.house_size
  FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
  WHERE e.is_available)
SELECT r.request_id, count(l.price) AS candidates
FROM {REQUESTS} r LEFT JOIN l
  ON l.city_name = r.preferred_city AND l.type_name = r.property_type
 AND l.price <= r.max_budget AND l.house_size >= r.min_surface
GROUP BY r.request_id
"""
