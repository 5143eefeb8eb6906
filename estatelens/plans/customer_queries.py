"""Ad-hoc reports over the customer store: customers, their property
requests and the feedback on those requests.

Requests and feedback may contain exact repeated rows; every report reads
them through :mod:`estatelens.operators.dedupe`, which drops the copies.
Reports that aggregate by a customer attribute (city, country) first
aggregate per ``customer_id`` and only then join the customers: the join
then sees one row per customer, however skewed the requests are.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.measures import (
    count_rows,
    mean_above,
    rounded_mean,
    rounded_ratio,
    total_count,
)
from estatelens.functions.predicates import within_days
from estatelens.operators.dedupe import requests, requests_with_feedback
from estatelens.operators.subtotals import cube, rollup, subtotals
from estatelens.plans.sqltext import FEEDBACK, REQUESTS, gid, rmean
from estatelens.sources.tables import Tables, as_tables


def _ratings_per_customer(t: Tables, *keys: str) -> DataFrame:
    """Feedback joined to its request, summed per customer (and ``keys``).

    Columns: customer_id, keys, n (joined rows), rating_sum, rating_n.
    """
    joined = requests_with_feedback(t, ["customer_id"], ["rating"])
    return joined.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )


# --- counts -----------------------------------------------------------------

def customer_count(spark: SparkSession, source) -> DataFrame:
    """Number of customer rows (0 on an empty table)."""
    t = as_tables(spark, source)
    return t.customers.agg(F.count(F.lit(1)).alias("count"))


CUSTOMER_COUNT_SQL = "SELECT count(*) AS count FROM customers"


def customers_per_city(spark: SparkSession, source) -> DataFrame:
    """Customers per city of residence, text compared as stored."""
    t = as_tables(spark, source)
    return t.customers.groupBy("city").agg(F.count(F.lit(1)).alias("nr_clienti"))


CUSTOMERS_PER_CITY_SQL = "SELECT city, count(*) AS nr_clienti FROM customers GROUP BY city"


def requests_per_type(spark: SparkSession, source) -> DataFrame:
    """Distinct requests per property type."""
    t = as_tables(spark, source)
    return requests(t, "property_type").groupBy("property_type").agg(
        F.count(F.lit(1)).alias("total_requests")
    )


REQUESTS_PER_TYPE_SQL = f"""
SELECT property_type, count(*) AS total_requests FROM {REQUESTS} GROUP BY property_type
"""


# --- ratings by the customer's city -----------------------------------------

def rating_by_customer_city(spark: SparkSession, source) -> DataFrame:
    """Rounded mean feedback rating per city where the customers live."""
    t = as_tables(spark, source)
    per_customer = _ratings_per_customer(t)
    joined = per_customer.join(
        t.customers.select(F.col("id").alias("customer_id"), "city"), "customer_id"
    )
    return joined.groupBy("city").agg(rounded_ratio("rating_sum", "rating_n").alias("avg_rating"))


RATING_BY_CUSTOMER_CITY_SQL = f"""
SELECT c.city, {rmean('f.rating')} AS avg_rating
FROM customers c
JOIN {REQUESTS} r ON c.id = r.customer_id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
GROUP BY c.city
"""


def high_rated_cities(spark: SparkSession, source, min_rating: float = 4) -> DataFrame:
    """Customer cities whose exact mean rating is strictly above ``min_rating``."""
    t = as_tables(spark, source)
    per_customer = _ratings_per_customer(t)
    joined = per_customer.join(
        t.customers.select(F.col("id").alias("customer_id"), "city"), "customer_id"
    )
    by_city = joined.groupBy("city").agg(
        F.sum("rating_sum").alias("s"),
        F.sum("rating_n").alias("n"),
        rounded_ratio("rating_sum", "rating_n").alias("avg_rating"),
    )
    keep = F.col("s") > F.lit(Decimal(str(min_rating))) * F.col("n")
    return by_city.filter(keep).select("city", "avg_rating")


HIGH_RATED_CITIES_SQL = f"""
SELECT c.city, {rmean('f.rating')} AS avg_rating
FROM customers c
JOIN {REQUESTS} r ON c.id = r.customer_id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
GROUP BY c.city
HAVING sum(f.rating) > 4 * count(f.rating)
"""


def city_rating_cube(spark: SparkSession, source) -> DataFrame:
    """CUBE(customer city, rating): feedback rows and rounded mean rating.

    The rating is a grouping key and a measure; subtotals average the
    original ratings, which the pre-aggregated sums carry.
    """
    t = as_tables(spark, source)
    per_customer = _ratings_per_customer(t, "rating")
    joined = per_customer.join(
        t.customers.select(F.col("id").alias("customer_id"), "city"), "customer_id"
    )
    return cube(
        joined,
        ["city", "rating"],
        {
            "total_feedback": total_count("n"),
            "avg_rating": rounded_ratio("rating_sum", "rating_n"),
        },
    )


CITY_RATING_CUBE_SQL = f"""
SELECT c.city, f.rating, {gid('c.city', 'f.rating')} AS grouping_id,
       count(*) AS total_feedback, {rmean('f.rating')} AS avg_rating
FROM customers c
JOIN {REQUESTS} r ON c.id = r.customer_id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
GROUP BY CUBE (c.city, f.rating)
"""


# --- feedback listings ------------------------------------------------------

def _low_feedback_rows(t: Tables, max_rating: int, *cols: str) -> DataFrame:
    low = requests_with_feedback(t, ["customer_id"], ["rating", "comments"]).filter(
        F.col("rating") <= max_rating
    )
    joined = low.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name", "email"), "customer_id"
    )
    return joined.select(*cols)


def low_rating_customers(spark: SparkSession, source, max_rating: int = 2) -> DataFrame:
    """Feedback rated ``max_rating`` or less, with the customer's name."""
    t = as_tables(spark, source)
    return _low_feedback_rows(t, max_rating, "full_name", "rating", "comments")


LOW_RATING_CUSTOMERS_SQL = f"""
SELECT c.full_name, f.rating, f.comments
FROM customers c
JOIN {REQUESTS} r ON c.id = r.customer_id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
WHERE f.rating <= 2
"""


def requests_without_feedback(spark: SparkSession, source) -> DataFrame:
    """Requests that no feedback row refers to, with the customer's name."""
    t = as_tables(spark, source)
    unanswered = t.property_requests.select("request_id", "customer_id", "property_type").join(
        t.request_feedback.select("request_id"), "request_id", "left_anti"
    ).distinct()
    return unanswered.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name"), "customer_id"
    ).select("request_id", "full_name", "property_type")


REQUESTS_WITHOUT_FEEDBACK_SQL = f"""
SELECT r.request_id, c.full_name, r.property_type
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE NOT EXISTS (SELECT 1 FROM request_feedback f WHERE f.request_id = r.request_id)
"""


# --- budgets by preferred city ----------------------------------------------

def budget_by_city(spark: SparkSession, source) -> DataFrame:
    """Rounded mean maximum budget per preferred city (all budgets count)."""
    t = as_tables(spark, source)
    return requests(t, "preferred_city", "max_budget").groupBy("preferred_city").agg(
        rounded_mean("max_budget").alias("avg_budget")
    )


BUDGET_BY_CITY_SQL = f"""
SELECT preferred_city, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY preferred_city
"""


def high_budget_cities(spark: SparkSession, source, min_budget: float = 80000) -> DataFrame:
    """Preferred cities whose exact mean budget is strictly above ``min_budget``."""
    t = as_tables(spark, source)
    by_city = requests(t, "preferred_city", "max_budget").groupBy("preferred_city").agg(
        mean_above("max_budget", min_budget).alias("keep"),
        rounded_mean("max_budget").alias("avg_budget"),
    )
    return by_city.filter("keep").select("preferred_city", "avg_budget")


HIGH_BUDGET_CITIES_SQL = f"""
SELECT preferred_city, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY preferred_city
HAVING sum(max_budget) > 80000 * count(max_budget)
"""


def type_demand_by_city(spark: SparkSession, source) -> DataFrame:
    """Requests per (preferred city, type), city ascending then demand descending."""
    t = as_tables(spark, source)
    counts = requests(t, "preferred_city", "property_type").groupBy(
        "preferred_city", "property_type"
    ).agg(F.count(F.lit(1)).alias("total_requests"))
    return counts.orderBy(F.col("preferred_city").asc_nulls_last(), F.col("total_requests").desc())


TYPE_DEMAND_BY_CITY_SQL = f"""
SELECT preferred_city, property_type, count(*) AS total_requests
FROM {REQUESTS} GROUP BY preferred_city, property_type
ORDER BY preferred_city ASC NULLS LAST, total_requests DESC
"""


def budget_rank_by_city(spark: SparkSession, source, band_width: int = 10000) -> DataFrame:
    """RANK() of each request by budget within its preferred city, highest first.

    NULL budgets rank first, ties share a rank and leave gaps.  The rank is
    ``1 + requests of the city ranked above``, computed without gathering a
    city in one task, however many requests it has:

    1. requests are counted per (city, budget), which collapses ties;
    2. budgets fall into bands of ``band_width``; a window over each city's
       band totals gives the requests in higher bands, a window over each
       (city, band) the requests above a budget inside its band.  Both window
       partitions are bounded (bands per city, distinct cents per band);
    3. the rank is joined back to the requests on (city, budget), NULL-safe.
    """
    t = as_tables(spark, source)
    reqs = requests(t, "preferred_city", "max_budget")
    band = F.floor(F.col("max_budget") / band_width).cast("bigint")
    per_budget = reqs.groupBy("preferred_city", "max_budget").agg(F.count(F.lit(1)).alias("n"))
    per_budget = per_budget.withColumn("band", band)
    upto = (Window.unboundedPreceding, Window.currentRow)
    in_band = Window.partitionBy("preferred_city", "band").orderBy(
        F.col("max_budget").desc_nulls_first()
    ).rowsBetween(*upto)
    per_budget = per_budget.withColumn("above_in_band", F.sum("n").over(in_band) - F.col("n"))
    per_band = per_budget.groupBy("preferred_city", "band").agg(F.sum("n").alias("band_n"))
    in_city = Window.partitionBy("preferred_city").orderBy(F.col("band").desc_nulls_first()).rowsBetween(*upto)
    per_band = per_band.select(
        F.col("preferred_city").alias("_city"),
        F.col("band").alias("_band"),
        (F.sum("band_n").over(in_city) - F.col("band_n")).alias("above_band"),
    )
    same_band = per_budget.preferred_city.eqNullSafe(per_band._city) & per_budget.band.eqNullSafe(
        per_band._band
    )
    ranks = per_budget.join(per_band, same_band).select(
        F.col("preferred_city").alias("_city"),
        F.col("max_budget").alias("_budget"),
        (F.col("above_band") + F.col("above_in_band") + 1).cast("int").alias("budget_rank"),
    )
    same = reqs.preferred_city.eqNullSafe(ranks._city) & reqs.max_budget.eqNullSafe(ranks._budget)
    return reqs.join(ranks, same).select("request_id", "preferred_city", "max_budget", "budget_rank")


BUDGET_RANK_BY_CITY_SQL = f"""
SELECT request_id, preferred_city, max_budget,
       CAST(rank() OVER (PARTITION BY preferred_city ORDER BY max_budget DESC NULLS FIRST)
            AS INTEGER) AS budget_rank
FROM {REQUESTS}
"""


# --- customers and recency --------------------------------------------------

def customers_without_requests(spark: SparkSession, source) -> DataFrame:
    """Customers whose id no request refers to.

    The requesting ids are made distinct first (a partial aggregate), so a
    customer with a third of all requests is one row on that side of the
    anti join, which adaptive execution could not split.
    """
    t = as_tables(spark, source)
    requesting = t.property_requests.select(F.col("customer_id").alias("id")).distinct()
    return t.customers.join(requesting, "id", "left_anti").select("full_name", "email")


CUSTOMERS_WITHOUT_REQUESTS_SQL = """
SELECT c.full_name, c.email FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM property_requests r WHERE r.customer_id = c.id)
"""


def recent_requests(
    spark: SparkSession, source, as_of: "dt.date | str | None" = None, days: int = 15
) -> DataFrame:
    """Requests dated ``as_of - days`` or later (no upper bound), with the name."""
    t = as_tables(spark, source)
    recent = requests(t, "customer_id", "property_type", "request_date").filter(
        within_days("request_date", days, as_of)
    )
    return recent.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name"), "customer_id"
    ).select("request_id", "full_name", "property_type", "request_date")


RECENT_REQUESTS_SQL = f"""
SELECT r.request_id, c.full_name, r.property_type, r.request_date
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE r.request_date >= current_date - INTERVAL 15 DAY
"""


# --- subtotals ----------------------------------------------------------------

def _requests_with_feedback(t: Tables, *cols: str) -> DataFrame:
    """Distinct requests left-joined to distinct feedback (feedback_id, rating)."""
    return requests_with_feedback(t, cols, ["rating"], how="left")


def feedback_grouping_sets(spark: SparkSession, source) -> DataFrame:
    """Feedback count and mean rating by (city, type), by city, and overall."""
    t = as_tables(spark, source)
    joined = _requests_with_feedback(t, "preferred_city", "property_type")
    keys = ["preferred_city", "property_type"]
    return subtotals(
        joined,
        keys,
        [("preferred_city", "property_type"), ("preferred_city",), ()],
        {"feedback_count": F.count("feedback_id"), "avg_rating": rounded_mean("rating")},
    )


FEEDBACK_GROUPING_SETS_SQL = f"""
SELECT r.preferred_city, r.property_type, {gid('r.preferred_city', 'r.property_type')} AS grouping_id,
       count(f.id) AS feedback_count, {rmean('f.rating')} AS avg_rating
FROM {REQUESTS} r LEFT JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY GROUPING SETS ((r.preferred_city, r.property_type), (r.preferred_city), ())
"""


def city_type_rollup(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(preferred city, type): requests and rounded mean budget."""
    t = as_tables(spark, source)
    reqs = requests(t, "preferred_city", "property_type", "max_budget")
    return rollup(
        reqs,
        ["preferred_city", "property_type"],
        {"total_requests": count_rows(), "avg_budget": rounded_mean("max_budget")},
    )


CITY_TYPE_ROLLUP_SQL = f"""
SELECT preferred_city, property_type, {gid('preferred_city', 'property_type')} AS grouping_id,
       count(*) AS total_requests, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY ROLLUP (preferred_city, property_type)
"""


def city_status_feedback_cube(spark: SparkSession, source) -> DataFrame:
    """CUBE(preferred city, status): feedback count and rounded mean rating."""
    t = as_tables(spark, source)
    joined = _requests_with_feedback(t, "preferred_city", "request_status")
    return cube(
        joined,
        ["preferred_city", "request_status"],
        {"feedback_count": F.count("feedback_id"), "avg_rating": rounded_mean("rating")},
    )


CITY_STATUS_FEEDBACK_CUBE_SQL = f"""
SELECT r.preferred_city, r.request_status, {gid('r.preferred_city', 'r.request_status')} AS grouping_id,
       count(f.id) AS feedback_count, {rmean('f.rating')} AS avg_rating
FROM {REQUESTS} r LEFT JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY CUBE (r.preferred_city, r.request_status)
"""


def busy_city_type_rollup(spark: SparkSession, source, min_requests: int = 3) -> DataFrame:
    """ROLLUP(preferred city, type) rows, subtotals included, above ``min_requests``."""
    t = as_tables(spark, source)
    reqs = requests(t, "preferred_city", "property_type")
    rolled = rollup(reqs, ["preferred_city", "property_type"], {"total_requests": count_rows()})
    return rolled.filter(F.col("total_requests") > min_requests)


BUSY_CITY_TYPE_ROLLUP_SQL = f"""
SELECT preferred_city, property_type, {gid('preferred_city', 'property_type')} AS grouping_id,
       count(*) AS total_requests
FROM {REQUESTS} GROUP BY ROLLUP (preferred_city, property_type)
HAVING count(*) > 3
"""


def high_budget_status_cube(spark: SparkSession, source, min_budget: float = 60000) -> DataFrame:
    """CUBE(preferred city, status) over requests with budget above ``min_budget``."""
    t = as_tables(spark, source)
    reqs = requests(t, "preferred_city", "request_status", "max_budget").filter(
        F.col("max_budget") > F.lit(Decimal(str(min_budget)))
    )
    return cube(
        reqs,
        ["preferred_city", "request_status"],
        {"nr": count_rows(), "avg_budget": rounded_mean("max_budget")},
    )


HIGH_BUDGET_STATUS_CUBE_SQL = f"""
SELECT preferred_city, request_status, {gid('preferred_city', 'request_status')} AS grouping_id,
       count(*) AS nr, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} WHERE max_budget > 60000
GROUP BY CUBE (preferred_city, request_status)
"""


def status_grouping_sets(spark: SparkSession, source) -> DataFrame:
    """Requests by (preferred city, status), by city, and overall."""
    t = as_tables(spark, source)
    reqs = requests(t, "preferred_city", "request_status")
    return subtotals(
        reqs,
        ["preferred_city", "request_status"],
        [("preferred_city", "request_status"), ("preferred_city",), ()],
        {"total_requests": count_rows()},
    )


STATUS_GROUPING_SETS_SQL = f"""
SELECT preferred_city, request_status, {gid('preferred_city', 'request_status')} AS grouping_id,
       count(*) AS total_requests
FROM {REQUESTS}
GROUP BY GROUPING SETS ((preferred_city, request_status), (preferred_city), ())
"""
