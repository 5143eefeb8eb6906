"""Consolidation views, facts and dimensions of the customer store.

Row-level views join distinct requests to customers and feedback as they
are; summaries that group by an attribute of the customer aggregate per
``customer_id`` before joining the customers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import rounded_mean, rounded_ratio, total_count
from estatelens.functions.predicates import within_days
from estatelens.operators.dedupe import requests, requests_with_feedback
from estatelens.sources.tables import Tables, as_tables
from estatelens.plans.sqltext import FEEDBACK, REQUESTS, rmean


def _customers(t: Tables, *cols: str) -> DataFrame:
    return t.customers.select(F.col("id").alias("customer_id"), *cols)


def request_feedback_summary(spark: SparkSession, source) -> DataFrame:
    """Each customer's requests with their feedback, if any."""
    t = as_tables(spark, source)
    with_fb = requests_with_feedback(
        t,
        ["customer_id", "property_type", "max_budget", "request_date"],
        ["feedback_date", "rating", "comments"],
        how="left",
    )
    joined = with_fb.join(
        _customers(t, "full_name", F.col("city").alias("customer_city")), "customer_id"
    )
    return joined.select(
        "full_name", "customer_city", "request_id", "property_type", "max_budget",
        "request_date", "feedback_date", "rating", "comments",
    )


REQUEST_FEEDBACK_SUMMARY_SQL = f"""
SELECT c.full_name, c.city AS customer_city, r.request_id, r.property_type, r.max_budget,
       r.request_date, f.feedback_date, f.rating, f.comments
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
LEFT JOIN {FEEDBACK} f ON f.request_id = r.request_id
"""


def city_stats(spark: SparkSession, source) -> DataFrame:
    """Per preferred city, over the request-feedback left join.

    A request with two feedback rows counts, and weighs its budget, twice.
    """
    t = as_tables(spark, source)
    joined = requests_with_feedback(t, ["preferred_city", "max_budget"], ["rating"], how="left")
    return joined.groupBy("preferred_city").agg(
        F.count(F.lit(1)).alias("total_requests"),
        rounded_mean("max_budget").alias("avg_budget"),
        F.count("feedback_id").alias("feedback_count"),
        rounded_mean("rating").alias("avg_rating"),
    )


CITY_STATS_SQL = f"""
SELECT r.preferred_city, count(*) AS total_requests, {rmean('r.max_budget')} AS avg_budget,
       count(f.id) AS feedback_count, {rmean('f.rating')} AS avg_rating
FROM {REQUESTS} r LEFT JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY r.preferred_city
"""


def negative_feedback_clients(spark: SparkSession, source, max_rating: int = 2) -> DataFrame:
    """Customers with feedback rated ``max_rating`` or less, with email and comment."""
    t = as_tables(spark, source)
    low = requests_with_feedback(t, ["customer_id"], ["rating", "comments"]).filter(
        F.col("rating") <= max_rating
    )
    joined = low.join(_customers(t, "full_name", "email"), "customer_id")
    return joined.select("full_name", "email", "rating", "comments")


NEGATIVE_FEEDBACK_CLIENTS_SQL = f"""
SELECT c.full_name, c.email, f.rating, f.comments
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
WHERE f.rating <= 2
"""


def property_summary(spark: SparkSession, source) -> DataFrame:
    """Per property type: requests, rounded mean budget and minimum surface."""
    t = as_tables(spark, source)
    return requests(t, "property_type", "max_budget", "min_surface").groupBy("property_type").agg(
        F.count(F.lit(1)).alias("num_requests"),
        rounded_mean("max_budget").alias("avg_budget"),
        rounded_mean("min_surface").alias("avg_surface"),
    )


PROPERTY_SUMMARY_SQL = f"""
SELECT property_type, count(*) AS num_requests, {rmean('max_budget')} AS avg_budget,
       {rmean('min_surface')} AS avg_surface
FROM {REQUESTS} GROUP BY property_type
"""


def recent_customers(
    spark: SparkSession, source, as_of: "dt.date | str | None" = None, days: int = 30
) -> DataFrame:
    """Customers registered ``as_of - days`` or later (no upper bound)."""
    t = as_tables(spark, source)
    return t.customers.filter(within_days("registration_date", days, as_of))


RECENT_CUSTOMERS_SQL = """
SELECT * FROM customers WHERE registration_date >= current_date - INTERVAL 30 DAY
"""


def closed_requests_no_feedback(spark: SparkSession, source, status: str = "Closed") -> DataFrame:
    """Requests with status exactly ``status`` that no feedback refers to."""
    t = as_tables(spark, source)
    closed = t.property_requests.select(
        "request_id", "customer_id", "property_type", "request_status"
    ).filter(F.col("request_status") == status).join(
        t.request_feedback.select("request_id"), "request_id", "left_anti"
    ).distinct()
    return closed.join(_customers(t, "full_name"), "customer_id").select(
        "request_id", "property_type", "full_name", "request_status"
    )


CLOSED_REQUESTS_NO_FEEDBACK_SQL = f"""
SELECT r.request_id, r.property_type, c.full_name, r.request_status
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE r.request_status = 'Closed'
  AND NOT EXISTS (SELECT 1 FROM request_feedback f WHERE f.request_id = r.request_id)
"""


def top_cities_by_requests(spark: SparkSession, source) -> DataFrame:
    """Every preferred city with its request count, most requested first."""
    t = as_tables(spark, source)
    counts = requests(t, "preferred_city").groupBy("preferred_city").agg(
        F.count(F.lit(1)).alias("total_requests")
    )
    return counts.orderBy(F.col("total_requests").desc())


TOP_CITIES_BY_REQUESTS_SQL = f"""
SELECT preferred_city, count(*) AS total_requests FROM {REQUESTS}
GROUP BY preferred_city ORDER BY total_requests DESC
"""


def high_budget_positive_feedback(
    spark: SparkSession, source, min_budget: float = 90000, min_rating: int = 4
) -> DataFrame:
    """Requests above ``min_budget`` with feedback rated ``min_rating`` or more."""
    t = as_tables(spark, source)
    pairs = requests_with_feedback(t, ["customer_id", "max_budget"], ["rating"]).filter(
        (F.col("max_budget") > F.lit(Decimal(str(min_budget)))) & (F.col("rating") >= min_rating)
    )
    joined = pairs.join(_customers(t, "full_name"), "customer_id")
    return joined.select("request_id", "full_name", "max_budget", "rating")


HIGH_BUDGET_POSITIVE_FEEDBACK_SQL = f"""
SELECT r.request_id, c.full_name, r.max_budget, f.rating
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
JOIN {FEEDBACK} f ON f.request_id = r.request_id
WHERE r.max_budget > 90000 AND f.rating >= 4
"""


def recent_feedback(
    spark: SparkSession, source, as_of: "dt.date | str | None" = None, days: int = 20
) -> DataFrame:
    """Feedback dated ``as_of - days`` or later, with customer and property type."""
    t = as_tables(spark, source)
    recent = requests_with_feedback(
        t, ["customer_id", "property_type"], ["rating", "feedback_date"]
    ).filter(within_days("feedback_date", days, as_of))
    joined = recent.join(_customers(t, "full_name"), "customer_id")
    return joined.select(
        F.col("feedback_id").alias("id"), "full_name", "property_type", "rating", "feedback_date"
    )


RECENT_FEEDBACK_SQL = f"""
SELECT f.id, c.full_name, r.property_type, f.rating, f.feedback_date
FROM {FEEDBACK} f JOIN {REQUESTS} r ON f.request_id = r.request_id
JOIN customers c ON r.customer_id = c.id
WHERE f.feedback_date >= current_date - INTERVAL 20 DAY
"""

#: Surface classes of a request's minimum surface, in square metres:
#: below 50 small, 50 to 80 inclusive medium, everything else (NULL too) large.
SURFACE_SMALL, SURFACE_MEDIUM, SURFACE_LARGE = "Mică", "Medie", "Mare"


def surface_group(c: str = "min_surface"):
    s = F.col(c)
    return (
        F.when(s < 50, SURFACE_SMALL)
        .when((s >= 50) & (s <= 80), SURFACE_MEDIUM)
        .otherwise(SURFACE_LARGE)
    )


def surface_by_type(spark: SparkSession, source) -> DataFrame:
    """Requests and rounded mean surface per property type and surface class."""
    t = as_tables(spark, source)
    reqs = requests(t, "property_type", "min_surface").withColumn("surface_group", surface_group())
    return reqs.groupBy("property_type", "surface_group").agg(
        F.count(F.lit(1)).alias("total_requests"),
        rounded_mean("min_surface").alias("avg_surface"),
    )


SURFACE_BY_TYPE_SQL = f"""
SELECT property_type,
       CASE WHEN min_surface < 50 THEN 'Mică'
            WHEN min_surface BETWEEN 50 AND 80 THEN 'Medie' ELSE 'Mare' END AS surface_group,
       count(*) AS total_requests, {rmean('min_surface')} AS avg_surface
FROM {REQUESTS} GROUP BY ALL
"""


def consolidated_customers_requests(spark: SparkSession, source) -> DataFrame:
    """Customers next to each of their requests."""
    t = as_tables(spark, source)
    reqs = requests(t, "customer_id", "property_type", "request_date", "request_status")
    return reqs.join(_customers(t, "full_name", "email", "city"), "customer_id").select(
        "full_name", "email", "city", "property_type", "request_date", "request_status"
    )


CONSOLIDATED_CUSTOMERS_REQUESTS_SQL = f"""
SELECT c.full_name, c.email, c.city, r.property_type, r.request_date, r.request_status
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
"""


def consolidated_requests_feedback(spark: SparkSession, source) -> DataFrame:
    """Requests that have feedback, one row per feedback row."""
    t = as_tables(spark, source)
    joined = requests_with_feedback(t, ["property_type", "request_date"], ["rating", "comments"])
    return joined.select("request_id", "property_type", "request_date", "rating", "comments")


CONSOLIDATED_REQUESTS_FEEDBACK_SQL = f"""
SELECT r.request_id, r.property_type, r.request_date, f.rating, f.comments
FROM {REQUESTS} r JOIN {FEEDBACK} f ON r.request_id = f.request_id
"""


def consolidated_requests_cities(spark: SparkSession, source) -> DataFrame:
    """Requests with the city where the requesting customer lives."""
    t = as_tables(spark, source)
    reqs = requests(t, "customer_id", "property_type", "request_date", "request_status")
    return reqs.join(_customers(t, "city"), "customer_id").select(
        "city", "property_type", "request_date", "request_status"
    )


CONSOLIDATED_REQUESTS_CITIES_SQL = f"""
SELECT c.city, r.property_type, r.request_date, r.request_status
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
"""


def fact_requests_feedback(spark: SparkSession, source) -> DataFrame:
    """Per request: number of feedback rows and their rounded mean rating.

    The join, the removal of repeats and the per-request aggregate all
    share the partitioning by ``request_id``: two shuffles in total.
    """
    t = as_tables(spark, source)
    joined = requests_with_feedback(t, ["property_type", "request_date"], ["rating"], how="left")
    return joined.groupBy("request_id", "property_type", "request_date").agg(
        F.count("feedback_id").alias("feedback_count"),
        rounded_mean("rating").alias("avg_rating"),
    )


FACT_REQUESTS_FEEDBACK_SQL = f"""
SELECT r.request_id, r.property_type, r.request_date, count(f.id) AS feedback_count,
       {rmean('f.rating')} AS avg_rating
FROM {REQUESTS} r LEFT JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY r.request_id, r.property_type, r.request_date
"""


def fact_budget_requests(spark: SparkSession, source) -> DataFrame:
    """Per request: a count of one and the budget rounded to two places."""
    t = as_tables(spark, source)
    return requests(t, "property_type", "preferred_city", "max_budget").select(
        "request_id",
        "property_type",
        "preferred_city",
        F.lit(1).cast("bigint").alias("total_requests"),
        F.round("max_budget", 2).cast("double").alias("avg_budget"),
    )


FACT_BUDGET_REQUESTS_SQL = f"""
SELECT request_id, property_type, preferred_city, count(*) AS total_requests,
       {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY request_id, property_type, preferred_city
"""


def dim_city_requests(spark: SparkSession, source) -> DataFrame:
    """Requests and rounded mean budget per city where customers live."""
    t = as_tables(spark, source)
    per_customer = requests(t, "customer_id", "max_budget").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("max_budget").alias("budget_sum"),
        F.count("max_budget").alias("budget_n"),
    )
    joined = per_customer.join(_customers(t, "city"), "customer_id")
    return joined.groupBy("city").agg(
        total_count("n").alias("total_requests"),
        rounded_ratio("budget_sum", "budget_n").alias("avg_budget"),
    )


DIM_CITY_REQUESTS_SQL = f"""
SELECT c.city, count(*) AS total_requests, {rmean('r.max_budget')} AS avg_budget
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
GROUP BY c.city
"""


def _requests_and_budget_by(t: Tables, key: str) -> DataFrame:
    return requests(t, key, "max_budget").groupBy(key).agg(
        F.count(F.lit(1)).alias("total_requests"),
        rounded_mean("max_budget").alias("avg_budget"),
    )


def dim_property_type_requests(spark: SparkSession, source) -> DataFrame:
    """Requests and rounded mean budget per property type."""
    return _requests_and_budget_by(as_tables(spark, source), "property_type")


DIM_PROPERTY_TYPE_REQUESTS_SQL = f"""
SELECT property_type, count(*) AS total_requests, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY property_type
"""


def budget_per_preferred_city(spark: SparkSession, source) -> DataFrame:
    """Requests and rounded mean budget per preferred city."""
    return _requests_and_budget_by(as_tables(spark, source), "preferred_city")


BUDGET_PER_PREFERRED_CITY_SQL = f"""
SELECT preferred_city, count(*) AS total_requests, {rmean('max_budget')} AS avg_budget
FROM {REQUESTS} GROUP BY preferred_city
"""


def rating_per_property_type(spark: SparkSession, source) -> DataFrame:
    """Feedback rows and rounded mean rating per property type."""
    t = as_tables(spark, source)
    joined = requests_with_feedback(t, ["property_type"], ["rating"])
    return joined.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        rounded_mean("rating").alias("avg_rating"),
    )


RATING_PER_PROPERTY_TYPE_SQL = f"""
SELECT r.property_type, count(*) AS feedback_count, {rmean('f.rating')} AS avg_rating
FROM {REQUESTS} r JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY r.property_type
"""
