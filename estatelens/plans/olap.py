"""OLAP summaries: rollups and cubes over requests, reviews and site activity.

Each summary aggregates its largest input as early as possible: requests
per customer, reviews per listing (and month), site events per customer and
action.  The joins that follow see one row per key, so a hot customer or
listing never lands on a single task, and the subtotal ``Expand`` runs over
the pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import count_rows, rounded_mean, rounded_ratio, row_ratio, total_count
from estatelens.functions.predicates import month_label
from estatelens.operators.dedupe import requests_with_feedback
from estatelens.operators.subtotals import cube, rollup
from estatelens.plans.federation import valid_budget_per_customer
from estatelens.plans.sqltext import FEEDBACK, REQUESTS, gid, rmean
from estatelens.sources.tables import Tables, as_tables


def olap_request_summary(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(customer country, city) over requests with a valid budget."""
    t = as_tables(spark, source)
    joined = valid_budget_per_customer(t).join(
        t.customers.select(F.col("id").alias("customer_id"), "country", "city"), "customer_id"
    )
    return rollup(
        joined,
        ["country", "city"],
        {
            "total_requests": total_count("n"),
            "avg_max_budget": rounded_ratio("budget_sum", "budget_n"),
        },
    )


OLAP_REQUEST_SUMMARY_SQL = f"""
SELECT c.country, c.city, {gid('c.country', 'c.city')} AS grouping_id,
       count(*) AS total_requests, {rmean('r.max_budget')} AS avg_max_budget
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE r.max_budget >= 0
GROUP BY ROLLUP (c.country, c.city)
"""


def olap_property_type_city_cube(spark: SparkSession, source) -> DataFrame:
    """CUBE(property type, customer city) over requests with a valid budget."""
    t = as_tables(spark, source)
    joined = valid_budget_per_customer(t, "property_type").join(
        t.customers.select(F.col("id").alias("customer_id"), "city"), "customer_id"
    )
    return cube(
        joined,
        ["property_type", "city"],
        {
            "total_requests": total_count("n"),
            "avg_max_budget": rounded_ratio("budget_sum", "budget_n"),
        },
    )


OLAP_PROPERTY_TYPE_CITY_CUBE_SQL = f"""
SELECT r.property_type, c.city, {gid('r.property_type', 'c.city')} AS grouping_id,
       count(*) AS total_requests, {rmean('r.max_budget')} AS avg_max_budget
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE r.max_budget >= 0
GROUP BY CUBE (r.property_type, c.city)
"""


def _reviews_per_listing(t: Tables, *keys: "str | F.Column") -> DataFrame:
    """Reviews summed per listing id (``property_id``) and ``keys``."""
    return t.property_reviews.groupBy(F.col("oracle_id").alias("property_id"), *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )


def _listings(t: Tables) -> DataFrame:
    return t.real_estate.select(F.col("id").alias("property_id"), "price", "city_id")


def olap_review_summary(spark: SparkSession, source) -> DataFrame:
    """Per reviewed listing: price, city, rounded mean rating and review count."""
    t = as_tables(spark, source)
    joined = _listings(t).join(_reviews_per_listing(t), "property_id")
    return joined.select(
        "property_id", "price", "city_id",
        row_ratio("rating_sum", "rating_n").alias("avg_rating"),
        F.col("n").alias("total_reviews"),
    )


OLAP_REVIEW_SUMMARY_SQL = f"""
SELECT e.id AS property_id, e.price, e.city_id, {rmean('v.rating')} AS avg_rating,
       count(*) AS total_reviews
FROM real_estate e JOIN property_reviews v ON v.oracle_id = e.id
GROUP BY e.id, e.price, e.city_id
"""


def olap_review_summary_rollup(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(listing city, listing) of review ratings."""
    t = as_tables(spark, source)
    joined = _listings(t).join(_reviews_per_listing(t), "property_id")
    return rollup(
        joined,
        ["city_id", "property_id"],
        {
            "avg_rating": rounded_ratio("rating_sum", "rating_n"),
            "total_reviews": total_count("n"),
        },
    )


OLAP_REVIEW_SUMMARY_ROLLUP_SQL = f"""
SELECT e.city_id, e.id AS property_id, {gid('e.city_id', 'e.id')} AS grouping_id,
       {rmean('v.rating')} AS avg_rating, count(*) AS total_reviews
FROM real_estate e JOIN property_reviews v ON v.oracle_id = e.id
GROUP BY ROLLUP (e.city_id, e.id)
"""


def olap_monthly_city_reviews(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(city name, review month) of ratings, ordered by both keys.

    Cities sharing a name merge.  Reviews are summed per listing and month,
    joined to the listing's city id, then to the city names.
    """
    t = as_tables(spark, source)
    per_month = _reviews_per_listing(t, month_label("review_date").alias("review_month"))
    cities = t.cities.select(F.col("id").alias("city_id"), "city_name")
    joined = _listings(t).join(per_month, "property_id").join(cities, "city_id")
    rolled = rollup(
        joined,
        ["city_name", "review_month"],
        {
            "avg_rating": rounded_ratio("rating_sum", "rating_n"),
            "total_reviews": total_count("n"),
        },
    )
    return rolled.orderBy(
        F.col("city_name").asc_nulls_last(),
        F.col("review_month").asc_nulls_last(),
        F.col("grouping_id").asc(),
    )


OLAP_MONTHLY_CITY_REVIEWS_SQL = f"""
SELECT c.city_name, strftime(v.review_date, '%Y-%m') AS review_month,
       {gid('c.city_name', "strftime(v.review_date, '%Y-%m')")} AS grouping_id,
       {rmean('v.rating')} AS avg_rating, count(*) AS total_reviews
FROM real_estate e JOIN property_reviews v ON v.oracle_id = e.id
JOIN cities c ON e.city_id = c.id
GROUP BY ROLLUP (c.city_name, strftime(v.review_date, '%Y-%m'))
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def activity_per_customer(t: Tables) -> DataFrame:
    """Site events counted per customer id and action (anonymous ones dropped)."""
    return t.site_activity_logs.filter(F.col("oracle_id").isNotNull()).groupBy(
        F.col("oracle_id").alias("customer_id"), "action"
    ).agg(F.count(F.lit(1)).alias("n"))


def olap_user_activity_summary(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(action, customer city) of site events of known customers."""
    t = as_tables(spark, source)
    joined = activity_per_customer(t).join(
        t.customers.select(F.col("id").alias("customer_id"), "city"), "customer_id"
    )
    return rollup(joined, ["action", "city"], {"total_actions": total_count("n")})


OLAP_USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT l.action, c.city, {gid('l.action', 'c.city')} AS grouping_id, count(*) AS total_actions
FROM site_activity_logs l JOIN customers c ON l.oracle_id = c.id
GROUP BY ROLLUP (l.action, c.city)
"""


def olap_feedback_by_city(spark: SparkSession, source) -> DataFrame:
    """ROLLUP(preferred city): rounded mean rating and feedback rows."""
    t = as_tables(spark, source)
    joined = requests_with_feedback(t, ["preferred_city"], ["rating"])
    return rollup(
        joined,
        ["preferred_city"],
        {"avg_rating": rounded_mean("rating"), "total_feedbacks": count_rows()},
    )


OLAP_FEEDBACK_BY_CITY_SQL = f"""
SELECT r.preferred_city, {gid('r.preferred_city')} AS grouping_id,
       {rmean('f.rating')} AS avg_rating, count(*) AS total_feedbacks
FROM {REQUESTS} r JOIN {FEEDBACK} f ON r.request_id = f.request_id
GROUP BY ROLLUP (r.preferred_city)
"""
