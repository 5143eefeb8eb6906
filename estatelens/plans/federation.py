"""Consolidated views across the three stores.

The document collections carry ``oracle_id``, the integer key that links a
price change or a review to a listing (``real_estate.id``) and a site event
to a customer (``customers.id``).  Documents without it, or pointing
nowhere, drop out of these inner joins.  Price changes are skewed toward a
few listings; the listing side has one row per id, so adaptive execution
either broadcasts it or splits the hot partitions of the document side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import rounded_mean, rounded_ratio, total_count
from estatelens.functions.predicates import valid_budget
from estatelens.operators.dedupe import requests, requests_with_feedback
from estatelens.operators.ranking import latest_per_key
from estatelens.plans.sqltext import FEEDBACK, REQUESTS, rmean
from estatelens.sources.tables import Tables, as_tables


def valid_budget_per_customer(t: Tables, *keys: str) -> DataFrame:
    """Distinct requests passing the budget guard, summed per customer and ``keys``.

    Columns: customer_id, keys, n, budget_sum, budget_n.
    """
    reqs = requests(t, "customer_id", "max_budget", *keys).filter(valid_budget("max_budget"))
    return reqs.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("max_budget").alias("budget_sum"),
        F.count("max_budget").alias("budget_n"),
    )


def request_budget_summary(spark: SparkSession, source) -> DataFrame:
    """Requests with a valid budget, counted and averaged per customer country and city."""
    t = as_tables(spark, source)
    joined = valid_budget_per_customer(t).join(
        t.customers.select(F.col("id").alias("customer_id"), "country", "city"), "customer_id"
    )
    return joined.groupBy("country", "city").agg(
        total_count("n").alias("total_requests"),
        rounded_ratio("budget_sum", "budget_n").alias("avg_max_budget"),
    )


REQUEST_BUDGET_SUMMARY_SQL = f"""
SELECT c.country, c.city, count(*) AS total_requests, {rmean('r.max_budget')} AS avg_max_budget
FROM {REQUESTS} r JOIN customers c ON r.customer_id = c.id
WHERE r.max_budget >= 0
GROUP BY c.country, c.city
"""


def customer_request_summary(spark: SparkSession, source) -> DataFrame:
    """Per customer name: requests, and the distinct preferred cities listed.

    Namesakes merge.  Requests are counted per (customer, city) first, then
    per (name, city), so each name's list is built from its distinct cities
    only, however many requests a name has.
    """
    t = as_tables(spark, source)
    per_customer = requests(t, "customer_id", "preferred_city").groupBy(
        "customer_id", "preferred_city"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_name_city = per_customer.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name"), "customer_id"
    ).groupBy("full_name", "preferred_city").agg(F.sum("n").alias("n"))
    return per_name_city.groupBy("full_name").agg(
        F.sum("n").cast("bigint").alias("total_requests"),
        F.expr("listagg(preferred_city, ', ') WITHIN GROUP (ORDER BY preferred_city)").alias(
            "cities_requested"
        ),
    )


CUSTOMER_REQUEST_SUMMARY_SQL = f"""
SELECT c.full_name, count(*) AS total_requests,
       string_agg(DISTINCT r.preferred_city, ', ' ORDER BY r.preferred_city) AS cities_requested
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
GROUP BY c.full_name
"""


def latest_requests_by_customer(spark: SparkSession, source) -> DataFrame:
    """Every request made on its customer's latest request date (ties kept)."""
    t = as_tables(spark, source)
    reqs = requests(
        t, "customer_id", "request_date", "preferred_city", "property_type", "max_budget"
    )
    latest = latest_per_key(reqs, "customer_id", "request_date")
    return latest.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name"), "customer_id"
    ).select("full_name", "request_date", "preferred_city", "property_type", "max_budget")


LATEST_REQUESTS_BY_CUSTOMER_SQL = f"""
SELECT c.full_name, r.request_date, r.preferred_city, r.property_type, r.max_budget
FROM customers c JOIN {REQUESTS} r ON c.id = r.customer_id
WHERE r.request_date = (SELECT max(r2.request_date) FROM property_requests r2
                        WHERE r2.customer_id = c.id)
"""


def _listing_changes(t: Tables) -> DataFrame:
    listings = t.real_estate.select(
        F.col("id").alias("property_id"), F.col("price").alias("current_price"), "city_id"
    )
    changes = t.property_history.select(
        F.col("oracle_id").alias("property_id"),
        "previous_price", "new_price", "modification_date", "reason",
    )
    return listings.join(changes, "property_id")


def property_price_changes(spark: SparkSession, source) -> DataFrame:
    """Each recorded price change next to the listing's current price."""
    t = as_tables(spark, source)
    return _listing_changes(t).select(
        "property_id", "current_price", "previous_price", "new_price", "modification_date", "reason"
    )


PROPERTY_PRICE_CHANGES_SQL = """
SELECT e.id AS property_id, e.price AS current_price, h.previous_price, h.new_price,
       h.modification_date, h.reason
FROM real_estate e JOIN property_history h ON h.oracle_id = e.id
"""


def property_price_evolution(spark: SparkSession, source) -> DataFrame:
    """Price changes with the listing's city, by listing then change date."""
    t = as_tables(spark, source)
    return _listing_changes(t).select(
        "property_id", "current_price", "city_id", "previous_price", "new_price",
        "modification_date", "reason",
    ).orderBy(F.col("property_id").asc(), F.col("modification_date").asc_nulls_last())


PROPERTY_PRICE_EVOLUTION_SQL = """
SELECT e.id AS property_id, e.price AS current_price, e.city_id, h.previous_price, h.new_price,
       h.modification_date, h.reason
FROM real_estate e JOIN property_history h ON h.oracle_id = e.id
ORDER BY property_id, h.modification_date NULLS LAST
"""


def property_review_analysis(spark: SparkSession, source) -> DataFrame:
    """Reviews of each listing next to its price and city."""
    t = as_tables(spark, source)
    listings = t.real_estate.select(F.col("id").alias("property_id"), "price", "city_id")
    reviews = t.property_reviews.select(
        F.col("oracle_id").alias("property_id"), "rating", "review_date", "reviewer", "comment_text"
    )
    return listings.join(reviews, "property_id").select(
        "property_id", "price", "city_id", "rating", "review_date", "reviewer", "comment_text"
    )


PROPERTY_REVIEW_ANALYSIS_SQL = """
SELECT e.id AS property_id, e.price, e.city_id, v.rating, v.review_date, v.reviewer, v.comment_text
FROM real_estate e JOIN property_reviews v ON v.oracle_id = e.id
"""


def site_activity_monitoring(spark: SparkSession, source) -> DataFrame:
    """Site events of known customers, with the customer's name."""
    t = as_tables(spark, source)
    events = t.site_activity_logs.select(
        F.col("oracle_id").alias("customer_id"), "action", "timestamp", "ip_address"
    )
    return events.join(
        t.customers.select(F.col("id").alias("customer_id"), "full_name"), "customer_id"
    ).select("full_name", "action", "timestamp", "ip_address")


SITE_ACTIVITY_MONITORING_SQL = """
SELECT c.full_name, l.action, l.timestamp, l.ip_address
FROM site_activity_logs l JOIN customers c ON l.oracle_id = c.id
"""


def customer_profile(spark: SparkSession, source) -> DataFrame:
    """Per customer: their requests, the feedback on them, and their site activity.

    Every customer appears, with zero counts and NULL dates and means where
    they did nothing.  Feedback is summed per request and requests per
    customer, events likewise, so no customer's rows meet before they are
    counted.  Repeated site events count, repeated requests and feedback do not.
    """
    t = as_tables(spark, source)
    request = ["request_id", "customer_id", "request_date", "max_budget"]
    asked = requests_with_feedback(t, request, ["rating"], "left").groupBy(*request).agg(
        F.count("feedback_id").alias("feedbacks"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    ).groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("request_date").alias("last_request_date"),
        rounded_mean(F.when(valid_budget("max_budget"), F.col("max_budget"))).alias("avg_budget"),
        F.sum("feedbacks").alias("feedbacks"),
        rounded_ratio("rating_sum", "rated").alias("avg_rating"),
    )
    visits = t.site_activity_logs.filter(F.col("oracle_id").isNotNull()).groupBy(
        F.col("oracle_id").alias("id")
    ).agg(F.count(F.lit(1)).alias("events"), F.max("timestamp").alias("last_event"))

    def counted(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    people = t.customers.select("id", "full_name", "city").join(asked, "id", "left").join(visits, "id", "left")
    return people.select(
        F.col("id").alias("customer_id"), "full_name", "city",
        counted("requests"), "last_request_date", "avg_budget",
        counted("feedbacks"), "avg_rating",
        counted("events"), "last_event",
    )


CUSTOMER_PROFILE_SQL = f"""
WITH r AS (
  SELECT customer_id, count(*) AS requests, max(request_date) AS last_request_date,
         {rmean('CASE WHEN max_budget >= 0 THEN max_budget END')} AS avg_budget
  FROM {REQUESTS} GROUP BY customer_id),
f AS (
  SELECT q.customer_id, count(*) AS feedbacks, {rmean('f.rating')} AS avg_rating
  FROM {FEEDBACK} f JOIN {REQUESTS} q ON f.request_id = q.request_id GROUP BY q.customer_id),
e AS (SELECT oracle_id, count(*) AS events, max(timestamp) AS last_event FROM site_activity_logs GROUP BY oracle_id)
SELECT c.id AS customer_id, c.full_name, c.city, coalesce(r.requests, 0) AS requests, r.last_request_date,
       r.avg_budget, coalesce(f.feedbacks, 0) AS feedbacks, f.avg_rating, coalesce(e.events, 0) AS events, e.last_event
FROM customers c LEFT JOIN r ON r.customer_id = c.id LEFT JOIN f ON f.customer_id = c.id
LEFT JOIN e ON e.oracle_id = c.id
"""
