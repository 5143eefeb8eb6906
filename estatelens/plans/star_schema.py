"""Facts and dimensions of the reporting star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.dedupe import requests_with_feedback
from estatelens.plans.federation import _listing_changes
from estatelens.plans.sqltext import FEEDBACK, REQUESTS
from estatelens.sources.tables import as_tables


def property_price_fact(spark: SparkSession, source) -> DataFrame:
    """One row per listing price change: current, previous and new price, city."""
    t = as_tables(spark, source)
    return _listing_changes(t).select(
        "property_id", "current_price", "previous_price", "new_price", "modification_date", "city_id"
    )


PROPERTY_PRICE_FACT_SQL = """
SELECT e.id AS property_id, e.price AS current_price, h.previous_price, h.new_price,
       h.modification_date, e.city_id
FROM real_estate e JOIN property_history h ON h.oracle_id = e.id
"""


def property_requests_fact(spark: SparkSession, source) -> DataFrame:
    """One row per request and feedback row; requests without feedback kept."""
    t = as_tables(spark, source)
    joined = requests_with_feedback(
        t, ["customer_id", "max_budget", "min_surface"], ["rating"], how="left"
    )
    return joined.select(
        "request_id", "customer_id", "max_budget", "min_surface", "rating"
    )


PROPERTY_REQUESTS_FACT_SQL = f"""
SELECT r.request_id, r.customer_id, r.max_budget, r.min_surface, f.rating
FROM {REQUESTS} r LEFT JOIN {FEEDBACK} f ON r.request_id = f.request_id
"""


def dim_properties_extended(spark: SparkSession, source) -> DataFrame:
    """Listings with city, state and type names (unknown city or type drop out).

    Both dimensions are small, so Spark broadcasts them by their file size and
    the listings are never shuffled.
    """
    t = as_tables(spark, source)
    cities = t.cities.select(F.col("id").alias("city_id"), "city_name", "state")
    types = t.property_types.select(F.col("id").alias("property_type_id"), "type_name")
    joined = t.real_estate.join(cities, "city_id").join(types, "property_type_id")
    return joined.select(
        F.col("id").alias("property_id"), "price", "beds", "baths", "house_size", "listed_date",
        "is_available", "city_name", "state", "type_name",
    )


DIM_PROPERTIES_EXTENDED_SQL = """
SELECT e.id AS property_id, e.price, e.beds, e.baths, e.house_size, e.listed_date, e.is_available,
       c.city_name, c.state, p.type_name
FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
"""


def dim_customers_enriched(spark: SparkSession, source) -> DataFrame:
    """The customers with their key named ``customer_id``."""
    t = as_tables(spark, source)
    return t.customers.select(
        F.col("id").alias("customer_id"), "customer_code", "full_name", "email", "phone",
        "registration_date", "country", "city",
    )


DIM_CUSTOMERS_ENRICHED_SQL = """
SELECT id AS customer_id, customer_code, full_name, email, phone, registration_date, country, city
FROM customers
"""


def dim_feedback_rating(spark: SparkSession, source) -> DataFrame:
    """Feedback rows with the requesting customer and the preferred city."""
    t = as_tables(spark, source)
    joined = requests_with_feedback(
        t, ["customer_id", "preferred_city"], ["feedback_date", "rating", "comments"]
    )
    return joined.select(
        "feedback_id", "request_id", "feedback_date", "rating", "comments",
        "customer_id", "preferred_city",
    )


DIM_FEEDBACK_RATING_SQL = f"""
SELECT f.id AS feedback_id, f.request_id, f.feedback_date, f.rating, f.comments,
       r.customer_id, r.preferred_city
FROM {FEEDBACK} f JOIN {REQUESTS} r ON f.request_id = r.request_id
"""
