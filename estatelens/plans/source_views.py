"""The source tables as the federation layer exposes them.

Each view is the typed table with its own columns, except the customers
view, which has always called the customer's city column ``customers``;
reports use the tables themselves and keep ``city``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.tables import as_tables


def _view(spark: SparkSession, source, name: str) -> DataFrame:
    return as_tables(spark, source).table(name)


def cities_view(spark: SparkSession, source) -> DataFrame:
    """Cities: id, city_name, state, zip_code."""
    return _view(spark, source, "cities")


def owners_view(spark: SparkSession, source) -> DataFrame:
    """Listing owners: id, full_name, email, phone, created_at."""
    return _view(spark, source, "owners")


def property_types_view(spark: SparkSession, source) -> DataFrame:
    """Property types: id, type_name, description."""
    return _view(spark, source, "property_types")


def real_estate_view(spark: SparkSession, source) -> DataFrame:
    """Listings with price, size, availability and their city, type and owner ids."""
    return _view(spark, source, "real_estate")


def customers_view(spark: SparkSession, source) -> DataFrame:
    """Customers, with the city column named ``customers``."""
    t = as_tables(spark, source)
    return t.customers.select(
        *[F.col(c).alias("customers") if c == "city" else F.col(c) for c in t.customers.columns]
    )


def property_requests_view(spark: SparkSession, source) -> DataFrame:
    """Property requests as delivered, repeats included."""
    return _view(spark, source, "property_requests")


def request_feedback_view(spark: SparkSession, source) -> DataFrame:
    """Feedback on requests as delivered, repeats included."""
    return _view(spark, source, "request_feedback")


def property_history_view_mongodb(spark: SparkSession, source) -> DataFrame:
    """Price-change documents, typed, ObjectId as ``mongo_id``."""
    return _view(spark, source, "property_history")


def market_insights_view_mongodb(spark: SparkSession, source) -> DataFrame:
    """Market snapshot documents, typed."""
    return _view(spark, source, "market_insights")


def property_reviews_view_mongodb(spark: SparkSession, source) -> DataFrame:
    """Review documents, typed, with ``comment_text``."""
    return _view(spark, source, "property_reviews")


def site_activity_logs_view_mongodb(spark: SparkSession, source) -> DataFrame:
    """Site activity events, typed."""
    return _view(spark, source, "site_activity_logs")


CITIES_VIEW_SQL = "SELECT * FROM cities"
OWNERS_VIEW_SQL = "SELECT * FROM owners"
PROPERTY_TYPES_VIEW_SQL = "SELECT * FROM property_types"
REAL_ESTATE_VIEW_SQL = "SELECT * FROM real_estate"
CUSTOMERS_VIEW_SQL = """
SELECT id, customer_code, full_name, email, phone, registration_date, country, city AS customers
FROM customers
"""
PROPERTY_REQUESTS_VIEW_SQL = "SELECT * FROM property_requests"
REQUEST_FEEDBACK_VIEW_SQL = "SELECT * FROM request_feedback"
PROPERTY_HISTORY_VIEW_MONGODB_SQL = "SELECT * FROM property_history"
MARKET_INSIGHTS_VIEW_MONGODB_SQL = "SELECT * FROM market_insights"
PROPERTY_REVIEWS_VIEW_MONGODB_SQL = "SELECT * FROM property_reviews"
SITE_ACTIVITY_LOGS_VIEW_MONGODB_SQL = "SELECT * FROM site_activity_logs"
