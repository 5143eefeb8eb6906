"""Typed schemas of the eleven source tables.

Ids are BIGINT, money DECIMAL(12,2), calendar dates DATE and zone-less
timestamps TIMESTAMP_NTZ.  Every column is nullable because the sources
deliver NULLs everywhere except in primary keys, and the readers must not
reject such rows (validation is a separate job).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CITIES = _schema(
    ("id", T.LongType()),
    ("city_name", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
)

OWNERS = _schema(
    ("id", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

PROPERTY_TYPES = _schema(
    ("id", T.LongType()),
    ("type_name", T.StringType()),
    ("description", T.StringType()),
)

REAL_ESTATE = _schema(
    ("id", T.LongType()),
    ("price", MONEY),
    ("beds", T.IntegerType()),
    ("baths", T.IntegerType()),
    ("house_size", T.IntegerType()),
    ("listed_date", T.DateType()),
    ("is_available", T.BooleanType()),
    ("city_id", T.LongType()),
    ("property_type_id", T.LongType()),
    ("owner_id", T.LongType()),
)

CUSTOMERS = _schema(
    ("id", T.LongType()),
    ("customer_code", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("registration_date", T.DateType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
)

PROPERTY_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("request_date", T.DateType()),
    ("property_type", T.StringType()),
    ("max_budget", MONEY),
    ("min_surface", T.IntegerType()),
    ("preferred_city", T.StringType()),
    ("request_status", T.StringType()),
)

REQUEST_FEEDBACK = _schema(
    ("id", T.LongType()),
    ("request_id", T.LongType()),
    ("feedback_date", T.DateType()),
    ("rating", T.IntegerType()),
    ("comments", T.StringType()),
)

PROPERTY_HISTORY = _schema(
    ("mongo_id", T.StringType()),
    ("property_id", T.StringType()),
    ("oracle_id", T.LongType()),
    ("modification_date", T.DateType()),
    ("previous_price", MONEY),
    ("new_price", MONEY),
    ("reason", T.StringType()),
)

MARKET_INSIGHTS = _schema(
    ("mongo_id", T.StringType()),
    ("oracle_id", T.LongType()),
    ("city", T.StringType()),
    ("average_price", MONEY),
    ("average_surface", T.DecimalType(8, 2)),
    ("timestamp", T.TimestampNTZType()),
    ("trend", T.StringType()),
)

PROPERTY_REVIEWS = _schema(
    ("mongo_id", T.StringType()),
    ("property_id", T.StringType()),
    ("oracle_id", T.LongType()),
    ("review_date", T.DateType()),
    ("rating", T.IntegerType()),
    ("reviewer", T.StringType()),
    ("comment_text", T.StringType()),
)

SITE_ACTIVITY_LOGS = _schema(
    ("mongo_id", T.StringType()),
    ("user_id", T.StringType()),
    ("oracle_id", T.LongType()),
    ("action", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("ip_address", T.StringType()),
)

#: Every source table by name, in the order the stores list them.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "cities": CITIES,
    "owners": OWNERS,
    "property_types": PROPERTY_TYPES,
    "real_estate": REAL_ESTATE,
    "customers": CUSTOMERS,
    "property_requests": PROPERTY_REQUESTS,
    "request_feedback": REQUEST_FEEDBACK,
    "property_history": PROPERTY_HISTORY,
    "market_insights": MARKET_INSIGHTS,
    "property_reviews": PROPERTY_REVIEWS,
    "site_activity_logs": SITE_ACTIVITY_LOGS,
}

LISTING_STORE = ("cities", "owners", "property_types", "real_estate")
CUSTOMER_STORE = ("customers", "property_requests", "request_feedback")
DOCUMENT_COLLECTIONS = (
    "property_history",
    "market_insights",
    "property_reviews",
    "site_activity_logs",
)

#: Primary key of each table that has one.
PRIMARY_KEYS: dict[str, str] = {
    "cities": "id",
    "owners": "id",
    "property_types": "id",
    "real_estate": "id",
    "customers": "id",
    "property_requests": "request_id",
    "request_feedback": "id",
}
