"""Data-quality jobs: constraint validation and bridge-key repair."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.bridge import fill_key, key_map, load_ordinals
from estatelens.operators.quality import Reference, TableRules, violations
from estatelens.session import run_folder
from estatelens.sources.sinks import write_observed
from estatelens.sources.tables import Tables, as_tables

#: Longest text allowed per column of the customer store, in characters.
CUSTOMER_TEXT_LIMITS = {
    "customer_code": 10,
    "full_name": 100,
    "email": 100,
    "phone": 20,
    "country": 50,
    "city": 50,
}
REQUEST_TEXT_LIMITS = {"property_type": 50, "preferred_city": 50, "request_status": 20}
RATING_RANGE = (1, 5)


def customer_store_violations(t: Tables) -> DataFrame:
    """Every violation of the customer store's keys, references, range and lengths.

    One pass per table: customers (duplicate ids, text lengths), requests
    (duplicate ids, unknown customer, text lengths), feedback (duplicate
    ids, unknown request, rating outside 1-5).
    """
    c, r, f = t.customers, t.property_requests, t.request_feedback
    tables = [
        (c, TableRules("customers", "id", text_limits=CUSTOMER_TEXT_LIMITS)),
        (
            r,
            TableRules(
                "property_requests",
                "request_id",
                references=[Reference("orphan_customer", "customer_id", c, "id")],
                text_limits=REQUEST_TEXT_LIMITS,
            ),
        ),
        (
            f,
            TableRules(
                "request_feedback",
                "id",
                references=[Reference("orphan_request", "request_id", r, "request_id")],
                ranges={"rating_range": ("rating", *RATING_RANGE)},
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, [violations(df, rules) for df, rules in tables])


def validate_customer_store(spark: SparkSession, source, out_path: str | None = None) -> DataFrame:
    """Check the customer store, write every violation as a table, return it.

    The violation rows are written to ``out_path`` as Parquet, replacing
    earlier output; without ``out_path`` a new folder below the session's
    shared folder (``spark.checkpoint.dir``) is used.
    """
    violations = customer_store_violations(as_tables(spark, source))
    out_path = out_path or run_folder(spark, "validate_customer_store")
    violations.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


VALIDATE_CUSTOMER_STORE_SQL = """
SELECT 'customers' AS table_name, 'duplicate_key' AS rule, id AS key_value, count(*) AS violations
FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'property_requests', 'duplicate_key', request_id, count(*)
FROM property_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'request_feedback', 'duplicate_key', id, count(*)
FROM request_feedback WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'property_requests', 'orphan_customer', request_id, count(*) FROM property_requests r
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = r.customer_id)
GROUP BY request_id
UNION ALL
SELECT 'request_feedback', 'orphan_request', id, count(*) FROM request_feedback f
WHERE request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM property_requests r WHERE r.request_id = f.request_id)
GROUP BY id
UNION ALL
SELECT 'request_feedback', 'rating_range', id, count(*) FROM request_feedback
WHERE rating NOT BETWEEN 1 AND 5 GROUP BY id
UNION ALL
SELECT 'customers', 'too_long', id, count(*) FROM customers
WHERE length(customer_code) > 10 OR length(full_name) > 100 OR length(email) > 100
   OR length(phone) > 20 OR length(country) > 50 OR length(city) > 50
GROUP BY id
UNION ALL
SELECT 'property_requests', 'too_long', request_id, count(*) FROM property_requests
WHERE length(property_type) > 50 OR length(preferred_city) > 50 OR length(request_status) > 20
GROUP BY request_id
"""


#: Columns that refer to the ``id`` of another table: table, column, parent table.
STORE_LINKS = [
    ("real_estate", "city_id", "cities"),
    ("real_estate", "property_type_id", "property_types"),
    ("real_estate", "owner_id", "owners"),
    ("property_history", "oracle_id", "real_estate"),
    ("property_reviews", "oracle_id", "real_estate"),
    ("site_activity_logs", "oracle_id", "customers"),
]

#: UUID columns that should always come with the same ``oracle_id``, and the tables that share them.
SHARED_UUIDS = {
    "property_id": ["property_history", "property_reviews"],
    "user_id": ["site_activity_logs"],
}


def _dangling_links(t: Tables, table: str, column: str, parent: str) -> DataFrame:
    """Values of ``column`` that no row of ``parent`` has as its id, with the rows that hold them."""
    held = t.table(table).filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    return held.join(t.table(parent).select("id"), "id", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("id").cast("string").alias("link_value"),
        "violations",
    )


def _conflicting_links(t: Tables, column: str, tables: list[str]) -> DataFrame:
    """UUIDs that come with more than one ``oracle_id`` in ``tables`` together, per table that holds them."""
    rows = reduce(
        DataFrame.unionByName,
        [t.table(name).select(column, "oracle_id", F.lit(name).alias("table_name")) for name in tables],
    )
    per_uuid = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.min("oracle_id").alias("_least"),
        F.max("oracle_id").alias("_most"),
        *[F.count_if(F.col("table_name") == name).alias(name) for name in tables],
    )
    counts = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).alias("violations")) for name in tables])
    return per_uuid.filter("_least < _most").select(F.col(column).alias("link_value"), F.inline(counts)).filter(
        "violations > 0"
    ).select("table_name", F.lit(column).alias("column_name"), "link_value", "violations")


def validate_store_links(spark: SparkSession, source, out_path: str | None = None) -> DataFrame:
    """Check the links within and between the stores, write every broken one as a table, return it.

    A link is broken if its parent is missing, or if one UUID comes with
    several bridge keys.  ``violations`` is the number of the table's rows that
    hold the value.  Rows are counted per value before any join.  The table goes
    to ``out_path``, replacing earlier output; the default is a folder below
    the session's shared folder.
    """
    t = as_tables(spark, source)
    broken = [_dangling_links(t, *link) for link in STORE_LINKS]
    broken += [_conflicting_links(t, column, tables) for column, tables in SHARED_UUIDS.items()]
    out_path = out_path or run_folder(spark, "validate_store_links", source)
    reduce(DataFrame.unionByName, broken).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


VALIDATE_STORE_LINKS_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS link_value,
       count(*) AS violations
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
        for table, column, parent in STORE_LINKS
    ]
    + [
        f"""SELECT '{table}', 'property_id', property_id, count(*) FROM {table} WHERE property_id IN (
  SELECT property_id
  FROM (SELECT property_id, oracle_id FROM property_history
        UNION ALL SELECT property_id, oracle_id FROM property_reviews)
  GROUP BY property_id HAVING count(DISTINCT oracle_id) > 1) GROUP BY property_id"""
        for table in SHARED_UUIDS["property_id"]
    ]
    + [
        """SELECT 'site_activity_logs', 'user_id', user_id, count(*) FROM site_activity_logs
GROUP BY user_id HAVING count(DISTINCT oracle_id) > 1"""
    ]
)


def with_bridge_keys(
    t: Tables, property_map: DataFrame | None = None, stage_dir: str | None = None
) -> Tables:
    """Tables whose history, reviews and site logs have their gaps in oracle_id filled.

    Listing keys are learnt from history and reviews together (they share
    property UUIDs), customer keys from the site logs; ``property_map``
    (``property_id``, ``oracle_id``) adds pairs known from elsewhere.  With
    ``stage_dir`` the two key maps are written there once and read back, so
    filling several collections does not recompute them.
    """
    listings = key_map([t.property_history, t.property_reviews], "property_id", property_map)
    users = key_map([t.site_activity_logs], "user_id")
    if stage_dir is not None:
        listings, users = (
            _staged(t.spark, df, os.path.join(stage_dir, name))
            for df, name in ((listings, "listing_keys"), (users, "user_keys"))
        )
    return t.with_tables(
        property_history=fill_key(t.property_history, "property_id", listings),
        property_reviews=fill_key(t.property_reviews, "property_id", listings),
        site_activity_logs=fill_key(t.site_activity_logs, "user_id", users),
    )


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def attach_bridge_keys(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Fill missing oracle_id keys, write the three collections, summarise them.

    The filled collections (with ``oracle_id_origin``) are written as
    Parquet below ``out_dir`` (default: a new folder below the shared
    folder), replacing earlier output.  Returns, per collection, the counts
    of documents, stored keys, derived keys and keys still missing, read
    from the written tables.
    """
    out_dir = out_dir or run_folder(spark, "bridge_keys")
    filled = with_bridge_keys(as_tables(spark, source), stage_dir=os.path.join(out_dir, "_keys"))
    origin = F.col("oracle_id_origin")
    metrics = {
        "documents": F.count(F.lit(1)),
        "stored": F.count(F.when(origin == "stored", 1)),
        "derived": F.count(F.when(origin == "derived", 1)),
        "missing": F.count(F.when(origin.isNull(), 1)),
    }
    rows = []
    for name in ("property_history", "property_reviews", "site_activity_logs"):
        seen = write_observed(filled.table(name), os.path.join(out_dir, name), metrics)
        rows.append((name, *[int(seen[m]) for m in metrics]))
    return spark.createDataFrame(
        rows, "collection string, documents bigint, stored bigint, derived bigint, missing bigint"
    )


def attach_ordinal_keys(
    spark: SparkSession, source, collection: str = "market_insights", out_dir: str | None = None
) -> DataFrame:
    """Fill the ordinal ``oracle_id`` of a collection keyed by document position.

    Some collections use the document's 1-based position in the stored
    collection as ``oracle_id``.  The stored keys are first checked against
    the load ordinals; only when every stored key agrees are the missing
    ones filled, otherwise the collection is written unchanged.  Writes the
    collection below ``out_dir`` and returns one row: collection,
    documents, stored, derived, disagreeing.
    """
    t = as_tables(spark, source)
    docs = load_ordinals(t.table(collection))
    disagreeing = docs.filter(
        F.col("oracle_id").isNotNull() & (F.col("oracle_id") != F.col("ordinal"))
    ).count()
    key = F.col("oracle_id") if disagreeing else F.coalesce(F.col("oracle_id"), F.col("ordinal"))
    origin = F.when(F.col("oracle_id").isNotNull(), F.lit("stored")).when(
        F.lit(disagreeing == 0), F.lit("derived")
    )
    filled = docs.select(
        *[key.alias(c) if c == "oracle_id" else F.col(c) for c in t.table(collection).columns],
        origin.alias("oracle_id_origin"),
    )
    out_dir = out_dir or run_folder(spark, "ordinal_keys")
    origin_col = F.col("oracle_id_origin")
    seen = write_observed(
        filled,
        os.path.join(out_dir, collection),
        {
            "documents": F.count(F.lit(1)),
            "stored": F.count(F.when(origin_col == "stored", 1)),
            "derived": F.count(F.when(origin_col == "derived", 1)),
        },
    )
    row = (collection, int(seen["documents"]), int(seen["stored"]), int(seen["derived"]), disagreeing)
    return spark.createDataFrame(
        [row], "collection string, documents bigint, stored bigint, derived bigint, disagreeing bigint"
    )
