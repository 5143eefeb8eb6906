"""Summaries of requests that follow deliveries without counting earlier requests again.

The summaries are stored as partial sums per finest group.  A delivered request adds
to its group and takes the request that it replaces away from another, so an update
reads the delivery, the replaced requests and the sums.

Sums are stored under the version number of the requests they are made from, before that version
is finished.  So a stop at any point leaves sums and requests that belong together,
and the same delivery can simply be applied again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.measures import rounded_ratio, total_count
from estatelens.functions.predicates import valid_budget
from estatelens.operators.subtotals import cube, rollup
from estatelens.sources.deliveries import merge_delivery, newest_rows, replace_table, replaced_rows, table_version
from estatelens.sources.tables import Tables

#: The groups of each kind of stored sums.
GROUPS = {"budgets": ["country", "city", "property_type"], "ratings": ["preferred_city"]}
SUMS = ["n", "valued", "total"]


def _sums(n: Column, valued: Column, total: Column) -> list[Column]:
    return [F.sum(n).cast("bigint").alias("n"), F.sum(valued).cast("bigint").alias("valued"), F.sum(total).cast("decimal(30,2)").alias("total")]


def _partial_sums(requests: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """Rows, values and their total per finest group of ``requests``, each counted ``sign`` times."""
    sign = F.col("sign")
    per_customer = requests.where(valid_budget()).groupBy("customer_id", "property_type").agg(*_sums(sign, sign, sign * F.col("max_budget")))
    customers = t.customers.select(F.col("id").alias("customer_id"), "country", "city")
    feedback = t.request_feedback.select("id", "request_id", "rating").distinct()
    rated = sign * F.when(F.col("rating").isNotNull(), 1).otherwise(0)
    return {
        "budgets": per_customer.join(customers, "customer_id").groupBy(GROUPS["budgets"]).agg(*_sums(*map(F.col, SUMS))),
        "ratings": requests.select("request_id", "preferred_city", "sign").join(feedback, "request_id")
        .groupBy(GROUPS["ratings"]).agg(*_sums(sign, rated, sign * F.coalesce("rating", F.lit(0)))),
    }


def _sums_path(path: str, kind: str, version: int) -> str:
    return os.path.join(path, kind, f"requests-{version}")


def _requests_path(path: str) -> str:
    return os.path.join(path, "requests")


def start_request_summaries(spark: SparkSession, requests: DataFrame, t: Tables, path: str) -> None:
    """Store ``requests`` and their sums at ``path``, in place of earlier ones.

    ``t`` has the customers and the feedback.  Exact repeated rows count once.
    """
    requests = requests.distinct()
    version = table_version(spark, _requests_path(path)) + 1
    for kind, sums in _partial_sums(requests.withColumn("sign", F.lit(1)), t).items():
        sums.write.mode("overwrite").parquet(_sums_path(path, kind, version))
    replace_table(requests, _requests_path(path), "request_id")


def update_request_summaries(spark: SparkSession, delivery: DataFrame, t: Tables, path: str) -> None:
    """Apply new and changed requests to the requests and sums at ``path``.

    A delivered request replaces the one with its ``request_id``, or is added.  Applying
    a delivery again changes nothing.  Customers and feedback are those that the sums were started with.
    """
    requests = _requests_path(path)
    version = table_version(spark, requests)
    old = replaced_rows(spark, requests, delivery, "request_id")
    new = newest_rows(delivery, "request_id", old.columns)
    changes = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    for kind, sums in _partial_sums(changes, t).items():
        before = spark.read.parquet(_sums_path(path, kind, version))
        after = before.unionByName(sums).groupBy(GROUPS[kind]).agg(*_sums(*map(F.col, SUMS))).where("n <> 0")
        after.write.mode("overwrite").parquet(_sums_path(path, kind, version + 1))
    merge_delivery(spark, requests, delivery, "request_id")


def request_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The rows of three reports, made from the sums at ``path``: ``summary`` names the report.

    ``key_1`` and ``key_2`` are its keys, ``grouping_id`` says which of them are summed up,
    ``total`` is its count and ``average`` its mean.
    """
    version = table_version(spark, _requests_path(path))
    budgets, ratings = (spark.read.parquet(_sums_path(path, kind, version)) for kind in GROUPS)
    measures = {"total": total_count("n"), "average": rounded_ratio(F.col("total"), F.col("valued"))}
    reports = {
        "olap_request_summary": (rollup, budgets, ["country", "city"]),
        "olap_property_type_city_cube": (cube, budgets, ["property_type", "city"]),
        "olap_feedback_by_city": (rollup, ratings, ["preferred_city"]),
    }
    found = None
    for name, (subtotal, sums, keys) in reports.items():
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        own = subtotal(sums, keys, measures).select(F.lit(name).alias("summary"), F.col(keys[0]).alias("key_1"), second.alias("key_2"), "grouping_id", "total", "average")
        found = own if found is None else found.unionByName(own)
    return found
