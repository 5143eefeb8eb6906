"""Customers erased from every landed table that holds data about them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.deliveries import current_table, remove_keys, replace_table, unused_folders
from estatelens.sources.tables import Tables

#: The tables with data about customers, and the keys by whose ranges they are stored.
CUSTOMER_TABLES = {"customers": "id", "property_requests": "request_id", "request_feedback": "id", "site_activity_logs": None}


def land_customer_tables(t: Tables, folder: str) -> None:
    """Store the four tables below ``folder``, in place of those that are there."""
    for name, key in CUSTOMER_TABLES.items():
        replace_table(t.table(name), os.path.join(folder, name), key)


def erase_customers(spark: SparkSession, folder: str, erased: DataFrame) -> DataFrame:
    """Remove all data about the customers whose ``id`` is in ``erased`` from the tables below ``folder``.

    Removed are their rows in ``customers``, their requests, the feedback on those, and their site
    events, with all other events of a user id that they used.  Rows with NULL keys and
    those of other customers stay as they are.  Returns the rows removed from and kept in each table.

    Each table is replaced in one step, and none before those that are found through it, so running it
    again after a stop finishes the erasure.  Of the first three tables only the key ranges
    concerned are rewritten.  The files of earlier versions still hold the erased rows until
    they are deleted: :func:`leftover_folders` names them.
    """
    paths = {name: os.path.join(folder, name) for name in CUSTOMER_TABLES}
    before = {name: current_table(spark, path).count() for name, path in paths.items()}
    erased = erased.select("id").where("id IS NOT NULL").distinct()

    requests = current_table(spark, paths["property_requests"]).select("request_id", F.col("customer_id").alias("id"))
    requests = requests.join(erased, "id", "left_semi").select("request_id")
    answers = current_table(spark, paths["request_feedback"]).select("id", "request_id").join(requests, "request_id", "left_semi")
    remove_keys(spark, paths["request_feedback"], answers, "id")
    remove_keys(spark, paths["property_requests"], requests, "request_id")

    events = current_table(spark, paths["site_activity_logs"])
    theirs = erased.withColumnRenamed("id", "oracle_id")
    users = events.select("user_id", "oracle_id").join(theirs, "oracle_id", "left_semi").select("user_id").distinct()
    if not theirs.join(events, "oracle_id", "left_semi").isEmpty():
        left = events.join(users, "user_id", "left_anti").join(theirs, "oracle_id", "left_anti")
        replace_table(left.select(events.columns), paths["site_activity_logs"])
    remove_keys(spark, paths["customers"], erased, "id")

    after = {name: current_table(spark, path).count() for name, path in paths.items()}
    counts = [(name, before[name] - after[name], after[name]) for name in paths]
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_kept long")


def leftover_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders below ``folder`` that may still hold erased rows and that no table uses any more."""
    return [path for name in CUSTOMER_TABLES for path in unused_folders(spark, os.path.join(folder, name))]
