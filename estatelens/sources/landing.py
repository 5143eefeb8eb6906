"""Landing jobs: copy each store's data once into typed Parquet tables.

All reports then read Parquet, where filters and column pruning reach the
scan.  Every job writes its tables with overwrite mode below ``out_dir`` and
returns one row per table, ``(table_name, rows_written)``, counted while
writing; rerunning on the same input gives the same tables and counts.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.predicates import valid_budget_text
from estatelens.session import run_folder
from estatelens.sources.files import json_rows, read_csv, read_documents
from estatelens.sources.jdbc import read_jdbc
from estatelens.sources.sinks import write_counted
from estatelens.sources.schemas import (
    CUSTOMER_STORE,
    DOCUMENT_COLLECTIONS,
    LISTING_STORE,
    TABLE_SCHEMAS,
)
from estatelens.sources.tables import Tables, read_table, table_path


def _write_all(spark: SparkSession, frames: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    rows = [(name, write_counted(df, os.path.join(out_dir, name))) for name, df in frames.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def land_customer_store(
    spark: SparkSession,
    exports: "str | Mapping[str, str]",
    out_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Land the customer, request and feedback CSV exports as typed tables.

    ``exports`` is a folder holding ``customers``, ``property_requests`` and
    ``request_feedback`` (each a CSV file or a folder of CSV parts), or a
    mapping from table name to path.  Empty text becomes NULL and exact
    repeated rows are written once; rows breaking constraints are kept.
    If no field holds a line break, ``multi_line=False`` lets large files split across tasks.
    """
    paths = _paths(exports, CUSTOMER_STORE)
    out_dir = out_dir or run_folder(spark, "customer_store", exports)
    frames = {name: read_csv(spark, name, paths[name], multi_line).distinct() for name in CUSTOMER_STORE}
    return _write_all(spark, frames, out_dir)


def land_document_collections(
    spark: SparkSession,
    collections: "str | Mapping[str, str]",
    out_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Land the four document collections as typed tables; every document kept."""
    paths = _paths(collections, DOCUMENT_COLLECTIONS)
    out_dir = out_dir or run_folder(spark, "document_collections", collections)
    frames = {
        name: read_documents(spark, name, paths[name], multi_line=multi_line)
        for name in DOCUMENT_COLLECTIONS
    }
    return _write_all(spark, frames, out_dir)


def land_listing_store(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Land cities, owners, property types and listings as typed tables.

    ``source`` is a JDBC URL, read in parallel ranges of ``id`` per table
    (``num_partitions`` of them, or as many as its size asks for), or a folder of Parquet dumps of the four tables.
    Every row is copied as it is, NULLs and dangling references included.
    """
    out_dir = out_dir or run_folder(spark, "listing_store", source)
    if source.startswith("jdbc:"):
        frames = {
            name: read_jdbc(spark, source, name, properties, "id", num_partitions)
            for name in LISTING_STORE
        }
    else:
        frames = {name: read_table(spark, name, table_path(source, name)) for name in LISTING_STORE}
    return _write_all(spark, frames, out_dir)


def land_untyped_requests(bodies: DataFrame, out_dir: str, column: str = "body") -> DataFrame:
    """Land requests that a gateway delivers as JSON arrays of text fields, and return the landed table.

    Each row of ``bodies`` holds one array in ``column``.  Exact repeats are landed once, and
    empty or mistyped fields become NULL.  A budget counts only if its text is an unsigned
    number.  Any other becomes NULL, and its text is written with the ``request_id`` to
    ``out_dir/rejected_budgets``.  Both tables replace earlier output.
    """
    schema = TABLE_SCHEMAS["property_requests"]
    kinds = {field.name: None if field.name == "max_budget" else field.dataType for field in schema}
    delivered = json_rows(bodies, column, {name: (f"$.{name}", kind) for name, kind in kinds.items()})
    valid = valid_budget_text("max_budget")
    rejected = delivered.where(F.col("max_budget").isNotNull() & ~valid).select("request_id", "max_budget").distinct()
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_budgets"))
    budget = F.when(valid, F.col("max_budget").try_cast(schema["max_budget"].dataType))
    path = os.path.join(out_dir, "property_requests")
    delivered.withColumn("max_budget", budget).distinct().write.mode("overwrite").parquet(path)
    return read_table(bodies.sparkSession, "property_requests", path)


def landed_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables landed below ``folder``, with the customer store known distinct.

    :func:`land_customer_store` writes requests and feedback without
    repeats, so reports over landed tables skip their own dedupe: one
    shuffle of the requests (and of the feedback) less per report.
    """
    frames = {name: read_table(spark, name, os.path.join(folder, name)) for name in TABLE_SCHEMAS}
    return Tables(spark, folder, frames, distinct={"property_requests", "request_feedback"})


def _paths(source: "str | Mapping[str, str]", names) -> dict[str, str]:
    if isinstance(source, str):
        return {name: os.path.join(source, name) for name in names}
    return {name: source[name] for name in names}


#: Rows landed per listing-store table: every source row.
LAND_LISTING_STORE_SQL = """
SELECT 'cities' AS table_name, count(*) AS rows_written FROM cities
UNION ALL SELECT 'owners', count(*) FROM owners
UNION ALL SELECT 'property_types', count(*) FROM property_types
UNION ALL SELECT 'real_estate', count(*) FROM real_estate
"""
