"""Scheduled rebuilds: the star schema and the OLAP summaries.

Each table is written as Parquet below ``out_dir/<name>`` with overwrite
mode, so a rerun replaces the previous output and, the reports being
deterministic, a rerun after a failure yields the same tables.  The count
returned for each table is observed while it is written.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators.dedupe import stage_answers, stage_distinct
from estatelens.plans import customer_queries, olap, star_schema
from estatelens.plans.catalog import OLAP_REPORTS, STAR_SCHEMA
from estatelens.session import run_folder
from estatelens.sources.sinks import write_each
from estatelens.sources.tables import as_tables


def write_reports(
    spark: SparkSession,
    source,
    reports: Mapping[str, Callable[..., DataFrame]],
    out_dir: str,
    stage: bool = True,
) -> DataFrame:
    """Write each report to ``out_dir/<name>``; return (table_name, rows_written).

    With ``stage`` the requests and feedback are deduplicated once into
    ``out_dir/_staged``, unless the source already marks them distinct (landed
    tables), and joined there once.  Every report reads the staged tables.
    """
    t = as_tables(spark, source)
    if stage:
        staged = os.path.join(out_dir, "_staged")
        if not {"property_requests", "request_feedback"} <= t.distinct:
            t = stage_distinct(t, staged)
        t = stage_answers(t, staged)
    rows = write_each(spark, {name: fn(spark, t) for name, fn in reports.items()}, out_dir)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def refresh_star_schema(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Rebuild the two fact tables and three dimensions of the star schema.

    No staging: the two tables that read requests and feedback drop their
    repeats after the ``request_id`` join, where it costs no shuffle.
    """
    out_dir = out_dir or run_folder(spark, "star_schema", source)
    return write_reports(spark, source, STAR_SCHEMA, out_dir, stage=False)


def refresh_olap_reports(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Rebuild every OLAP summary (rollups, cubes, grouping sets)."""
    out_dir = out_dir or run_folder(spark, "olap_reports", source)
    return write_reports(spark, source, OLAP_REPORTS, out_dir)


def _row_counts_sql(statements: Mapping[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_written"
        for name, sql in statements.items()
    ]
    return "\nUNION ALL\n".join(parts)


#: Rows written per star-schema table: the row count of each table's report.
REFRESH_STAR_SCHEMA_SQL = _row_counts_sql(
    {name: getattr(star_schema, f"{name.upper()}_SQL") for name in STAR_SCHEMA}
)

#: Rows written per OLAP summary: the row count of each summary.
REFRESH_OLAP_REPORTS_SQL = _row_counts_sql(
    {
        name: getattr(olap, f"{name.upper()}_SQL", None)
        or getattr(customer_queries, f"{name.upper()}_SQL")
        for name in OLAP_REPORTS
    }
)
