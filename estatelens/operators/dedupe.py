"""Distinct rows of tables that may deliver exact repeats.

Requests and feedback arrive with a few exact copies (same key, same
values).  Projecting first and then taking ``distinct`` over the projected
columns keeps the scan pruned and lets Spark dedupe with a hash aggregate,
partially on the map side; the key is in every projection, so two different
rows never merge.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.sources.tables import Tables, read_table


#: Tables that may hold exact repeated rows, with their key.
REPEATING_TABLES = {"property_requests": "request_id", "request_feedback": "id"}


def distinct_rows(df: DataFrame, key: str, *cols: str, known_distinct: bool = False) -> DataFrame:
    """``df`` projected to ``key`` and ``cols``, with exact repeats removed."""
    wanted = [key] + [c for c in cols if c != key]
    projected = df.select(*wanted)
    return projected if known_distinct else projected.distinct()


def requests(t: Tables, *cols: str) -> DataFrame:
    """Distinct property requests with ``request_id`` and ``cols``."""
    known = "property_requests" in t.distinct
    return distinct_rows(t.property_requests, "request_id", *cols, known_distinct=known)


def feedback(t: Tables, *cols: str) -> DataFrame:
    """Distinct feedback rows with ``id`` and ``cols``."""
    known = "request_feedback" in t.distinct
    return distinct_rows(t.request_feedback, "id", *cols, known_distinct=known)


def stage_distinct(t: Tables, folder: str) -> Tables:
    """Write requests and feedback without repeats below ``folder``, once.

    Jobs that run many reports over the same input (the nightly refreshes)
    dedupe the two tables a single time here instead of once per report.
    The staged tables are written Parquet, which also cuts the lineage: a
    lost executor makes Spark re-read them, not recompute the dedupe.
    Returns tables reading the staged copies, marked as distinct.
    """
    staged = {}
    for name in REPEATING_TABLES:
        path = os.path.join(folder, f"distinct_{name}")
        t.table(name).distinct().write.mode("overwrite").parquet(path)
        staged[name] = read_table(t.spark, name, path)
    return t.with_tables(distinct=set(staged), **staged)


def stage_answers(t: Tables, folder: str) -> Tables:
    """Write the left join of distinct requests and feedback below ``folder``, once.

    :func:`requests_with_feedback` then reads it wherever its columns
    suffice.  Comments are left out: few reports read them, and they would
    be most of the table.
    """
    path = os.path.join(folder, "requests_with_feedback")
    answers = t.request_feedback.select(
        "request_id", F.col("id").alias("feedback_id"), "feedback_date", "rating", F.lit(True).alias("answered")
    )
    t.property_requests.join(answers, "request_id", "left").write.mode("overwrite").parquet(path)
    return t.with_answers(t.spark.read.parquet(path))


def requests_with_feedback(
    t: Tables,
    request_cols: tuple[str, ...] | list[str],
    feedback_cols: tuple[str, ...] | list[str],
    how: str = "inner",
) -> DataFrame:
    """Requests joined to their feedback on ``request_id``, repeats removed.

    The copies are dropped *after* the join: the join already hash-partitions
    both sides by ``request_id``, which is one of the distinct keys, so the
    dedupe needs no shuffle of its own (two shuffles instead of four).
    ``request_id`` is spread evenly (a request has few feedback rows), so
    this costs no skew.  Columns: request_id, ``request_cols``,
    ``feedback_id``, ``feedback_cols``.
    """
    own = [c for c in request_cols if c != "request_id"]
    wanted = ["request_id", *own, "feedback_id", *[c for c in feedback_cols if c != "request_id"]]
    if t.answers is not None and set(wanted) <= set(t.answers.columns):
        return (t.answers if how == "left" else t.answers.where("answered")).select(*wanted)
    reqs =t.property_requests.select("request_id", *[c for c in request_cols if c != "request_id"])
    fb = t.request_feedback.select(
        "request_id", F.col("id").alias("feedback_id"), *[c for c in feedback_cols if c != "request_id"]
    )
    joined = reqs.join(fb, "request_id", how)
    if {"property_requests", "request_feedback"} <= t.distinct:
        return joined
    return joined.distinct()
