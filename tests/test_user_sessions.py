"""Streamed sessions: late events, restarts, replays and rewritten tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from estatelens.sources.schemas import SITE_ACTIVITY_LOGS
from estatelens.sources.tables import Tables
from estatelens.streaming import activity, user_sessions
from tests.compare import assert_same_rows
from tests.rows import ts


def arrive(spark, folder, *events):
    """Write made-up events ``(user, time, action)`` as a new file."""
    rows = [(None, user, None, action, ts(f"2025-01-{time.replace(' ', 'T')}") if time else None, None) for user, time, action in events]
    spark.createDataFrame(rows, SITE_ACTIVITY_LOGS).coalesce(1).write.mode("append").parquet(folder)


def run(spark, scratch, **options):
    out = os.path.join(scratch, "out")
    query = user_sessions.start_user_sessions(spark, os.path.join(scratch, "in"), out, os.path.join(scratch, "state"), **options)
    query.awaitTermination()
    found = user_sessions.sessions_so_far(spark, out).orderBy("user_id", "session_start").collect()
    return [(r.user_id, f"{r.session_start:%d %H:%M}", f"{r.session_end:%d %H:%M}", r.events, r.info_requests) for r in found]


def test_late_events_extend_and_join_sessions(spark, scratch_dir):
    into = os.path.join(scratch_dir, "in")
    arrive(spark, into, ("a", "02 10:00", "login"), ("a", "02 11:00", "request_info"), ("b", "20 23:50", "login"), ("b", None, "login"))
    first = run(spark, scratch_dir)
    assert first == [("a", "02 10:00", "02 10:00", 1, 0), ("a", "02 11:00", "02 11:00", 1, 1), ("b", "20 23:50", "20 23:50", 1, 0)]
    assert run(spark, scratch_dir) == first  # nothing new
    arrive(spark, into, ("a", "02 10:30", "request_info"), ("a", "02 10:30", "request_info"), ("b", "21 00:20", "REQUEST_INFO"), ("b", "21 00:51", "logout"))
    assert run(spark, scratch_dir) == [("a", "02 10:00", "02 11:00", 4, 3), ("b", "20 23:50", "21 00:20", 2, 0), ("b", "21 00:51", "21 00:51", 1, 0)]
    closed = user_sessions.sessions_so_far(spark, os.path.join(scratch_dir, "out"), closed_at=ts("2025-01-21T01:00"))
    assert {(r.user_id, r.events) for r in closed.collect()} == {("a", 4), ("b", 2)}


def test_small_batches_in_any_order_equal_the_statement(spark, folder, scratch_dir):
    logs = Tables(spark, folder).site_activity_logs
    logs.repartition(3, F.rand(1)).write.parquet(os.path.join(scratch_dir, "in"))
    run(spark, scratch_dir, max_files_per_trigger=1)
    assert_same_rows(user_sessions.sessions_so_far(spark, os.path.join(scratch_dir, "out")), user_sessions.STREAM_USER_SESSIONS_SQL, folder)


def test_a_table_written_anew_is_read_anew(spark, scratch_dir):
    table = os.path.join(scratch_dir, "site_activity_logs.parquet")
    arrive(spark, table, ("a", "02 10:00", "login"), ("a", "03 10:00", "login"))
    assert activity.stream_activity_by_day(spark, scratch_dir).count() == 2
    arrive(spark, table, ("a", "04 10:00", "login"))
    assert activity.stream_activity_by_day(spark, scratch_dir).count() == 3
    logs = spark.createDataFrame(spark.read.parquet(table).limit(1).collect(), SITE_ACTIVITY_LOGS)
    logs.write.mode("overwrite").parquet(table)
    assert activity.stream_activity_by_day(spark, scratch_dir).count() == 1
    assert user_sessions.stream_user_sessions(spark, scratch_dir).count() == 1
