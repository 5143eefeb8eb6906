"""Visits to the site, followed while log events stream in.

A session is a longest series of events of one user in which none comes more than a gap after the
one before.  Events of one user within a stretch of time as long as the gap always belong together,
so each micro-batch is first counted per user and stretch.  A user then has
few rows however many events, and late events simply meet the sessions found so far.

The sessions are kept by the week they ended in.  A micro-batch reads and rewrites only the weeks that
its events can still reach.  A batch that is replayed after a failure is applied once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.sources.deliveries import current_table, read_ranges, stored_ranges, table_version, write_ranges
from estatelens.streaming.activity import log_stream, logs_in, stream_folders

GAP_MINUTES = 30
SESSIONS = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, info_requests bigint"
#: Sessions are kept by the week in which they ended, counted from this day.
FIRST_DAY = dt.date(1970, 1, 1)


def _stretches(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Events counted per user and stretch of ``gap_minutes``, as sessions."""
    stretch = F.window("timestamp", f"{gap_minutes} minutes")
    return events.where("timestamp IS NOT NULL").groupBy("user_id", stretch).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("action") == "request_info").alias("info_requests"),
    ).drop("window")


def join_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of a user that lie no more than the gap apart, or overlap, become one."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("session_start") > ended + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    numbered = sessions.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("number", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("info_requests").alias("info_requests"),
    ).drop("number")


def start_user_sessions(
    spark: SparkSession,
    logs_path: str,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> StreamingQuery:
    """Follow the sessions of all users; :func:`sessions_so_far` reads them from ``out_path``.

    Without ``processing_time`` the query processes what is available and stops; with it, it keeps
    running at that interval.  Late events count, however late: they extend a session or join two.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earliest = batch.agg(F.min("timestamp")).first()[0]
        if earliest is None or table_version(session, out_path) > batch_id:
            return
        reached = ((earliest - dt.timedelta(minutes=gap_minutes)).date() - FIRST_DAY).days // 7
        ranges = [row for row in stored_ranges(session, out_path) if row.stored]
        open_weeks = [row for row in ranges if row.part >= reached]
        found = _stretches(batch, gap_minutes)
        if open_weeks:
            found = found.unionByName(read_ranges(session, out_path, open_weeks))
        week = F.floor(F.datediff(F.col("session_end").cast("date"), F.lit(FIRST_DAY)) / 7)
        joined = join_sessions(found, gap_minutes).repartitionByRange("session_end")
        write_ranges(joined, out_path, week, [row for row in ranges if row.part < reached], batch_id + 1)

    events = log_stream(spark, logs_path, max_files_per_trigger).select("user_id", "timestamp", "action")
    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def sessions_so_far(spark: SparkSession, out_path: str, closed_at: dt.datetime | None = None, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions at ``out_path``, or those that had closed by ``closed_at``: their user was silent for longer than the gap."""
    try:
        found = current_table(spark, out_path)
    except FileNotFoundError:
        found = spark.createDataFrame([], SESSIONS)
    return found if closed_at is None else found.where(F.col("session_end") < F.lit(closed_at - dt.timedelta(minutes=gap_minutes)).cast("timestamp_ntz"))


def stream_user_sessions(spark: SparkSession, source: str, out_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Follow the sessions in the logs of folder ``source`` until caught up; a rerun adds files that arrived since."""
    out_path, checkpoint = stream_folders(spark, "stream_user_sessions", source, out_path, checkpoint)
    start_user_sessions(spark, logs_in(source), out_path, checkpoint).awaitTermination()
    return sessions_so_far(spark, out_path)


#: The sessions once every log row has arrived.
STREAM_USER_SESSIONS_SQL = """
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE action = 'request_info') AS info_requests
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS number
      FROM (SELECT *, CASE WHEN timestamp <= lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTES
                           THEN 0 ELSE 1 END AS starts
            FROM site_activity_logs WHERE timestamp IS NOT NULL))
GROUP BY user_id, number
"""
