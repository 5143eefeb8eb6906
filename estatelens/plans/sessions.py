"""Visit sessions of site users.

A session is a run of one user's events in which no two consecutive events
are more than ``gap_minutes`` apart.  A per-user window ordered by time
would put a crawler account (a tenth or more of all events) into one task,
so sessions are found without one:

1. events are cut into (user, hour) buckets; one window inside each bucket
   finds the events that follow a gap of more than ``gap_minutes`` and,
   for every event, the latest such start up to it;
2. the buckets are summarised (first and last event, latest inner start)
   and a window over each user's bucket list, at most one row per hour of
   activity, decides whether a bucket's first event starts a session (its
   gap to the previous bucket's last event) and which start is carried in
   from earlier buckets;
3. every event's session start is its latest inner start, else its bucket's
   first event if that starts a session, else the carried start; sessions
   are then plain aggregates per (user, session start).

Every window partition is bounded by the events of one user in one hour or
by the hours of one user's activity, never by a user's total events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.sources.tables import as_tables



def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_MINUTE = 60 * 1_000_000


def session_activity(
    spark: SparkSession, source, gap_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """Per user and day a session started: sessions, their events and seconds.

    Every stored event with a timestamp counts, repeated documents included;
    a session belongs to the day of its first event, and its length is the
    whole seconds from first to last event.
    """
    t = as_tables(spark, source)
    gap = gap_minutes * MICROS_PER_MINUTE
    width = bucket_minutes * MICROS_PER_MINUTE
    events = t.site_activity_logs.filter(F.col("timestamp").isNotNull()).select(
        "user_id", F.timestamp_diff("MICROSECOND", _epoch(), F.col("timestamp")).alias("us")
    ).withColumn("bucket", F.floor(F.col("us") / F.lit(width)).cast("bigint"))

    # Inside each (user, hour): predecessor, starts after a long gap, and the
    # latest such start up to each event.  The bucket's first event is
    # settled below, from the previous bucket.
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("us")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("us").over(in_bucket)
    inner = events.withColumn(
        "inner_start", F.when(prev.isNotNull() & ((F.col("us") - prev) > gap), F.col("us"))
    ).withColumn("latest_inner", F.max("inner_start").over(upto))

    # Per user over buckets (one row per hour of activity): does the first
    # event of a bucket start a session, and which start is carried in.
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = inner.groupBy("user_id", "bucket").agg(
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.max("inner_start").alias("last_inner"),
    )
    prev_last = F.lag("last_us").over(by_bucket)
    buckets = buckets.withColumn(
        "first_starts", prev_last.isNull() | ((F.col("first_us") - prev_last) > gap)
    )
    latest_in_bucket = F.coalesce(F.col("last_inner"), F.when(F.col("first_starts"), F.col("first_us")))
    buckets = buckets.withColumn("_latest", latest_in_bucket).select(
        "user_id",
        "bucket",
        F.when(F.col("first_starts"), F.col("first_us")).alias("first_start"),
        F.max("_latest").over(before).alias("carried_start"),
    )

    with_start = inner.join(buckets, ["user_id", "bucket"]).select(
        "user_id",
        "us",
        F.coalesce("latest_inner", "first_start", "carried_start").alias("session_us"),
    )
    sessions = with_start.groupBy("user_id", "session_us").agg(
        F.count(F.lit(1)).alias("events"), F.max("us").alias("end_us")
    )
    day = F.to_date(F.timestamp_add("MICROSECOND", F.col("session_us"), _epoch()))
    seconds = F.floor((F.col("end_us") - F.col("session_us")) / F.lit(1_000_000)).cast("bigint")
    return sessions.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").alias("events"),
        F.sum(seconds).alias("session_seconds"),
    )


SESSION_ACTIVITY_SQL = """
WITH e AS (
  SELECT user_id, epoch_us(timestamp) AS us FROM site_activity_logs WHERE timestamp IS NOT NULL),
g AS (
  SELECT user_id, us,
         CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 1800000000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY us)),
n AS (
  SELECT user_id, us, sum(s) OVER (PARTITION BY user_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid
  FROM g),
ss AS (
  SELECT user_id, sid, min(us) AS start_us, max(us) AS end_us, count(*) AS events
  FROM n GROUP BY user_id, sid)
SELECT user_id, CAST(make_timestamp(start_us) AS DATE) AS day, count(*) AS sessions,
       CAST(sum(events) AS BIGINT) AS events,
       CAST(sum((end_us - start_us) // 1000000) AS BIGINT) AS session_seconds
FROM ss GROUP BY 1, 2
"""
