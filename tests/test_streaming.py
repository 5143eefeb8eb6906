"""The streaming activity reports count every row once, late rows included,
across restarts from the same checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from estatelens.plans import documents, olap
from estatelens.sources.tables import Tables
from estatelens.streaming import activity
from tests.compare import normalized


def _arrive(df, folder, batch, seed):
    """Write a slice of the logs, in shuffled order, as one new file set."""
    df.orderBy(F.rand(seed)).write.mode("append").parquet(os.path.join(folder, f"batch={batch}"))


def test_restart_neither_loses_nor_double_counts(spark, folder, scratch_dir):
    logs = Tables(spark, folder).site_activity_logs
    incoming = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "by_day")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    pattern = os.path.join(incoming, "batch=*")

    # Late rows first: the newest half arrives before the oldest half.
    cut = logs.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    newer = logs.filter(F.col("timestamp") >= cut)
    older = logs.filter((F.col("timestamp") < cut) | F.col("timestamp").isNull())
    _arrive(newer, incoming, 1, 1)
    activity.start_activity_by_day(spark, pattern, out, checkpoint).awaitTermination()
    _arrive(older, incoming, 2, 2)
    activity.start_activity_by_day(spark, pattern, out, checkpoint).awaitTermination()
    activity.start_activity_by_day(spark, pattern, out, checkpoint).awaitTermination()

    want = documents.activity_by_day(spark, folder)
    assert normalized(activity.latest_result(spark, out).collect()) == normalized(want.collect())


def test_streamed_rollup_matches_batch_rollup(spark, folder, scratch_dir):
    got = activity.stream_user_activity_summary(
        spark, folder, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    )
    want = olap.olap_user_activity_summary(spark, folder)
    assert normalized(got.collect()) == normalized(want.collect())


def test_running_query_follows_new_files(spark, folder, scratch_dir):
    logs = Tables(spark, folder).site_activity_logs
    incoming = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "by_day")
    early = logs.filter(F.dayofmonth("timestamp") <= 15)
    late = logs.filter((F.dayofmonth("timestamp") > 15) | F.col("timestamp").isNull())
    _arrive(early, incoming, 1, 3)
    query = activity.start_activity_by_day(
        spark, os.path.join(incoming, "batch=*"), out, os.path.join(scratch_dir, "ckpt"),
        processing_time="1 second",
    )
    try:
        query.processAllAvailable()
        assert activity.latest_result(spark, out).agg(F.sum("events")).first()[0] == early.count()
        _arrive(late, incoming, 2, 4)
        query.processAllAvailable()
        want = documents.activity_by_day(spark, folder)
        assert normalized(activity.latest_result(spark, out).collect()) == normalized(want.collect())
    finally:
        query.stop()


def test_small_micro_batches_give_the_same_rollup(spark, folder, scratch_dir):
    logs = Tables(spark, folder).site_activity_logs
    incoming = os.path.join(scratch_dir, "incoming")
    logs.repartition(6).write.parquet(incoming)
    out = os.path.join(scratch_dir, "rollup")
    customers = Tables(spark, folder).customers
    query = activity.start_user_activity_summary(
        spark, incoming, customers, out, os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=2
    )
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 3
    want = olap.olap_user_activity_summary(spark, folder)
    assert normalized(activity.latest_result(spark, out).collect()) == normalized(want.collect())
