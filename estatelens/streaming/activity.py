"""Site-activity reports kept current while log events stream in.

The log files are read as a file stream.  Aggregation state lives in the
checkpoint folder, so a restarted query resumes from the last committed
micro-batch: no event is lost or counted twice.  The state is small by
construction (one row per calendar day, or per action and customer city)
and no watermark is set, so late events are always counted.  Each
micro-batch publishes the complete current result under its own number, so
the replay of a batch after a failure replaces that batch alone, and readers
(:func:`latest_result`) never meet a missing or half-written result.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions.measures import total_count
from estatelens.operators.subtotals import rollup
from estatelens.session import run_folder
from estatelens.sources.schemas import SITE_ACTIVITY_LOGS
from estatelens.sources.tables import Tables, table_path


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The site-activity log files at ``path`` as a stream, typed.

    ``path`` is a folder that receives log files, or a glob pattern.
    """
    reader = spark.readStream.schema(SITE_ACTIVITY_LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _publish(result: DataFrame, out_path: str, batch_id: int) -> None:
    """Write a batch's result as one file, which appears whole.  A result is small."""
    result.repartition(1).write.mode("overwrite").parquet(os.path.join(out_path, f"batch={batch_id}"))


def latest_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest result that a stream has published at ``out_path``.

    Results of earlier batches stay beside it and may be deleted at any time.
    """
    every = spark.read.parquet(out_path)
    newest = every.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == F.lit(newest)).drop("batch")


#: Partitions of the aggregation state.  The state holds one row per day, and
#: events are counted before they are shuffled to it, so a few partitions
#: suffice; the number is fixed in the checkpoint when a query first starts.
STATE_PARTITIONS = 16


def _start(
    counts: DataFrame,
    publish,
    checkpoint: str,
    processing_time: str | None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    spark = counts.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_activity_by_day(
    spark: SparkSession,
    logs_path: str,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the per-day event count; :func:`latest_result` reads it from ``out_path``.

    Without ``processing_time`` the query processes what is available and
    stops; with it, it keeps running at that interval.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    logs = log_stream(spark, logs_path, max_files_per_trigger)
    days = logs.filter(F.col("timestamp").isNotNull()).groupBy(
        F.to_date("timestamp").alias("day")
    ).agg(F.count(F.lit(1)).alias("events"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, out_path, batch_id)

    return _start(days, publish, checkpoint, processing_time)


def start_user_activity_summary(
    spark: SparkSession,
    logs_path: str,
    customers: DataFrame,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ROLLUP(action, customer city) of events; :func:`latest_result` reads it from ``out_path``.

    Each micro-batch is counted per customer and action before it meets the
    customers, so a hot customer is one row per action in the join.  The totals
    per action and city after each batch are stored under its number beside the
    checkpoint.  The next batch adds to them, so a batch that is replayed after
    a failure starts from the same totals and counts nothing twice.
    """
    cities = customers.select(F.col("id").alias("oracle_id"), "city")
    events = log_stream(spark, logs_path, max_files_per_trigger).select("oracle_id", "action")

    def totals(batch_id: int) -> str:
        return os.path.join(checkpoint, "totals", f"batch={batch_id}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema("action string, city string, n bigint")
        per_customer = batch.groupBy("oracle_id", "action").agg(F.count(F.lit(1)).alias("n"))
        counts = per_customer.join(cities, "oracle_id").select("action", "city", "n")
        if batch_id:
            counts = counts.unionByName(stored.parquet(totals(batch_id - 1)))
        counts.groupBy("action", "city").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(totals(batch_id))
        _publish(summary_of(stored.parquet(totals(batch_id))), out_path, batch_id)

    writer = events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def summary_of(counts: DataFrame) -> DataFrame:
    """ROLLUP(action, city) of per-(action, city) counts ``n``."""
    return rollup(counts, ["action", "city"], {"total_actions": total_count("n")})


def logs_in(source: str) -> str:
    """Glob matching the logs table of folder ``source`` (one file or a folder)."""
    return table_path(source, "site_activity_logs") + "*"


def _same_files_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for the state of ``job`` over the logs of folder ``source``.

    It stays the same while log files are only added.  If one has changed or gone since the last run,
    as after the table was written anew, the job starts over in a new folder.
    """
    base = run_folder(spark, job, source)
    files = spark.read.format("binaryFile").load(logs_in(source)).select("path", "length", "modificationTime")
    seen, number = os.path.join(base, "files"), 0
    try:
        number = spark.read.parquet(seen).agg(F.max("run")).first()[0]
        before = spark.read.parquet(os.path.join(seen, f"run={number}"))
        number += not before.join(files, files.columns, "left_anti").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    found = spark.createDataFrame(files.collect(), files.schema)  # before the record is replaced
    found.write.mode("overwrite").parquet(os.path.join(seen, f"run={number}"))
    return os.path.join(base, f"run-{number}")


def stream_folders(spark: SparkSession, job: str, source: str, out_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where ``job`` publishes its result and keeps its checkpoint, unless given."""
    base = _same_files_folder(spark, job, source) if out_path is None or checkpoint is None else ""
    return out_path or os.path.join(base, "result"), checkpoint or os.path.join(base, "checkpoint")


def stream_activity_by_day(
    spark: SparkSession, source: str, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the per-day count over the logs of folder ``source`` until caught up.

    Reads ``source/site_activity_logs.parquet`` as a stream; rerunning
    only processes files that arrived since.  With a ``checkpoint`` of your own, log files may
    only be added; otherwise the count starts over when one has changed or gone.
    """
    out_path, checkpoint = stream_folders(spark, "stream_activity_by_day", source, out_path, checkpoint)
    query = start_activity_by_day(
        spark, logs_in(source), out_path, checkpoint
    )
    query.awaitTermination()
    try:
        return latest_result(spark, out_path)
    except AnalysisException:
        return spark.createDataFrame([], "day date, events bigint")


def stream_user_activity_summary(
    spark: SparkSession, source: str, out_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the activity rollup over the logs of folder ``source`` until caught up."""
    out_path, checkpoint = stream_folders(spark, "stream_user_activity_summary", source, out_path, checkpoint)
    customers = Tables(spark, source).customers
    query = start_user_activity_summary(
        spark, logs_in(source), customers, out_path, checkpoint
    )
    query.awaitTermination()
    try:
        return latest_result(spark, out_path)
    except AnalysisException:
        empty = spark.createDataFrame([], "action string, city string, n bigint")
        return summary_of(empty)


#: The final per-day counts once every log row has arrived.
STREAM_ACTIVITY_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS events FROM site_activity_logs
WHERE timestamp IS NOT NULL GROUP BY 1
"""

#: The final rollup once every log row has arrived.
STREAM_USER_ACTIVITY_SUMMARY_SQL = """
SELECT l.action, c.city, CAST(GROUPING(l.action, c.city) AS INTEGER) AS grouping_id,
       count(*) AS total_actions
FROM site_activity_logs l JOIN customers c ON l.oracle_id = c.id
GROUP BY ROLLUP (l.action, c.city)
"""
