"""A SparkSession configured the way the reports expect.

Clusters normally bring their own session; :func:`build_session` exists for
scripts and tests.  The settings that matter for correctness are the UTC
session time zone and ANSI mode (Spark's default), for scale adaptive query
execution with skew-join splitting and partition coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_settings(total_cores: int, input_tb: float = 100.0) -> dict[str, str]:
    """Settings sized for a large cluster; pass them as ``extra`` or in spark-defaults.

    Scan splits and shuffle targets of 256 MiB keep a task's input well
    inside executor memory.  The initial shuffle partition count is sized
    for the largest input (``input_tb``) and adaptive execution coalesces
    it down for small stages, so one setting serves every report.  Skewed
    partitions above 4x the median and 512 MiB are split at join time.
    Broadcasts stay behind Catalyst's size estimate (64 MiB) and the run
    time measurement of adaptive execution.
    """
    target = 256 * 1024 * 1024
    partitions = max(total_cores * 3, int(input_tb * 1024**4 / target / 4))
    return {
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(
    master: str = "local[*]",
    app_name: str = "estatelens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or land tables without an
    explicit destination write below it.  It must be set on the session.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    return folder


def run_folder(spark: SparkSession, job: str, source: object = None) -> str:
    """The folder of ``job`` below the shared folder.

    If ``source`` is a path, every run over it gets the same folder, so a rerun
    replaces or resumes the last one.  Otherwise each run gets a fresh folder.
    """
    import hashlib
    import os
    import uuid

    run = hashlib.sha256(source.encode()).hexdigest() if isinstance(source, str) else uuid.uuid4().hex
    return os.path.join(shared_folder(spark), "estatelens", f"{job}-{run[:12]}")
