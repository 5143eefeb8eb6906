"""Writes that report how many rows they wrote.

The count is observed while the write job runs (``DataFrame.observe``), so
no second pass over the output is needed; Spark keeps the metrics of
successful task attempts only, so retried tasks are not counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Writes of one job that run at the same time.
WRITES_AT_ONCE = 4


def write_observed(
    df: DataFrame,
    path: str,
    metrics: "dict[str, Column]",
    fmt: str = "parquet",
    **options: str,
) -> dict:
    """Write ``df`` to ``path`` (overwrite); return aggregate ``metrics`` of the written rows."""
    observation = Observation("written")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    observed.write.mode("overwrite").options(**options).format(fmt).save(path)
    return dict(observation.get)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> int:
    """Write ``df`` to ``path`` (overwrite) and return the number of rows written."""
    return int(write_observed(df, path, {"rows": F.count(F.lit(1))}, fmt, **options)["rows"])


def write_each(
    spark: SparkSession, frames: Mapping[str, DataFrame], folder: str, fmt: str = "parquet"
) -> list[tuple[str, int]]:
    """Write each frame to ``folder/<name>``; return the names with the rows written.

    A few writes run at the same time, so that one uses the cores that
    another leaves idle while it plans or waits for its last tasks.
    """

    def write(name: str) -> tuple[str, int]:
        return name, write_counted(frames[name], os.path.join(folder, name), fmt)

    with ThreadPool(WRITES_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(write), list(frames), chunksize=1)
