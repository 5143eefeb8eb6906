"""Tables that are replaced as a whole, and deliveries merged into them.

A table is kept in ranges of its key.  A write stores the ranges that it
changes under a new version and then records, in one step, where every range
of that version lies.  Readers never meet a half-written table, a stopped write leaves
the old one in place, and a delivery rewrites no range that it has no rows for.
Files that the newest version does not use stay, and may be deleted at any time.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Successive keys in a range.
RANGE_KEYS = 1_000_000
#: Where each range of a finished version lies: ``stored`` is the version that wrote it.
RANGES = "version bigint, part bigint, stored bigint, range_keys bigint"


def stored_ranges(spark: SparkSession, path: str) -> list:
    """The ranges of the newest finished version at ``path``; none if there is no table."""
    try:
        finished = spark.read.schema(RANGES).parquet(os.path.join(path, "finished"))
        newest = finished.agg(F.max("version")).first()[0]
        return finished.where(F.col("version") == F.lit(newest)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def table_version(spark: SparkSession, path: str) -> int:
    """The number of the newest finished version at ``path``; 0 if there is none."""
    return max((row.version for row in stored_ranges(spark, path)), default=0)


def read_ranges(spark: SparkSession, path: str, ranges: list) -> DataFrame:
    """The rows of at least one of the ``ranges`` of the table at ``path``."""
    schema = T.StructType.fromJson(_schema(spark, path, ranges[0].version))
    files = [os.path.join(path, f"version-{row.stored}", f"part={row.part}") for row in ranges if row.stored]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def _schema(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(spark.read.text(os.path.join(path, f"schema-{version}")).first()[0])


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, as last replaced or merged."""
    ranges = stored_ranges(spark, path)
    if not ranges:
        raise FileNotFoundError(f"no table has been written at {path}")
    return read_ranges(spark, path, ranges)


def _part(key: str | None, range_keys: int | None) -> Column:
    """The range of a row.  A table without a key is one range."""
    return F.floor(F.col(key) / range_keys).cast("bigint") if key and range_keys else F.lit(0).cast("bigint")


def write_ranges(df: DataFrame, path: str, part: Column, kept: list, version: int, range_keys: int | None = None) -> None:
    """Store ``df`` as new ranges of ``version``, beside those ``kept`` from earlier ones, and record them all."""
    spark, files = df.sparkSession, os.path.join(path, f"version-{version}")
    spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, f"schema-{version}"))
    df.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(files)
    written = spark.read.schema(T.StructType([*df.schema, T.StructField("part", T.LongType())])).parquet(files).select("part").distinct().collect()
    rows = [(version, row.part, version, range_keys) for row in written] + [(version, row.part, row.stored, range_keys) for row in kept]
    rows = rows or [(version, 0, 0, range_keys)]  # an empty table
    spark.createDataFrame(rows, RANGES).coalesce(1).write.mode("append").parquet(os.path.join(path, "finished"))


def replace_table(df: DataFrame, path: str, key: str | None = None, range_keys: int = RANGE_KEYS) -> None:
    """Write ``df`` in place of the table at ``path``, which it may be computed from.

    With a whole-number ``key``, the table is kept in ranges of ``range_keys`` keys,
    and deliveries rewrite only some of them.
    """
    ranges = range_keys if key else None
    ordered = df.repartitionByRange(key) if key else df
    write_ranges(ordered, path, _part(key, ranges), [], table_version(df.sparkSession, path) + 1, ranges)


def newest_rows(delivery: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: exact repeats count once, and of different rows the greatest by its columns stays."""
    return delivery.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select("row.*")


def _met(spark: SparkSession, path: str, delivery: DataFrame, key: str) -> tuple[list, list, int | None]:
    """The ranges that ``delivery`` has rows for, the others, and the keys of a range."""
    ranges = stored_ranges(spark, path)
    if not ranges:
        raise FileNotFoundError(f"no table has been written at {path}")
    range_keys = ranges[0].range_keys
    parts = {row.part for row in delivery.select(_part(key, range_keys).alias("part")).distinct().collect()}
    return [row for row in ranges if row.part in parts], [row for row in ranges if row.part not in parts and row.stored], range_keys


def replaced_rows(spark: SparkSession, path: str, delivery: DataFrame, key: str) -> DataFrame:
    """The rows of the table at ``path`` that ``delivery`` would replace, exact repeats once."""
    met, others, _ = _met(spark, path, delivery, key)
    landed = read_ranges(spark, path, met or others or stored_ranges(spark, path))
    return landed.join(delivery.select(key).distinct(), key, "left_semi").select(landed.columns).distinct()


def merge_delivery(spark: SparkSession, path: str, delivery: DataFrame, key: str) -> DataFrame:
    """Merge new and changed rows into the table at ``path``, and return the merged table.

    A delivered row replaces the row with the same ``key`` whole, or is added.
    Exact repeats, on either side, count once; of different delivered rows that
    share a key, the greatest by its columns in order stays.  Merging a
    delivery again, after a stop or not, gives the same table.  ``key`` is never
    NULL.  Only ranges that the delivery has rows for are read and written.
    """
    met, others, range_keys = _met(spark, path, delivery, key)
    version = table_version(spark, path) + 1
    landed = read_ranges(spark, path, met) if met else read_ranges(spark, path, stored_ranges(spark, path)).limit(0)
    row = F.struct(*landed.columns)
    both = landed.select(key, F.struct(F.lit(0), row.alias("row")).alias("newest")).unionAll(
        delivery.select(key, F.struct(F.lit(1), row.alias("row")).alias("newest"))
    )
    # Rows are dealt out by key ranges, so the grouping needs no shuffle of its own and each task writes few ranges.
    merged = both.repartitionByRange(key).groupBy(key).agg(F.max("newest").alias("newest")).select("newest.row.*")
    write_ranges(merged, path, _part(key, range_keys), others, version, range_keys)
    return current_table(spark, path)


def remove_keys(spark: SparkSession, path: str, removed: DataFrame, key: str) -> None:
    """Take the rows whose ``key`` is in ``removed`` out of the table at ``path``; only ranges that hold such keys are rewritten."""
    met, others, range_keys = _met(spark, path, removed, key)
    if met:
        left = read_ranges(spark, path, met).join(removed.select(key).distinct(), key, "left_anti")
        version = table_version(spark, path) + 1
        write_ranges(left.select(read_ranges(spark, path, met).columns).repartitionByRange(key), path, _part(key, range_keys), others, version, range_keys)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of ranges at ``path`` that the newest version no longer uses."""
    used = {(row.stored, row.part) for row in stored_ranges(spark, path)}
    if not used:
        return []
    known = spark.read.schema(RANGES).parquet(os.path.join(path, "finished")).where("stored > 0").select("stored", "part").distinct().collect()
    return sorted(os.path.join(path, f"version-{row.stored}", f"part={row.part}") for row in known if (row.stored, row.part) not in used)
