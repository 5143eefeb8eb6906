"""The bundle of typed source tables that every report reads from.

A :class:`Tables` is built from a folder holding ``<name>.parquet`` for each
source table.  Tables are read lazily, with their fixed schema, so a report
scans only the tables and columns it uses and Catalyst pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from estatelens.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one Parquet table with its fixed schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class Tables:
    """Lazily read source tables, by name.

    ``Tables(spark, folder)`` reads ``folder/<name>.parquet`` (each table is
    scanned through one DataFrame, so its files are listed once, when the
    table is first used; build a new bundle to see files added later);
    ``Tables(spark, frames={...})`` wraps DataFrames that are already built
    (landed tables, hand-written test rows).  Both may be combined: frames
    override the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        distinct: "frozenset[str] | set[str]" = frozenset(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._scans: dict[str, DataFrame] = {}
        self.distinct = frozenset(distinct)
        #: Requests already joined with their feedback, if a job has staged them.
        self.answers: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.folder is None:
            raise KeyError(f"table {name!r} is not available")
        if name not in self._scans:
            # One scan definition per table: the file listing happens once.
            self._scans[name] = read_table(self.spark, name, table_path(self.folder, name))
        return self._scans[name]

    def with_tables(self, distinct: "frozenset[str] | set[str]" = frozenset(), **frames: DataFrame) -> "Tables":
        """A copy in which the given tables are replaced.

        Names in ``distinct`` are tables known to hold no repeated rows (for
        example staged by :func:`estatelens.operators.dedupe.stage_distinct`);
        reports then skip their own dedupe of them.  A replaced table loses
        that mark unless it is named again.
        """
        kept = (self.distinct - set(frames)) | set(distinct)
        return Tables(self.spark, self.folder, {**self._frames, **frames}, kept)

    def with_answers(self, answers: DataFrame) -> "Tables":
        """A copy that holds the staged join of requests and feedback."""
        copy = self.with_tables(self.distinct)
        copy.answers = answers
        return copy


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or a ready :class:`Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
