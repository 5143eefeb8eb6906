"""ROLLUP, CUBE and GROUPING SETS with a grouping id and a guaranteed total.

Spark evaluates subtotals with one ``Expand`` and a partial (map-side)
aggregate, so a hot key costs no more than any other.  Two SQL details need
help on top of that:

* Standard SQL returns the grand-total row even on empty input, Spark
  returns nothing.  A one-row placeholder with NULL in every column is
  appended to the input; it falls only into groups whose keys are all NULL,
  every measure ignores it (measures skip NULLs and row counts use
  :func:`estatelens.functions.measures.count_rows`), and groups that hold
  nothing but the placeholder are dropped again, except the grand total.
* Rolled-up keys are NULL just like data NULLs, so every row carries
  ``grouping_id`` (bit i set when the i-th key from the right is rolled up,
  as in ``GROUPING_ID``).
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.measures import ROW_MARK


def rollup_sets(keys: Sequence[str]) -> list[tuple[str, ...]]:
    """The grouping sets of ``ROLLUP(keys)``: every prefix, longest first."""
    return [tuple(keys[:i]) for i in range(len(keys), -1, -1)]


def cube_sets(keys: Sequence[str]) -> list[tuple[str, ...]]:
    """The grouping sets of ``CUBE(keys)``: every subset."""
    sets = []
    for size in range(len(keys), -1, -1):
        sets.extend(itertools.combinations(keys, size))
    return sets


def _with_placeholder(df: DataFrame) -> DataFrame:
    marked = df.withColumn(ROW_MARK, F.lit(1))
    spark = df.sparkSession
    placeholder = spark.range(0, 1, 1, 1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in marked.schema.fields]
    )
    return marked.unionByName(placeholder)


def subtotals(
    df: DataFrame,
    keys: Sequence[str],
    sets: Sequence[Sequence[str]],
    aggs: Mapping[str, Column],
    grouping_col: str | None = "grouping_id",
) -> DataFrame:
    """Aggregate ``df`` over the grouping ``sets`` of ``keys``.

    ``aggs`` maps output names to aggregate expressions; row counts must be
    written with ``count_rows()``.  The result has the keys, then
    ``grouping_col`` (INT) unless it is ``None``, then the measures.
    """
    keys = list(keys)
    sets = [tuple(s) for s in sets]
    if () not in sets:
        raise ValueError("subtotals always include the grand total ()")
    src = _with_placeholder(df)
    gid = "_gid"
    grouped = src.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(k) for k in keys])
    out = grouped.agg(
        F.grouping_id().cast("int").alias(gid),
        F.count(F.col(ROW_MARK)).alias("_real_rows"),
        *[expr.alias(name) for name, expr in aggs.items()],
    )
    full = (1 << len(keys)) - 1
    out = out.filter((F.col(gid) == full) | (F.col("_real_rows") > 0))
    cols = [F.col(k) for k in keys]
    if grouping_col is not None:
        cols.append(F.col(gid).alias(grouping_col))
    cols.extend(F.col(name) for name in aggs)
    return out.select(*cols)


def rollup(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column], **kw) -> DataFrame:
    return subtotals(df, keys, rollup_sets(keys), aggs, **kw)


def cube(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column], **kw) -> DataFrame:
    return subtotals(df, keys, cube_sets(keys), aggs, **kw)
