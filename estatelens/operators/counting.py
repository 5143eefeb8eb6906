"""Counting rows below a bound without pairing rows and bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_at_most(points: DataFrame, probes: DataFrame, keys: list[str], value: str, band_width: int) -> DataFrame:
    """For each probe, the number of points of its group valued at most its own value.

    ``points`` has ``keys``, ``value`` and ``n``, the number of rows that share
    them; ``probes`` has distinct ``keys`` and ``value``.  Returns ``probes``
    with ``n``.  Values fall into bands of ``band_width``.  A probe's count is
    the points of lower bands (a running sum over the group's bands) plus
    those of its own band up to its value (a running sum over the band's
    distinct values, points first on ties).  Every window partition is bounded
    by the bands of a group or the distinct values of a band, however many
    rows a group has.  NULL keys or values match nothing and are left out.
    """
    wanted = [*keys, value]
    band = F.floor(F.col(value) / band_width).cast("bigint").alias("band")
    points = points.select(*wanted, band, "n").dropna(subset=wanted)
    probes = probes.select(*wanted, band).dropna(subset=wanted)

    group = [*keys, "band"]
    totals = points.select(*group, "n").unionByName(
        probes.select(*group, F.lit(0).cast("bigint").alias("n"))
    ).groupBy(*group).agg(F.sum("n").alias("n"))
    lower = Window.partitionBy(*keys).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    below = totals.select(*group, F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"))

    marked = points.select(*group, value, F.lit(0).alias("kind"), "n").unionByName(
        probes.select(*group, value, F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("n"))
    )
    upto = Window.partitionBy(*group).orderBy(value, "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = marked.withColumn("within", F.sum("n").over(upto)).filter(F.col("kind") == 1)
    return within.join(below, group).select(
        *wanted, (F.col("below") + F.col("within")).cast("bigint").alias("n")
    )
