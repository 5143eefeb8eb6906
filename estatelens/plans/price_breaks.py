"""The months in which a city's price level shifted.

A city's monthly means are cut into periods so that the squared distances from each period's mean,
plus a penalty for each period, are lowest.  Snapshots are averaged by Spark; what is
left of a city is one number a month.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.predicates import month_label
from estatelens.sources.tables import as_tables

PENALTY = 0.01


def cut_series(values: Sequence[float], penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Start and end of the periods of ``values``, taken relative to their mean.

    Of equally good cuts, one with the fewest periods is taken.
    """
    series = np.asarray(values, float)
    series = series / series.mean() if series.mean() else series
    best, came_from = [(0.0, 0)], [0]
    for end in range(1, len(series) + 1):
        ways = []
        for start in range(end):
            period = series[start:end]
            cost = best[start][0] + float(((period - period.mean()) ** 2).sum()) + penalty
            ways.append((round(cost, 12), best[start][1] + 1, start))
        cost, periods, start = min(ways)
        best.append((cost, periods))
        came_from.append(start)
    cuts, end = [], len(series)
    while end:
        cuts.append((came_from[end], end))
        end = came_from[end]
    return cuts[::-1]


def city_price_breaks(spark: SparkSession, source, penalty: float = PENALTY) -> DataFrame:
    """One row per city and period of steady prices: its first and last month, their number and the level.

    City names are compared without case and outer spaces.  Months without snapshots are
    passed over.  A city whose prices never shifted has one row.
    """
    snapshots = as_tables(spark, source).market_insights.where("city IS NOT NULL AND timestamp IS NOT NULL AND average_price IS NOT NULL")
    monthly = snapshots.groupBy(F.lower(F.trim("city")).alias("city"), month_label("timestamp").alias("month")).agg(F.avg("average_price").cast("double").alias("price"))
    series = monthly.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("month", "price"))).alias("series"))

    def periods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for city, months, prices in zip(frame["city"], frame["months"], frame["prices"], strict=True):
                rows += [(city, months[a], months[b - 1], b - a, float(np.mean(prices[a:b]))) for a, b in cut_series(prices, penalty)]
            yield pd.DataFrame(rows, columns=["city", "first_month", "last_month", "months", "level"])

    columns = series.select("city", F.col("series.month").alias("months"), F.col("series.price").alias("prices"))
    return columns.mapInPandas(periods, "city string, first_month string, last_month string, months int, level double")
