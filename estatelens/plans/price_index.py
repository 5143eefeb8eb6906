"""A price index from repeated prices of the same listings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.sources.tables import as_tables


def fit_levels(count: int, start: np.ndarray, end: np.ndarray, pairs: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log levels of ``count`` periods, 0 for the first, with the least squared error over all pairs.

    ``pairs`` pairs lead from period ``start`` to period ``end``, and ``change`` is the sum of their log changes.
    Periods that no chain of pairs links to the first get NaN.
    """
    weights, sums = np.zeros((count, count)), np.zeros(count)
    for a, b, n, total in zip(start, end, pairs, change, strict=True):
        weights[a, b] += n
        weights[b, a] += n
        sums[a] -= total
        sums[b] += total
    linked = np.arange(count) == 0
    while (wider := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = wider
    levels = np.full(count, np.nan)
    levels[0] = 0
    rest = np.flatnonzero(linked)[1:]
    if len(rest):
        system = np.diag(weights.sum(axis=1)) - weights
        levels[rest] = np.linalg.solve(system[np.ix_(rest, rest)], sums[rest])
    return levels


def _index(changes: pd.DataFrame) -> pd.DataFrame:
    quarters = np.sort(changes["quarter"].unique())
    moves = changes.dropna(subset=["before"])
    start, end = np.searchsorted(quarters, moves["before"].astype(int)), np.searchsorted(quarters, moves["quarter"])
    pairs = moves["pairs"].to_numpy()
    levels = 100 * np.exp(fit_levels(len(quarters), start, end, pairs, moves["change"].to_numpy()))
    met = np.bincount(start, pairs, len(quarters)) + np.bincount(end, pairs, len(quarters))
    names = [f"{q // 4:04d}-Q{q % 4 + 1}" for q in quarters]
    return pd.DataFrame({"quarter": names, "pairs": met.astype(int), "level": [None if np.isnan(v) else v for v in levels]})


def repeat_price_index(spark: SparkSession, source) -> DataFrame:
    """The price level of each quarter, 100 for the first, from listings compared only with themselves.

    A listing's price in a quarter is that of its latest change there, the lowest of several on one day.
    Each two successive prices of a listing form a pair, and the levels are those that explain the
    pairs' changes best (least squares of logarithms).  Quarters that no chain of pairs links to
    the first one have a NULL level.

    Spark adds up the pairs by their two quarters.  What is left to solve grows with the
    calendar, not with the listings.
    """
    history = as_tables(spark, source).property_history
    changes = history.where("oracle_id IS NOT NULL AND modification_date IS NOT NULL AND new_price > 0")
    quarter = (F.year("modification_date") * 4 + F.quarter("modification_date") - 1).alias("quarter")
    latest = F.max(F.struct("modification_date", -F.col("new_price")))["col2"]
    prices = changes.groupBy("oracle_id", quarter).agg(F.ln(-latest.cast("double")).alias("price"))
    earlier = Window.partitionBy("oracle_id").orderBy("quarter")
    moves = prices.select("quarter", F.lag("quarter").over(earlier).alias("before"), (F.col("price") - F.lag("price").over(earlier)).alias("change"))
    totals = moves.groupBy("before", "quarter").agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))
    return totals.groupBy().applyInPandas(_index, "quarter string, pairs long, level double")
