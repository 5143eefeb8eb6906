"""Latest-per-key and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the maximum of their ``key``; ties kept.

    Written as an aggregate joined back on ``(key, order_col)`` rather than
    a window over ``key``: the maximum is computed with a partial aggregate,
    and the join hashes on both columns, so a key with a third of all rows
    is still spread over many tasks.  NULL values of ``order_col`` never
    qualify, and NULL keys drop out.
    """
    latest = df.groupBy(key).agg(F.max(order_col).alias(order_col))
    return df.join(latest, on=[key, order_col], how="inner")


def tie_break(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Every column of ``df`` ascending with NULLs last, for a total order."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, ordered, when ``k`` is None).

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a global sort.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
