"""Helpers for DataFrame expressions over arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row.

    In a plain projection, the optimizer would merge it into the lambda
    functions that use it and compute it again for every element.
    """
    return rows.select("*", F.explode(F.array(column)).alias(name))
