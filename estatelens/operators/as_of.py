"""The state that held on a given day, from a list of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_state_on(rows: DataFrame, key: str, day: str, changes: DataFrame, changed: str, *values: str) -> DataFrame:
    """``rows`` with the ``changed`` day and ``values`` of the latest change of their ``key`` up to ``day``.

    ``changes`` has the columns ``key``, ``changed`` and ``values``, with one row for each key
    and day.  Rows with a null key or day, and those before any change of their key, get nulls.

    Only distinct days enter the search, so a key has few rows in it however often it
    occurs.  The rows then look up their day in a plain join, which Spark can split for a hot key.
    """
    change = F.struct(F.col(changed), *values)
    known = changes.where(F.col(key).isNotNull() & F.col(changed).isNotNull()).select(key, F.col(changed).alias(day), change.alias("change"), F.lit(False).alias("asked"))
    asked = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    both = known.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # The frame takes in all rows of the day itself.
    latest = F.last("change", ignorenulls=True).over(Window.partitionBy(key).orderBy(day))
    found = both.withColumn("change", latest).where("asked").select(key, day, "change.*")
    return rows.join(found, [key, day], "left")
