"""Every past state of the listings, kept from successive full deliveries.

Each state is a row with the day of the first delivery that had it and of the first
that no longer did.  Rows that have ended are stored apart by that day and never touched again,
so a delivery costs as much as the listings that there are, however long their history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.deliveries import current_table, newest_rows, read_ranges, stored_ranges, table_version, write_ranges

FIRST_DAY = dt.date(1970, 1, 1)


def _last_day(spark: SparkSession, path: str) -> dt.date | None:
    """The day of the newest delivery that changed anything."""
    return current_table(spark, path).agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]


def apply_delivery(spark: SparkSession, path: str, listings: DataFrame, day: dt.date, key: str = "id") -> None:
    """Record the full delivery ``listings`` of ``day`` in the history at ``path``.

    Two nulls are the same value.  A listing that comes back starts a new row.  Deliveries are
    applied in the order of their days, and one that was applied before changes nothing.  Rows without a key are left out.
    """
    columns, version = listings.columns, table_version(spark, path)
    delivered = newest_rows(listings.where(F.col(key).isNotNull()), key, columns)
    state, today = F.struct(*columns), F.lit(day)
    ended = []
    if version:
        if (last := _last_day(spark, path)) and day < last:
            return
        ranges = [row for row in stored_ranges(spark, path) if row.stored]
        ended = [row for row in ranges if row.part]
        standing = [row for row in ranges if not row.part]
        before = read_ranges(spark, path, standing) if standing else current_table(spark, path).limit(0)
    else:
        before = delivered.limit(0).withColumns({"valid_from": today, "valid_to": F.lit(None).cast("date")})
    old = before.select(F.col(key).alias("k"), state.alias("old"), "valid_from")
    both = old.join(delivered.select(F.col(key).alias("k"), state.alias("new")), "k", "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    row = lambda which, since, until: F.struct(F.col(which).alias("state"), since.alias("valid_from"), until.cast("date").alias("valid_to"))
    since = F.when(same, F.col("valid_from")).otherwise(today)
    closed = F.when(~same & F.col("old").isNotNull(), row("old", F.col("valid_from"), today))
    standing = F.when(F.col("new").isNotNull(), row("new", since, F.lit(None)))
    rows = both.select(F.explode(F.array_compact(F.array(closed, standing))).alias("row")).select("row.state.*", "row.valid_from", "row.valid_to")
    part = F.coalesce(F.datediff("valid_to", F.lit(FIRST_DAY)), F.lit(0)).cast("bigint")
    write_ranges(rows, path, part, ended, version + 1)


def listing_history(spark: SparkSession, path: str) -> DataFrame:
    """All states of all listings, with ``valid_from`` and ``valid_to``, which is null for those that still stand."""
    return current_table(spark, path)


def listings_on(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The listings as they were on ``day``."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return listing_history(spark, path).where(held).drop("valid_from", "valid_to")
