"""Range-partitioned reads from a relational source over JDBC.

The listing store lives in a relational database.  Each table is read in
``num_partitions`` parallel ranges of its integer key: Spark issues one
query per range (``WHERE id >= a AND id < b``; NULL keys go to the first
range), so no row is read twice or missed and each executor pulls its own
slice.  The key bounds come from one aggregate query pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.schemas import TABLE_SCHEMAS


#: Keys that one query reads.
KEYS_PER_RANGE = 1_000_000


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]
) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["lo"] if row else None, row["hi"] if row else None)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column: str = "id",
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in parallel key ranges and cast it to its fixed schema.

    ``properties`` carries the driver class and credentials; they come from
    the caller, never from code.  Without ``num_partitions``, a range holds
    KEYS_PER_RANGE keys, so the number of ranges follows the table's size.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = key_bounds(spark, url, table, column, props)
    if num_partitions is None and lo is not None:
        num_partitions = max(8, -(-(int(hi) - int(lo) + 1) // KEYS_PER_RANGE))
    if lo is None or hi is None or num_partitions <= 1:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    return conform(df, table)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of table ``name`` (case-insensitively) with their types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]
    )
