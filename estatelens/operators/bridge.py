"""The integer bridge key between the document collections and the stores.

A price change or a review refers to a listing by ``oracle_id``
(``real_estate.id``), a site event to a customer.  Some documents arrive
without it, yet carry the same UUID (``property_id`` or ``user_id``) as
other documents that have it.  The key map learns UUID → ``oracle_id``
from every document that has both, keeps only UUIDs that always point to
the same key, and fills the gaps with a join on the UUID.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_map(docs: Iterable[DataFrame], uuid_col: str, extra: DataFrame | None = None) -> DataFrame:
    """Unambiguous UUID → oracle_id pairs seen in ``docs`` (and ``extra``).

    Columns: ``uuid_col``, ``mapped_id``.  A UUID seen with two different
    keys is left out rather than guessed.
    """
    pairs = None
    for df in docs:
        part = df.select(uuid_col, "oracle_id")
        pairs = part if pairs is None else pairs.unionByName(part)
    if extra is not None:
        extra_pairs = extra.select(uuid_col, "oracle_id")
        pairs = extra_pairs if pairs is None else pairs.unionByName(extra_pairs)
    known = pairs.filter(F.col(uuid_col).isNotNull() & F.col("oracle_id").isNotNull())
    per_uuid = known.groupBy(uuid_col).agg(
        F.min("oracle_id").alias("mapped_id"), F.max("oracle_id").alias("_other")
    )
    return per_uuid.filter(F.col("mapped_id") == F.col("_other")).select(uuid_col, "mapped_id")


def fill_key(docs: DataFrame, uuid_col: str, mapping: DataFrame) -> DataFrame:
    """``docs`` with missing ``oracle_id`` filled from ``mapping``.

    Adds ``oracle_id_origin``: ``'stored'``, ``'derived'`` or NULL when the
    key is still unknown.  Column order is kept, the origin comes last.
    """
    # Only rows without a key are shuffled to the mapping.
    missing = docs.filter(F.col("oracle_id").isNull()).join(mapping, uuid_col, "left")
    stored = docs.filter(F.col("oracle_id").isNotNull()).withColumn("mapped_id", F.lit(None).cast("bigint"))
    joined = stored.unionByName(missing)
    origin = (
        F.when(F.col("oracle_id").isNotNull(), F.lit("stored"))
        .when(F.col("mapped_id").isNotNull(), F.lit("derived"))
    )
    cols = [
        F.coalesce(F.col("oracle_id"), F.col("mapped_id")).alias("oracle_id")
        if c == "oracle_id" else F.col(c)
        for c in docs.columns
    ]
    return joined.select(*cols, origin.alias("oracle_id_origin"))


def load_ordinals(df: DataFrame, name: str = "ordinal") -> DataFrame:
    """``df`` (a file scan) with the 1-based position of each row in load order.

    Load order is file path order, then row order inside each file.  Rows
    are counted per file, the per-file offsets come from a running sum over
    the (few) files, and each row adds its ``_metadata.row_index``: the big
    table is never sorted or shuffled, only the file list is.
    """
    files = df.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    positioned = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index")
    )
    joined = positioned.join(offsets, "_file")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_index") + 1).alias(name),
    )
