"""The listings to offer for each request, near misses included."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.operators.dedupe import requests
from estatelens.plans.sqltext import REQUESTS
from estatelens.plans.star_schema import dim_properties_extended
from estatelens.sources.tables import as_tables

#: Different wishes for one city and type that are answered together, and those compared with the offers at a time.
WISHES_PER_BLOCK, WISHES_AT_ONCE = 20_000, 500
PLACE = ["city", "type"]


def worth_offering(cents: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, most: int) -> np.ndarray:
    """The rows of offers that can be among the best ``most`` of some request, cheapest first.

    If ``most`` others come before an offer by price and id and are at least as large,
    they suit every request at least as well, whatever its budget and surface.
    """
    cheapest: list[tuple[int, int]] = []  # of those at least as large; negated, so the dearest is on top
    kept = []
    order = np.lexsort((numbers, cents, -sizes))
    for row, offer in zip(order.tolist(), zip((-cents[order]).tolist(), (-numbers[order]).tolist(), strict=True), strict=True):
        if len(cheapest) < most:
            heapq.heappush(cheapest, offer)
        elif offer > cheapest[0]:
            heapq.heapreplace(cheapest, offer)
        else:
            continue
        kept.append(row)
    kept = np.array(kept, np.int64)
    return kept[np.lexsort((numbers[kept], cents[kept]))]


def best_offers(wishes: pa.Table, offers: pa.Table, most: int) -> pa.Table:
    """The ``most`` offers that miss each wish's budget and surface by the least, best first."""
    offers = offers.take(worth_offering(*(offers[c].to_numpy() for c in ("cents", "house_size", "property_id")), most))
    cents, sizes = offers["cents"].to_numpy(), offers["house_size"].to_numpy()
    count, chosen, misfits = min(most, len(offers)), [], []
    for start in range(0, len(wishes), WISHES_AT_ONCE):
        some = wishes.slice(start, WISHES_AT_ONCE)
        budget, surface = (some[c].to_numpy().astype(float)[:, None] for c in ("budget", "min_surface"))
        misfit = np.maximum((cents - budget) / budget, 0) + np.maximum((surface - sizes) / surface, 0)
        misfit = np.floor(misfit * 1e6 + 0.5) / 1e6
        best = np.argsort(misfit, axis=1, kind="stable")[:, :count]  # equal ones stay cheapest first
        chosen.append(best.ravel())
        misfits.append(np.take_along_axis(misfit, best, 1).ravel())
    found = wishes.select([*PLACE, "budget", "min_surface"]).take(np.repeat(np.arange(len(wishes)), count))
    for name in ("property_id", "cents", "house_size"):
        found = found.append_column(name, offers[name].take(np.concatenate(chosen)))
    ranks = np.tile(np.arange(1, count + 1, dtype=np.int32), len(wishes))
    return found.append_column("rank", pa.array(ranks)).append_column("misfit", pa.array(np.concatenate(misfits)))


def recommend_listings(spark: SparkSession, source, most: int = 10) -> DataFrame:
    """Per request: the ``most`` available listings of its city and type that come closest to its wishes.

    A listing's misfit is the share by which its price exceeds the budget plus the share by which
    its size falls short of the minimum surface.  Equal ones are ordered by price, then id.
    Requests without a budget and surface above 0, and those that no listing is open to, have no row.

    Of the listings of one size, only the cheapest ``most`` can be recommended, so a city's
    offers shrink to a few for each size before any request meets them.  Requests
    with the same wishes are answered once, and those of a busy city in several blocks.
    """
    t = as_tables(spark, source)
    in_cents = lambda amount: (F.col(amount) * 100).cast("bigint")
    of_size = Window.partitionBy(*PLACE, "house_size").orderBy("cents", "property_id")
    listings = dim_properties_extended(spark, t).where("is_available AND price IS NOT NULL AND house_size IS NOT NULL")
    offers = listings.select(F.col("city_name").alias("city"), F.col("type_name").alias("type"), "property_id", in_cents("price").alias("cents"), "house_size")
    offers = offers.withColumn("place_in_size", F.row_number().over(of_size)).where(F.col("place_in_size") <= most).drop("place_in_size")

    wanted = [*PLACE, "budget", "min_surface"]
    asked = requests(t, "preferred_city", "property_type", "max_budget", "min_surface").where("max_budget > 0 AND min_surface > 0")
    asked = asked.select("request_id", F.col("preferred_city").alias("city"), F.col("property_type").alias("type"), in_cents("max_budget").alias("budget"), "min_surface")
    wishes = asked.select(*wanted).dropna().distinct()
    blocks = wishes.groupBy(*PLACE).agg(F.ceil(F.count(F.lit(1)) / WISHES_PER_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("budget", "min_surface"), F.col("blocks")).cast("int").alias("block")
    wishes = wishes.join(blocks, PLACE).select(*wanted, block)
    offers = offers.join(blocks, PLACE).select(*offers.columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    result = "city string, type string, budget long, min_surface int, property_id long, cents long, house_size int, rank int, misfit double"
    types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
    nothing = pa.schema(list(zip([*wanted, "property_id", "cents", "house_size", "rank", "misfit"], types, strict=True))).empty_table()

    def answer(wishes: pa.Table, offers: pa.Table) -> pa.Table:
        return best_offers(wishes, offers, most) if len(wishes) and len(offers) else nothing

    keys = [*PLACE, "block"]
    found = wishes.groupBy(*keys).cogroup(offers.groupBy(*keys)).applyInArrow(answer, result)
    price = (F.col("cents").cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("price")
    return asked.join(found, wanted).select("request_id", "rank", "property_id", price, "house_size", "misfit")


RECOMMEND_LISTINGS_SQL = f"""
WITH l AS (
  SELECT c.city_name, p.type_name, e.id, e.price, e.house_size
  FROM real_estate e JOIN cities c ON e.city_id = c.id JOIN property_types p ON e.property_type_id = p.id
  WHERE e.is_available AND e.price IS NOT NULL AND e.house_size IS NOT NULL),
m AS (
  SELECT r.request_id, l.*, round(greatest((l.price - r.max_budget) / r.max_budget, 0)
                                  + greatest((r.min_surface - l.house_size) / r.min_surface, 0), 6) AS misfit
  FROM {REQUESTS} r JOIN l ON l.city_name = r.preferred_city AND l.type_name = r.property_type
  WHERE r.max_budget > 0 AND r.min_surface > 0)
SELECT request_id, CAST(row_number() OVER best AS INTEGER) AS rank, id AS property_id, price, house_size, misfit
FROM m WINDOW best AS (PARTITION BY request_id ORDER BY misfit, price, id) QUALIFY rank <= 10
"""
