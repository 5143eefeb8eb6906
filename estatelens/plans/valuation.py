"""What listings are worth: city price levels over time, and each listing against comparable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.measures import row_ratio
from estatelens.functions.predicates import month_label
from estatelens.plans.sqltext import rmean
from estatelens.sources.tables import as_tables


def city_price_trend(spark: SparkSession, source) -> DataFrame:
    """Per city and month with a price change: listings priced so far, and their mean price at the month's end.

    A listing's price is that of its latest change up to the month's end (the
    lowest, if several share that date) and holds until its next change.  Each
    listing gives, for every month in which it changed, the difference to its
    price before; running sums of those per city are the level.  No listing
    is repeated for the months between its changes.
    """
    t = as_tables(spark, source)
    daily = t.property_history.select(
        F.col("oracle_id").alias("id"), "modification_date", "new_price"
    ).dropna().groupBy("id", "modification_date").agg(F.min("new_price").alias("price"))
    in_order = Window.partitionBy("id").orderBy("modification_date")
    closing = (
        daily.withColumn("month", month_label("modification_date"))
        .withColumn("next_month", F.lead("month").over(in_order))
        .filter("next_month IS NULL OR next_month <> month")
    )
    before = F.lag("price").over(in_order)
    steps = closing.select(
        "id",
        "month",
        before.isNull().cast("int").alias("started"),
        (F.col("price") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    cities = t.cities.select(F.col("id").alias("city_id"), "city_name")
    monthly = (
        steps.join(t.real_estate.select("id", "city_id"), "id")
        .join(cities, "city_id")
        .groupBy("city_id", "city_name", "month")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("city_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = monthly.select(
        "city_id",
        "city_name",
        "month",
        F.sum("started").over(so_far).alias("listings"),
        F.sum("change").over(so_far).alias("total"),
    )
    return level.select("city_id", "city_name", "month", "listings", row_ratio("total", "listings").alias("avg_price"))


CITY_PRICE_TREND_SQL = f"""
WITH h AS (
  SELECT e.city_id, c.city_name, e.id, h.modification_date AS d, h.new_price AS price,
         strftime(h.modification_date, '%Y-%m') AS month
  FROM property_history h JOIN real_estate e ON h.oracle_id = e.id JOIN cities c ON e.city_id = c.id
  WHERE h.modification_date IS NOT NULL AND h.new_price IS NOT NULL),
m AS (SELECT DISTINCT city_id, city_name, month FROM h),
f AS (
  SELECT m.city_id, m.city_name, m.month, h.id, first(h.price ORDER BY h.d DESC, h.price) AS price
  FROM m JOIN h ON h.city_id = m.city_id AND h.month <= m.month GROUP BY ALL)
SELECT city_id, city_name, month, count(*) AS listings, {rmean('price')} AS avg_price
FROM f GROUP BY city_id, city_name, month
"""


def listing_valuation(spark: SparkSession, source) -> DataFrame:
    """Each listing's price against an estimate from the listings of its city and type.

    The estimate is the exact median price per square metre of those listings,
    itself included, times the listing's size.  Listings without price, city
    or type, or without a size above 0, are left out.  To find a median, prices
    per square metre are counted in bands of one unit; only the band that
    holds the middle is sorted, by its distinct values, so a city with a large
    share of all listings is never sorted whole.
    """
    t = as_tables(spark, source)
    place = ["city_id", "property_type_id"]
    listings = t.real_estate.select("id", "price", "house_size", *place).dropna().filter("house_size > 0")
    listings = listings.withColumn("per_m2", F.col("price").cast("double") / F.col("house_size"))
    values = listings.groupBy(*place, "per_m2").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("band", F.floor("per_m2"))

    by_band = Window.partitionBy(*place).orderBy("band")
    so_far = [Window.unboundedPreceding, Window.currentRow]
    bands = values.groupBy(*place, "band").agg(F.sum("n").alias("band_n")).select(
        *place,
        "band",
        "band_n",
        F.sum("band_n").over(by_band.rowsBetween(*so_far)).alias("band_end"),
        F.sum("band_n").over(by_band.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("comparables"),
    )

    def holds_middle(end: str, n: str) -> str:
        """Whether one of the middle places lies among the ``n`` places up to ``end``."""
        return f"{end} >= (comparables + 1) DIV 2 AND {end} - {n} < (comparables + 2) DIV 2"

    upto = Window.partitionBy(*place, "band").orderBy("per_m2").rowsBetween(*so_far)
    middle = values.join(bands.filter(holds_middle("band_end", "band_n")), [*place, "band"]).withColumn(
        "end", F.col("band_end") - F.col("band_n") + F.sum("n").over(upto)
    ).filter(holds_middle("end", "n"))
    medians = middle.groupBy(*place, "comparables").agg(
        ((F.min("per_m2") + F.max("per_m2")) / 2).alias("median_price_per_m2")
    )
    estimate = F.col("median_price_per_m2") * F.col("house_size")
    return listings.join(medians, place).select(
        F.col("id").alias("property_id"),
        "price",
        "comparables",
        "median_price_per_m2",
        estimate.alias("estimated_price"),
        F.try_divide(F.col("price").cast("double"), estimate).alias("price_ratio"),
    )


LISTING_VALUATION_SQL = """
WITH l AS (
  SELECT id, price, house_size, city_id, property_type_id, CAST(price AS DOUBLE) / house_size AS per_m2
  FROM real_estate
  WHERE price IS NOT NULL AND city_id IS NOT NULL AND property_type_id IS NOT NULL AND house_size > 0),
m AS (
  SELECT city_id, property_type_id, count(*) AS comparables, median(per_m2) AS median_price_per_m2
  FROM l GROUP BY city_id, property_type_id)
SELECT l.id AS property_id, l.price, m.comparables, m.median_price_per_m2,
       m.median_price_per_m2 * l.house_size AS estimated_price,
       CAST(l.price AS DOUBLE) / NULLIF(m.median_price_per_m2 * l.house_size, 0) AS price_ratio
FROM l JOIN m USING (city_id, property_type_id)
"""
