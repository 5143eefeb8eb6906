"""Reviews next to what is known of their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.as_of import with_state_on
from estatelens.sources.tables import as_tables


def reviews_with_price(spark: SparkSession, source) -> DataFrame:
    """Each review with the price that the listing had on its day, and since when.

    The latest recorded price change up to the day of the review counts; of several on
    one day, the lowest price.
    """
    t = as_tables(spark, source)
    changes = t.property_history.where("oracle_id IS NOT NULL AND modification_date IS NOT NULL AND new_price IS NOT NULL")
    prices = changes.groupBy("oracle_id", "modification_date").agg(F.min("new_price").alias("price_at_review"))
    reviews = t.property_reviews.select("mongo_id", "oracle_id", "review_date", "rating")
    found = with_state_on(reviews, "oracle_id", "review_date", prices, "modification_date", "price_at_review")
    return found.select(
        "mongo_id", F.col("oracle_id").alias("property_id"), "review_date", "rating", "price_at_review", F.col("modification_date").alias("price_since")
    )


REVIEWS_WITH_PRICE_SQL = """
SELECT v.mongo_id, v.oracle_id AS property_id, v.review_date, v.rating, p.price AS price_at_review, p.modification_date AS price_since
FROM property_reviews v ASOF LEFT JOIN (
  SELECT oracle_id, modification_date, min(new_price) AS price FROM property_history
  WHERE modification_date IS NOT NULL AND new_price IS NOT NULL GROUP BY ALL) p
ON v.oracle_id = p.oracle_id AND v.review_date >= p.modification_date
"""
