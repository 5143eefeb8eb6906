"""How many different customers look for what, over any combination of month, type and city.

Distinct counts of parts do not add up, so each finest group keeps a sketch of its
customers instead.  Sketches can be united in any combination, without reading requests again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.predicates import month_label
from estatelens.operators.subtotals import cube, cube_sets, subtotals
from estatelens.sources.tables import as_tables

KEYS = ["month", "property_type", "preferred_city"]
#: Sketches have 2 to this power registers, for a standard error of 0.8 %.
SKETCH_BITS = 14


def _requested(spark: SparkSession, source) -> DataFrame:
    requests = as_tables(spark, source).property_requests
    return requests.select(month_label("request_date").alias("month"), "property_type", "preferred_city", "customer_id")


def customer_sketches(spark: SparkSession, source) -> DataFrame:
    """One sketch of the requesting customers per month, property type and preferred city, to be stored."""
    return _requested(spark, source).groupBy(KEYS).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def customers_in(sketches: DataFrame, keys: Sequence[str] = KEYS, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Estimated customers for each of the grouping ``sets`` of ``keys``, by default all combinations."""
    number = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return subtotals(sketches, keys, cube_sets(keys) if sets is None else sets, {"customers": F.coalesce(number, F.lit(0.0))})


def distinct_customers_cube(spark: SparkSession, source) -> DataFrame:
    """CUBE(month, property type, preferred city) of different customers, estimated within a few per cent."""
    return customers_in(customer_sketches(spark, source))


def exact_customers_cube(spark: SparkSession, source) -> DataFrame:
    """The same with exact numbers, which takes a look at every customer of each group."""
    return cube(_requested(spark, source).distinct(), KEYS, {"customers": F.count_distinct("customer_id").cast("double")})


EXACT_CUSTOMERS_CUBE_SQL = """
SELECT month, property_type, preferred_city, CAST(GROUPING(month, property_type, preferred_city) AS INTEGER) AS grouping_id,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
FROM (SELECT *, strftime(request_date, '%Y-%m') AS month FROM property_requests)
GROUP BY CUBE (month, property_type, preferred_city)
"""
