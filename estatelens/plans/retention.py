"""Whether customers stay: activity in the months after they registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.predicates import month_label
from estatelens.sources.tables import as_tables


def customer_retention(spark: SparkSession, source) -> DataFrame:
    """Per month of registration and later month: how many of the customers made a request or used the site.

    Months in which nobody of a cohort was active have no row.  Activity before the month of
    registration, and that of unknown customers, does not count.

    Activity is reduced to the set of months of each customer on the map side, so neither a
    busy customer nor the size of the log matters to the join.
    """
    t = as_tables(spark, source)
    month = lambda day: F.trunc(F.col(day).cast("date"), "month").alias("active")
    asked = t.property_requests.select(F.col("customer_id").alias("id"), month("request_date"))
    seen = t.site_activity_logs.select(F.col("oracle_id").alias("id"), month("timestamp"))
    months = asked.unionAll(seen).dropna().groupBy("id").agg(F.collect_set("active").alias("months"))

    registered = t.customers.where("id IS NOT NULL AND registration_date IS NOT NULL").groupBy("id").agg(
        F.trunc(F.min("registration_date"), "month").alias("joined")
    )
    sizes = registered.groupBy("joined").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = registered.join(months, "id").select("joined", F.explode("months").alias("active")).where("active >= joined")
    counts = active.groupBy("joined", "active").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "joined").select(
        month_label("joined").alias("cohort"),
        month_label("active").alias("month"),
        F.months_between("active", "joined").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
    )


CUSTOMER_RETENTION_SQL = """
WITH a AS (
  SELECT customer_id AS id, date_trunc('month', request_date) AS m FROM property_requests
  UNION SELECT oracle_id, date_trunc('month', "timestamp") FROM site_activity_logs),
c AS (SELECT DISTINCT id, date_trunc('month', registration_date) AS m FROM customers WHERE registration_date IS NOT NULL),
s AS (SELECT m, count(*) AS n FROM c GROUP BY m)
SELECT strftime(c.m, '%Y-%m') AS cohort, strftime(a.m, '%Y-%m') AS month,
       CAST(datediff('month', c.m, a.m) AS INTEGER) AS months_since, any_value(s.n) AS cohort_size, count(*) AS active_customers
FROM c JOIN a ON a.id = c.id AND a.m >= c.m JOIN s ON s.m = c.m GROUP BY c.m, a.m
"""
