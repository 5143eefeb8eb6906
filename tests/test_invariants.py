"""Invariants across reports: subtotals add up, and partitions of the
requests (with and without feedback) cover all of them exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens.operators.dedupe import requests
from estatelens.plans import customer_queries as cq
from estatelens.plans import olap
from estatelens.sources.tables import Tables


def test_rollup_levels_add_up(spark, folder):
    rolled = cq.city_type_rollup(spark, folder)
    by_level = {r["grouping_id"]: r["n"] for r in rolled.groupBy("grouping_id").agg(
        F.sum("total_requests").alias("n")).collect()}
    assert by_level[0] == by_level[1] == by_level[3]
    assert by_level[3] == requests(Tables(spark, folder)).count()


def test_cube_margins_add_up(spark, folder):
    cubed = olap.olap_property_type_city_cube(spark, folder)
    sums = {r["grouping_id"]: r["n"] for r in cubed.groupBy("grouping_id").agg(
        F.sum("total_requests").alias("n")).collect()}
    assert sums[0] == sums[1] == sums[2] == sums[3]


def test_requests_with_and_without_feedback_cover_all(spark, folder):
    t = Tables(spark, folder)
    without = t.property_requests.join(t.request_feedback.select("request_id"), "request_id", "left_anti")
    with_fb = t.property_requests.join(t.request_feedback.select("request_id"), "request_id", "left_semi")
    assert without.select("request_id").distinct().count() + with_fb.select("request_id").distinct().count() == (
        requests(t).count()
    )
    matched = cq.requests_without_feedback(spark, folder).count()
    known = requests(t, "customer_id").join(
        t.customers.select(F.col("id").alias("customer_id")), "customer_id"
    ).join(t.request_feedback.select("request_id"), "request_id", "left_anti").count()
    assert matched == known
