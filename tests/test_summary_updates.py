"""Summaries brought up to date by deliveries equal those made anew."""

from __future__ import annotations

import os

import pytest

from estatelens.plans import olap, summary_updates
from estatelens.sources import deliveries
from tests.compare import normalized
from tests.rows import customer, feedback, request, tables


def made_anew(spark, t):
    """The same rows from the three reports over all requests."""
    rows = []
    for name in ("olap_request_summary", "olap_property_type_city_cube", "olap_feedback_by_city"):
        for row in getattr(olap, name)(spark, t).collect():
            keys = [row[c] for c in row.__fields__[: row.__fields__.index("grouping_id")]]
            mean, count = (row[c] for c in sorted(row.__fields__[len(keys) + 1 :]))
            rows.append((name, *keys, *[None] * (2 - len(keys)), row.grouping_id, count, mean))
    return normalized(rows)


@pytest.fixture()
def stores(spark):
    people = [customer(1), customer(2, city=None), customer(3, city="Bergen", country=None)]
    answers = [feedback(1, 1, 5), feedback(2, 1, None), feedback(3, 2, 2), feedback(3, 2, 2), feedback(4, 9, 1)]
    before = [request(1), request(1), request(2, 2, budget=None), request(3, 3, budget=-1), request(4, None), request(5, 77), request(6, 3, ptype=None, budget=10)]
    delivery = [request(1, 3, budget=7, city="Rome"), request(1, 3, budget=7, city="Rome"), request(3, 3, budget=0), request(6, 3, budget=None), request(9, 1, city=None)]
    after = [row for row in before if row[0] not in {new[0] for new in delivery}] + delivery
    frame = lambda rows: tables(spark, customers=people, property_requests=rows, request_feedback=answers)
    return frame(before), frame(delivery), frame(after)


def test_updates_equal_a_rebuild_however_often_applied(spark, stores, scratch_dir):
    before, delivery, after = stores
    summary_updates.start_request_summaries(spark, before.property_requests, before, scratch_dir)
    assert normalized(summary_updates.request_summaries(spark, scratch_dir).collect()) == made_anew(spark, before)
    for _ in range(2):
        summary_updates.update_request_summaries(spark, delivery.property_requests, before, scratch_dir)
        assert normalized(summary_updates.request_summaries(spark, scratch_dir).collect()) == made_anew(spark, after)


def test_a_stop_before_the_requests_are_merged_does_no_harm(spark, stores, scratch_dir, monkeypatch):
    before, delivery, after = stores
    summary_updates.start_request_summaries(spark, before.property_requests, before, scratch_dir)
    with monkeypatch.context() as patched:
        patched.setattr(summary_updates, "merge_delivery", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            summary_updates.update_request_summaries(spark, delivery.property_requests, before, scratch_dir)
    assert normalized(summary_updates.request_summaries(spark, scratch_dir).collect()) == made_anew(spark, before)
    summary_updates.update_request_summaries(spark, delivery.property_requests, before, scratch_dir)
    assert normalized(summary_updates.request_summaries(spark, scratch_dir).collect()) == made_anew(spark, after)


def test_no_requests_at_all(spark, scratch_dir):
    none = tables(spark)
    summary_updates.start_request_summaries(spark, none.property_requests, none, scratch_dir)
    summary_updates.update_request_summaries(spark, none.property_requests, none, scratch_dir)
    assert normalized(summary_updates.request_summaries(spark, scratch_dir).collect()) == made_anew(spark, none)


def test_a_delivery_rewrites_only_the_ranges_it_meets(spark, scratch_dir):
    table = spark.range(-5, 95).selectExpr("id", "'old' AS name")
    deliveries.replace_table(table, scratch_dir, "id", range_keys=10)
    changed = spark.createDataFrame([(3, "new"), (41, "new"), (205, "added")], "id long, name string")
    merged = {row.id: row.name for row in deliveries.merge_delivery(spark, scratch_dir, changed, "id").collect()}
    assert merged == {i: "old" for i in range(-5, 95)} | {3: "new", 41: "new", 205: "added"}
    written = sorted(name for name in os.listdir(os.path.join(scratch_dir, "version-2")) if name.startswith("part="))
    assert written == ["part=0", "part=20", "part=4"]
