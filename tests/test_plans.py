"""Physical plans keep the properties the reports are designed for: no
Python in any report, pruned scans with pushed filters, partial aggregates
under every shuffle of an aggregation, and no window over a whole table."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from estatelens.plans.catalog import REPORTS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf_folder():
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_stays_on_the_jvm(spark, sf_folder, name):
    text = plan_text(REPORTS[name](spark, sf_folder))
    assert not re.search(r"EvalPython|InPandas|PythonUDF", text), name
    # Every window is partitioned by a key: none gathers a table in one task.
    for args in re.findall(r"\) Window\nInput \[\d+\]: .*\nArguments: (.*)", text):
        partition_keys = re.match(r"\[.*\], \[(.*?)\], \[", args)
        assert partition_keys and partition_keys.group(1), (name, args)


def test_scan_reads_only_the_needed_columns(spark, sf_folder):
    from estatelens.plans import customer_queries as cq

    text = plan_text(cq.budget_by_city(spark, sf_folder))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<request_id:bigint,max_budget:decimal(12,2),preferred_city:string>"]


def test_filters_reach_the_scan(spark, sf_folder):
    from estatelens.plans import documents as docs

    text = plan_text(docs.changes_for_reason(spark, sf_folder))
    assert re.search(r"PushedFilters: \[IsNotNull\(reason\), EqualTo\(reason,renovation\)\]", text)


def test_aggregations_combine_before_the_shuffle(spark, sf_folder):
    from estatelens.plans import olap

    text = plan_text(olap.olap_user_activity_summary(spark, sf_folder))
    assert "partial_count" in text


def test_request_feedback_dedupe_reuses_the_join_partitioning(spark, sf_folder):
    from estatelens.plans import customer_views as cv

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(cv.fact_requests_feedback(spark, sf_folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # One shuffle of each side by request_id; the dedupe and the per-request
    # aggregate run on that partitioning without shuffling again.
    assert len(re.findall(r"\n\(\d+\) Exchange", text)) == 2
    assert "SortMergeJoin" in text
