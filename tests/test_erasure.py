"""Erasure of customers from all landed tables, on small made-up rows."""

from __future__ import annotations

import os

import pytest

from estatelens.sources import erasure
from estatelens.sources.deliveries import current_table
from tests.rows import customer, feedback, request, tables, ts


def _event(user, customer_id):
    return (None, user, customer_id, "login", ts("2025-01-01T00:00"), None)


def _landed(spark, folder):
    read = lambda name, *cols: sorted((tuple(r) for r in current_table(spark, os.path.join(folder, name)).select(*cols).collect()), key=repr)
    return [read("customers", "id"), read("property_requests", "request_id"), read("request_feedback", "id"), read("site_activity_logs", "user_id", "oracle_id")]


@pytest.fixture()
def landed(spark, scratch_dir):
    t = tables(
        spark,
        customers=[customer(1), customer(2), customer(3_000_000)],
        property_requests=[request(1, 1), request(1, 1), request(2, 2), request(3, None), request(4, 99), request(5_000_000, 1)],
        request_feedback=[feedback(1, 1), feedback(2, 2), feedback(3, None), feedback(4, 77), feedback(5, 5_000_000), feedback(5, 5_000_000)],
        # User "a" is customer 1 and was also seen without a customer and as customer 2.
        site_activity_logs=[_event("a", 1), _event("a", None), _event("a", 2), _event("b", 2), _event("c", None), _event("c", None)],
    )
    erasure.land_customer_tables(t, scratch_dir)
    return scratch_dir


LEFT = [[(2,), (3_000_000,)], [(2,), (3,), (4,)], [(2,), (3,), (4,)], [("b", 2), ("c", None), ("c", None)]]


def test_everything_about_a_customer_goes(spark, landed):
    asked = spark.createDataFrame([(1,), (1,), (None,), (12345,)], "id long")
    counts = {tuple(r) for r in erasure.erase_customers(spark, landed, asked).collect()}
    assert counts == {("customers", 1, 2), ("property_requests", 3, 3), ("request_feedback", 3, 3), ("site_activity_logs", 3, 3)}
    assert _landed(spark, landed) == LEFT
    again = erasure.erase_customers(spark, landed, asked).collect()
    assert [r.rows_removed for r in again] == [0, 0, 0, 0]
    assert _landed(spark, landed) == LEFT


def test_leftover_folders_hold_the_erased_rows(spark, landed):
    assert erasure.leftover_folders(spark, landed) == []
    erasure.erase_customers(spark, landed, spark.createDataFrame([(1,)], "id long"))
    left = erasure.leftover_folders(spark, landed)
    assert left and all(os.path.isdir(folder) for folder in left)
    held = [folder for folder in left if "customers" in folder]
    assert 1 in {r.id for r in spark.read.parquet(*held).collect()}
    # The range of customer 3,000,000 was not touched.
    assert not any("customers" in folder and "part=3" in folder for folder in left)


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_erasure_is_finished_by_the_next(spark, landed, monkeypatch, writes):
    done, real = [], {name: getattr(erasure, name) for name in ("remove_keys", "replace_table")}

    def stopping(name):
        def write(*args):
            if len(done) == writes:
                raise RuntimeError("stopped")
            done.append(name)
            return real[name](*args)
        return write

    asked = spark.createDataFrame([(1,)], "id long")
    with monkeypatch.context() as patch:
        for name in real:
            patch.setattr(erasure, name, stopping(name))
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_customers(spark, landed, asked)
    erasure.erase_customers(spark, landed, asked)
    assert _landed(spark, landed) == LEFT


def test_nobody_to_erase_and_empty_tables(spark, landed, scratch_dir):
    before = _landed(spark, landed)
    nobody = spark.createDataFrame([], "id long")
    assert sum(r.rows_removed for r in erasure.erase_customers(spark, landed, nobody).collect()) == 0
    assert _landed(spark, landed) == before
    empty = os.path.join(scratch_dir, "empty")
    erasure.land_customer_tables(tables(spark), empty)
    counts = erasure.erase_customers(spark, empty, spark.createDataFrame([(1,)], "id long")).collect()
    assert {(r.rows_removed, r.rows_kept) for r in counts} == {(0, 0)}
