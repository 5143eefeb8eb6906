"""Histories of listings, price shifts of cities and distinct customers, on small rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from estatelens.plans import demand, listing_history
from estatelens.plans.price_breaks import city_price_breaks, cut_series
from tests.rows import D, day, tables, ts


def test_history_follows_deliveries(spark, scratch_dir):
    deliveries = [
        ("2025-01-01", [(1, "a"), (2, None), (3, "c"), (3, "c"), (None, "x")]),
        ("2025-02-01", [(1, "a"), (2, "b"), (4, "d")]),
        ("2025-03-01", []),
        ("2025-04-01", [(1, "a"), (2, None)]),
    ]
    frame = lambda rows: spark.createDataFrame(rows, "id long, name string")
    for since, rows in deliveries:
        for _ in range(2):  # the second time changes nothing
            listing_history.apply_delivery(spark, scratch_dir, frame(rows), day(since))
    listing_history.apply_delivery(spark, scratch_dir, frame(deliveries[0][1]), day(deliveries[0][0]))
    month = lambda date: date and date.month
    found = {(r.id, r.name, month(r.valid_from), month(r.valid_to)) for r in listing_history.listing_history(spark, scratch_dir).collect()}
    assert found == {(1, "a", 1, 3), (1, "a", 4, None), (2, None, 1, 2), (2, "b", 2, 3), (2, None, 4, None), (3, "c", 1, 2), (4, "d", 2, 3)}
    for date, rows in {"2024-12-31": [], "2025-02-28": deliveries[1][1], "2025-03-05": [], "2026-01-01": deliveries[3][1]}.items():
        assert {tuple(r) for r in listing_history.listings_on(spark, scratch_dir, day(date)).collect()} == set(rows)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for _ in range(60):
        values = rng.choice([1.0, 1.3, 2.0], rng.integers(1, 9)) + rng.normal(0, 0.05, 1)
        series, ways = values / values.mean(), []
        for count in range(len(values)):
            for cuts in combinations(range(1, len(values)), count):
                periods = list(zip([0, *cuts], [*cuts, len(values)], strict=True))
                ways.append((round(sum(series[a:b].var() * (b - a) + 0.01 for a, b in periods), 9), len(periods)))
        found = cut_series(values)
        assert (round(sum(series[a:b].var() * (b - a) + 0.01 for a, b in found), 9), len(found)) == min(ways)


def test_planted_shifts_are_found(spark):
    # Made-up snapshots: one city shifts twice, one stays level, one has a single month.
    rows = [(None, None, city, D(price), None, ts(f"2024-{month:02d}-{d:02d}T00:00"), None)
            for month in range(1, 13) if month != 6 for d in (1, 9)
            for city, price in ((" Oslo" if d > 1 else "OSLO", 100 if month < 5 else 150 if month < 9 else 90), ("Rome", 70 + d))]
    rows += [(None, None, "Bonn", D(5), None, ts("2024-02-01T00:00"), None), (None, None, None, D(5), None, ts("2024-02-01T00:00"), None)]
    found = sorted(map(tuple, city_price_breaks(spark, tables(spark, market_insights=rows)).collect()))
    assert found == [
        ("bonn", "2024-02", "2024-02", 1, 5.0),
        ("oslo", "2024-01", "2024-04", 4, 100.0), ("oslo", "2024-05", "2024-08", 3, 150.0), ("oslo", "2024-09", "2024-12", 4, 90.0),
        ("rome", "2024-01", "2024-12", 11, 75.0),
    ]
    assert city_price_breaks(spark, tables(spark)).count() == 0


def test_estimates_stay_close_to_exact_numbers(spark, folder):
    key = lambda r: (r.month, r.property_type, r.preferred_city, r.grouping_id)
    exact = {key(r): r.customers for r in demand.exact_customers_cube(spark, folder).collect()}
    found = {key(r): r.customers for r in demand.distinct_customers_cube(spark, folder).collect()}
    assert found == {k: pytest.approx(n, rel=0.05) for k, n in exact.items()}
    nobody = demand.distinct_customers_cube(spark, tables(spark)).collect()
    assert [tuple(r) for r in nobody] == [(None, None, None, 7, 0.0)]
