"""Recommended listings, retention of customers and the price index, on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from estatelens.plans import recommendations
from estatelens.plans.price_index import repeat_price_index
from estatelens.plans.recommendations import recommend_listings
from estatelens.plans.retention import customer_retention
from tests.rows import D, customer, day, request, tables, ts

CITIES = [(1, "Oslo", "A", None), (2, "Oslo", "B", None), (3, "Rome", None, None)]
TYPES = [(1, "House", None)]


def _listing(number, price, size, city=1, available=True):
    return (number, D(price) if price is not None else None, 1, 1, size, None, available, city, 1, 1)


def test_near_misses_follow_what_fits(spark):
    listings = [
        _listing(1, 100, 50), _listing(2, 90, 60, city=2), _listing(3, 90, 50), _listing(4, 110, 50), _listing(5, 100, 40),
        _listing(6, 50, None), _listing(7, None, 50), _listing(8, 10, 99, available=False), _listing(9, 10, 99, city=3),
    ]
    asked = [request(1, budget=100, surface=50), request(1, budget=100, surface=50), request(2, budget=0), request(3, surface=None), request(4, city="Bonn")]
    t = tables(spark, cities=CITIES, property_types=TYPES, real_estate=listings, property_requests=asked)
    found = sorted(map(tuple, recommend_listings(spark, t).collect()))
    assert found == [(1, 1, 2, D(90), 60, 0.0), (1, 2, 3, D(90), 50, 0.0), (1, 3, 1, D(100), 50, 0.0), (1, 4, 4, D(110), 50, 0.1), (1, 5, 5, D(100), 40, 0.2)]
    assert recommend_listings(spark, tables(spark)).count() == 0


def test_recommendations_equal_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "WISHES_PER_BLOCK", 7)
    monkeypatch.setattr(recommendations, "WISHES_AT_ONCE", 3)
    rng = np.random.default_rng(2)
    listings = [_listing(i, int(rng.integers(50, 150)), int(rng.integers(20, 40)), city=int(rng.integers(1, 3))) for i in range(300)]
    asked = [request(i, budget=int(rng.integers(30, 160)), surface=int(rng.integers(10, 60))) for i in range(60)]
    t = tables(spark, cities=CITIES, property_types=TYPES, real_estate=listings, property_requests=asked)
    expected = set()
    for number, _, _, _, budget, surface, *_ in asked:
        misfit = lambda l: round(max(float((l[1] - budget) / budget), 0) + max((surface - l[4]) / surface, 0), 6)
        best = sorted((misfit(l), l[1], l[0]) for l in listings)[:4]
        expected |= {(number, rank, listing, price, m) for rank, (m, price, listing) in enumerate(best, 1)}
    rows = recommend_listings(spark, t, most=4).collect()
    assert {(r.request_id, r.rank, r.property_id, r.price, r.misfit) for r in rows} == expected


def test_retention_counts_each_customer_once_a_month(spark):
    event = lambda who, when: (None, "u", who, "login", ts(when) if when else None, None)
    t = tables(
        spark,
        customers=[customer(1, registered="2024-01-20"), customer(2, registered="2024-01-01"), customer(3, registered="2024-03-01"), customer(4, registered=None)],
        property_requests=[request(1, 1, "2024-01-02"), request(1, 1, "2024-01-02"), request(2, 2, "2023-12-31"), request(3, 4, "2024-01-01"), request(4, 9), request(5, None)],
        site_activity_logs=[event(1, "2024-01-31T23:59"), event(1, "2025-02-01T00:00"), event(2, "2025-02-28T12:00"), event(2, None), event(None, "2024-03-01T00:00")],
    )
    assert sorted(map(tuple, customer_retention(spark, t).collect())) == [("2024-01", "2024-01", 0, 2, 1), ("2024-01", "2025-02", 13, 2, 2)]
    assert customer_retention(spark, tables(spark)).count() == 0


def _change(listing, date, price):
    return (None, "p", listing, day(date) if date else None, D(1), D(price) if price is not None else None, None)


def test_index_explains_all_pairs_best(spark):
    rng = np.random.default_rng(5)
    quarters = [f"{year}-{month:02d}-05" for year in (2023, 2024) for month in (1, 4, 7, 10)]
    prices = {(i, q): int(rng.integers(80, 200)) for i in range(40) for q in range(8) if rng.random() < 0.5}
    changes = [_change(i, quarters[q], price) for (i, q), price in prices.items()]
    # Earlier changes in a quarter and dearer ones on its last day do not count, nor do rows without a price or day.
    changes += [_change(i, quarters[q][:-2] + "04", 1) for i, q in prices] + [_change(i, quarters[q], price + 9) for (i, q), price in prices.items()]
    changes += changes[:9] + [_change(1, None, 5), _change(1, "2030-01-01", 0), _change(None, "2031-01-01", 7), _change(2, "2032-01-01", None)]
    pairs = []
    for i in range(40):
        own = [q for q in range(8) if (i, q) in prices]
        pairs += [(a, b, np.log(prices[i, b] / prices[i, a])) for a, b in zip(own, own[1:])]
    moves = np.zeros((len(pairs), 8))
    for row, (a, b, _) in enumerate(pairs):
        moves[row, a], moves[row, b] = -1, 1
    levels = np.linalg.lstsq(moves[:, 1:], np.array([p[2] for p in pairs]), rcond=None)[0]
    found = sorted(map(tuple, repeat_price_index(spark, tables(spark, property_history=changes)).collect()))
    assert [f[0] for f in found] == [f"{y}-Q{q}" for y in (2023, 2024) for q in (1, 2, 3, 4)]
    assert [f[1] for f in found] == [sum(q in p[:2] for p in pairs) for q in range(8)]
    assert [f[2] for f in found] == pytest.approx([100, *(100 * np.exp(levels))])


def test_unlinked_quarters_have_no_level(spark):
    changes = [_change(1, "2023-01-01", 10), _change(1, "2023-07-01", 20), _change(2, "2023-04-01", 5), _change(2, "2024-01-01", 6), _change(3, "2024-04-01", 6)]
    found = sorted(map(tuple, repeat_price_index(spark, tables(spark, property_history=changes)).collect()))
    assert found == [("2023-Q1", 1, 100.0), ("2023-Q2", 1, None), ("2023-Q3", 1, pytest.approx(200.0)), ("2024-Q1", 1, None), ("2024-Q2", 0, None)]
    assert repeat_price_index(spark, tables(spark)).count() == 0
