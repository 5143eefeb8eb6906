"""Report semantics on small hand-written inputs: rounding, subtotals on
empty input, NULL ordering in ranks, ties, repeated rows and weights."""

from __future__ import annotations

from estatelens.plans import customer_queries as cq
from estatelens.plans import customer_views as cv
from estatelens.plans import documents as docs
from estatelens.plans import federation as fed
from tests.rows import D, customer, feedback, request, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mean_rounds_half_away_from_zero(spark):
    t = tables(spark, property_requests=[
        request(1, budget="0.01", city="A"), request(2, budget="0.00", city="A"),
        request(3, budget="-0.01", city="B"), request(4, budget="0.00", city="B"),
    ])
    got = dict(rows(cq.budget_by_city(spark, t)))
    assert got == {"A": 0.01, "B": -0.01}


def test_mean_just_below_half_cent_rounds_down(spark):
    # 1.00 spread over 201 requests is 0.004975..., which must give 0.00.
    reqs = [request(1, budget="1.00", city="A")] + [
        request(i, budget="0.00", city="A") for i in range(2, 202)
    ]
    t = tables(spark, property_requests=reqs)
    assert rows(cq.budget_by_city(spark, t)) == [("A", 0.0)]


def test_exact_repeats_count_once(spark):
    t = tables(spark, property_requests=[request(1), request(1), request(2, ptype="Studio")])
    assert sorted(rows(cq.requests_per_type(spark, t))) == [("House", 1), ("Studio", 1)]


def test_rollup_on_empty_input_keeps_grand_total(spark):
    t = tables(spark)
    assert rows(cq.city_type_rollup(spark, t)) == [(None, None, 3, 0, None)]
    assert rows(cq.status_grouping_sets(spark, t)) == [(None, None, 3, 0)]


def test_rollup_keeps_data_nulls_apart_from_subtotals(spark):
    t = tables(spark, property_requests=[request(1, city=None, ptype=None), request(2, city="A")])
    got = sorted(rows(cq.city_type_rollup(spark, t)), key=lambda r: (r[2], str(r[0]), str(r[1])))
    assert got == [
        ("A", "House", 0, 1, 100000.0),
        (None, None, 0, 1, 100000.0),
        ("A", None, 1, 1, 100000.0),
        (None, None, 1, 1, 100000.0),
        (None, None, 3, 2, 100000.0),
    ]


def test_rank_puts_null_budgets_first_and_leaves_gaps(spark):
    t = tables(spark, property_requests=[
        request(1, budget=None), request(2, budget=100), request(3, budget=100),
        request(4, budget=50), request(5, budget=100, city=None),
    ])
    got = {r[0]: r[3] for r in rows(cq.budget_rank_by_city(spark, t))}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 1}


def test_latest_requests_keep_ties_and_skip_null_dates(spark):
    t = tables(
        spark,
        customers=[customer(1, "Ann"), customer(2, "Bob")],
        property_requests=[
            request(1, 1, "2025-01-01"), request(2, 1, "2025-03-01"), request(3, 1, "2025-03-01"),
            request(4, 1, None), request(5, 2, None),
        ],
    )
    got = rows(fed.latest_requests_by_customer(spark, t))
    assert len(got) == 2 and {r[1].isoformat() for r in got} == {"2025-03-01"}


def test_cube_subtotals_average_the_original_ratings(spark):
    t = tables(
        spark,
        customers=[customer(1, city="Oslo")],
        property_requests=[request(1), request(2)],
        request_feedback=[feedback(1, 1, rating=2), feedback(2, 2, rating=5)],
    )
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows(cq.city_rating_cube(spark, t))}
    assert got[("Oslo", None, 1)] == (2, 3.5)
    assert got[(None, 5, 2)] == (1, 5.0)
    assert got[(None, None, 3)] == (2, 3.5)


def test_city_stats_weighs_requests_by_feedback_rows(spark):
    t = tables(
        spark,
        property_requests=[request(1, budget=100), request(2, budget=400)],
        request_feedback=[feedback(1, 1, rating=1), feedback(2, 1, rating=3)],
    )
    assert rows(cv.city_stats(spark, t)) == [("Oslo", 3, 200.0, 2, 2.0)]


def test_threshold_uses_the_unrounded_mean(spark):
    # Ratings 4 x 249 and 5 once: mean 4.004, shown as 4.0 but above 4.
    reqs = [request(i, customer_id=1) for i in range(1, 251)]
    fb = [feedback(i, i, rating=4) for i in range(1, 250)] + [feedback(250, 250, rating=5)]
    t = tables(spark, customers=[customer(1, city="Oslo"), customer(2, city="Rome")],
               property_requests=reqs + [request(300, customer_id=2)],
               request_feedback=fb + [feedback(300, 300, rating=4)])
    assert rows(cq.high_rated_cities(spark, t)) == [("Oslo", 4.0)]


def test_surface_classes_at_their_bounds(spark):
    t = tables(spark, property_requests=[
        request(i, surface=s) for i, s in enumerate([49, 50, 80, 81, None], start=1)
    ])
    got = {(r[1], r[2], r[3]) for r in rows(cv.surface_by_type(spark, t))}
    assert got == {("Mică", 1, 49.0), ("Medie", 2, 65.0), ("Mare", 2, 81.0)}


def test_recency_is_inclusive_and_open_ended(spark):
    t = tables(
        spark,
        customers=[customer(1)],
        property_requests=[
            request(1, date="2025-06-15"), request(2, date="2025-06-14"),
            request(3, date="2026-01-01"), request(4, date=None),
        ],
    )
    got = sorted(r[0] for r in rows(cq.recent_requests(spark, t, as_of="2025-06-30")))
    assert got == [1, 3]


def test_city_lists_merge_namesakes_and_sort_by_code_point(spark):
    t = tables(
        spark,
        customers=[customer(1, "Ann"), customer(2, "Ann"), customer(3, "Bob")],
        property_requests=[
            request(1, 1, city="b"), request(2, 2, city="B"), request(3, 2, city="b"),
            request(4, 3, city=None),
        ],
    )
    got = dict((r[0], (r[1], r[2])) for r in rows(fed.customer_request_summary(spark, t)))
    assert got == {"Ann": (3, "B, b"), "Bob": (1, None)}


def test_brackets_are_half_open(spark):
    hist = [
        ("m1", "p1", 1, None, D(200000), D(200010), "x"),
        ("m2", "p1", 1, None, D(400000), D(399990), "x"),
        ("m3", "p1", 1, None, D(199999.99), None, "x"),
    ]
    t = tables(spark, property_history=hist)
    got = dict(rows(docs.avg_diff_by_bracket(spark, t)))
    assert got == {"Medium": 10.0, "High": -10.0, "Low": None}


def test_type_demand_order(spark):
    t = tables(spark, property_requests=[
        request(1, city="B"), request(2, city="A", ptype="Flat"), request(3, city="A"),
        request(4, city="A"), request(5, city=None),
    ])
    got = rows(cq.type_demand_by_city(spark, t))
    assert [(r[0], r[1]) for r in got] == [("A", "House"), ("A", "Flat"), ("B", "House"), (None, "House")]


def test_top_k_breaks_ties_on_every_column(spark):
    from tests.rows import ts

    logs = [
        ("b", "u1", None, "login", ts("2024-01-02 10:00:00"), "1.1.1.1"),
        ("a", "u2", None, "login", ts("2024-01-02 10:00:00"), "1.1.1.1"),
        (None, "u3", None, "login", ts("2024-01-02 10:00:00"), "1.1.1.1"),
        ("c", "u4", None, "login", ts("2024-01-01 10:00:00"), "1.1.1.1"),
        ("d", "u5", None, "login", None, "1.1.1.1"),
    ]
    t = tables(spark, site_activity_logs=logs)
    got = [r[0] for r in rows(docs.last_actions(spark, t, k=3))]
    assert got == ["a", "b", None]


def test_rating_distribution_puts_null_first(spark):
    reviews = [("m", "p", 1, None, r, "x", "y") for r in (5, None, 0, 6, 5)]
    t = tables(spark, property_reviews=reviews)
    assert rows(docs.rating_distribution(spark, t)) == [(None, 1), (0, 1), (5, 2), (6, 1)]


def test_growth_between_first_and_last_snapshot(spark):
    from tests.rows import ts

    snaps = [
        ("m1", None, "A", D(100), D(50), ts("2024-01-01 00:00:00"), "up"),
        ("m2", None, "A", D(300), D(50), ts("2024-01-01 00:00:00"), "up"),
        ("m3", None, "A", D(300), D(50), ts("2024-06-01 00:00:00"), "up"),
        ("m4", None, "B", D(100), D(50), ts("2024-06-01 00:00:00"), "up"),
    ]
    t = tables(spark, market_insights=snaps)
    assert rows(docs.markets_by_growth(spark, t)) == [("A", 0.5), ("B", 0.0)]


def test_rank_across_budget_bands(spark):
    budgets = [None, None, 250000, 250000, 240000, 99999.99, 10000, 9999.99, 0, -1, -1]
    t = tables(spark, property_requests=[request(i, budget=b) for i, b in enumerate(budgets, 1)])
    got = [r[1] for r in sorted((r[0], r[3]) for r in rows(cq.budget_rank_by_city(spark, t, band_width=10000)))]
    assert got == [1, 1, 3, 3, 5, 6, 7, 8, 9, 10, 10]


def test_sessions_span_hours_and_split_on_long_gaps(spark):
    from estatelens.plans.sessions import session_activity
    from tests.rows import ts

    def ev(user, when):
        return ("m", user, None, "view_property", ts(when), "1.1.1.1")

    # u1: one session 23:40 -> 01:30 next day in 20-minute steps, crossing midnight and hours.
    steps = ["2024-03-01 23:40:00", "2024-03-02 00:00:00", "2024-03-02 00:20:00",
             "2024-03-02 00:50:00", "2024-03-02 01:10:00", "2024-03-02 01:30:00"]
    logs = [ev("u1", s) for s in steps]
    # u2: a gap of exactly 30 minutes continues, 30 minutes and 1 second starts anew; a repeat.
    logs += [ev("u2", "2024-03-05 10:00:00"), ev("u2", "2024-03-05 10:30:00"),
             ev("u2", "2024-03-05 10:30:00"), ev("u2", "2024-03-05 11:00:01")]
    logs.append(("m", "u3", None, "login", None, "x"))
    t = tables(spark, site_activity_logs=logs)
    got = sorted((r[0], r[1].isoformat(), r[2], r[3], r[4]) for r in rows(session_activity(spark, t)))
    assert got == [
        ("u1", "2024-03-01", 1, 6, 6600),
        ("u2", "2024-03-05", 2, 4, 1800),
    ]


def test_affordable_listings_count_within_budget(spark):
    from estatelens.plans.matching import affordable_listings

    cities = [(1, "Oslo", "NO", None), (2, "Rome", "IT", None)]
    types = [(1, "House", None), (2, "Flat", None)]
    # (id, price, beds, baths, size, listed, available, city, type, owner)
    listings = [
        (1, D(9999.99), 1, 1, 50, None, True, 1, 1, 1),
        (2, D(10000), 1, 1, 50, None, True, 1, 1, 1),
        (3, D(10000), 1, 1, 50, None, True, 1, 1, 1),
        (4, D(25000), 1, 1, 50, None, True, 1, 1, 1),
        (5, D(5000), 1, 1, 50, None, False, 1, 1, 1),
        (6, D(5000), 1, 1, 50, None, True, 2, 1, 1),
        (7, D(5000), 1, 1, 50, None, True, 1, 2, 1),
        (8, None, 1, 1, 50, None, True, 1, 1, 1),
    ]
    t = tables(
        spark, cities=cities, property_types=types, real_estate=listings,
        property_requests=[
            request(1, budget=10000), request(2, budget=9999.99), request(3, budget=100000),
            request(4, budget=1), request(5, budget=None), request(6, city=None), request(7, city="Rome"),
            request(8, budget=10000),
        ],
    )
    got = {r[0]: r[4] for r in rows(affordable_listings(spark, t, band_width=10000))}
    assert got == {1: 3, 2: 1, 3: 4, 4: 0, 5: 0, 6: 0, 7: 1, 8: 3}
