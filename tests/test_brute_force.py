"""Jobs without a SQL statement, checked against plain-Python versions of
the same rule computed from the collected rows of small tables, and the
exact mean checked against Python's decimal arithmetic."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelens.functions.measures import rounded_mean
from estatelens.plans import quality
from estatelens.sources.tables import Tables


def _python_key_map(rows_by_table, uuid_col):
    seen = defaultdict(set)
    for rows in rows_by_table:
        for r in rows:
            if r[uuid_col] is not None and r["oracle_id"] is not None:
                seen[r[uuid_col]].add(r["oracle_id"])
    return {u: next(iter(keys)) for u, keys in seen.items() if len(keys) == 1}


def test_bridge_keys_match_a_python_version(spark, folder):
    t = Tables(spark, folder)
    hist, rev, logs = (t.table(n).collect() for n in ("property_history", "property_reviews", "site_activity_logs"))
    listing_map = _python_key_map([hist, rev], "property_id")
    user_map = _python_key_map([logs], "user_id")
    filled = quality.with_bridge_keys(t)
    for name, rows, mapping, uuid_col in (
        ("property_history", hist, listing_map, "property_id"),
        ("property_reviews", rev, listing_map, "property_id"),
        ("site_activity_logs", logs, user_map, "user_id"),
    ):
        want = sorted(
            (repr(r["mongo_id"]), repr(r[uuid_col]),
             r["oracle_id"] if r["oracle_id"] is not None else mapping.get(r[uuid_col]))
            for r in rows
        )
        got = sorted(
            (repr(r["mongo_id"]), repr(r[uuid_col]), r["oracle_id"]) for r in filled.table(name).collect()
        )
        assert got == want, name


def test_ordinal_keys_match_file_positions(spark, folder, scratch_dir):
    path = os.path.join(folder, "market_insights.parquet")
    stored = pq.read_table(path).column("oracle_id").to_pylist()
    agree = all(k is None or k == i + 1 for i, k in enumerate(stored))
    out = os.path.join(scratch_dir, "ordinals")
    summary = quality.attach_ordinal_keys(spark, folder, out_dir=out).first()
    landed = spark.read.parquet(os.path.join(out, "market_insights")).collect()
    if agree:
        assert summary["disagreeing"] == 0
        assert sorted(r["oracle_id"] for r in landed) == list(range(1, len(stored) + 1))
    else:
        assert summary["disagreeing"] > 0
        assert sorted(r["oracle_id"] for r in landed if r["oracle_id"] is not None) == sorted(
            k for k in stored if k is not None
        )


def _python_rounded_mean(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    mean = sum(present, Decimal(0)) / Decimal(len(present))
    sign = -1 if mean < 0 else 1
    return float(sign * abs(mean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), cents), min_size=0, max_size=40))
def test_rounded_mean_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(12,2)")
    got = df.agg(rounded_mean("x").alias("m")).first()["m"]
    assert got == _python_rounded_mean(values)


def _python_rollup(rows):
    """ROLLUP(city, type) of (city, type, budget) rows: count and rounded mean."""
    groups = defaultdict(list)
    for city, ptype, budget in rows:
        groups[(city, ptype, 0)].append(budget)
        groups[(city, None, 1)].append(budget)
        groups[(None, None, 3)].append(budget)
    groups.setdefault((None, None, 3), [])
    return sorted(
        ((c, p, g, len(v), _python_rounded_mean(v)) for (c, p, g), v in groups.items()),
        key=repr,
    )


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "a", " A", None]),
            st.sampled_from(["House", "Studio", None]),
            st.one_of(st.none(), cents),
        ),
        max_size=25,
    )
)
def test_rollup_matches_a_python_version(spark, rows):
    from estatelens.plans import customer_queries as cq
    from tests.rows import request, tables

    reqs = [
        request(i, city=c, ptype=p, budget=b) for i, (c, p, b) in enumerate(rows, start=1)
    ]
    t = tables(spark, property_requests=reqs)
    got = sorted((tuple(r) for r in cq.city_type_rollup(spark, t).collect()), key=repr)
    assert got == _python_rollup(rows)
