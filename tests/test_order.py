"""Sorted reports return their rows in the order of their plain-SQL statement."""

from __future__ import annotations

import pytest

from estatelens.plans import customer_queries, customer_views, documents, federation, olap
from tests.compare import duckdb_over, norm

#: The columns that each report is sorted by.  Rows that tie in them may swap.
SORTED = [
    (documents, "count_by_reason", ["count"]),
    (documents, "top_price_increases", ["mongo_id", "property_id"]),
    (documents, "avg_price_by_city", ["avg_price"]),
    (documents, "markets_by_listings", ["listings", "city"]),
    (documents, "markets_by_growth", ["growth", "city"]),
    (documents, "avg_rating_per_property", ["avg_rating"]),
    (documents, "rating_distribution", ["rating"]),
    (documents, "activity_by_day", ["day"]),
    (documents, "most_active_users", ["actions", "user_id"]),
    (documents, "recent_logins", ["timestamp"]),
    (customer_queries, "type_demand_by_city", ["preferred_city", "total_requests"]),
    (customer_views, "top_cities_by_requests", ["total_requests"]),
    (federation, "property_price_evolution", ["property_id", "modification_date"]),
    (olap, "olap_monthly_city_reviews", ["city_name", "review_month"]),
]


@pytest.mark.parametrize("module, name, columns", SORTED, ids=[name for _, name, _ in SORTED])
def test_rows_come_in_order(spark, folder, module, name, columns):
    got = getattr(module, name)(spark, folder).select(*columns).collect()
    with duckdb_over(folder) as con:
        result = con.execute(getattr(module, f"{name.upper()}_SQL"))
        places = [[d[0] for d in result.description].index(c) for c in columns]
        want = [tuple(norm(row[p]) for p in places) for row in result.fetchall()]
    assert [tuple(map(norm, row)) for row in got] == want
