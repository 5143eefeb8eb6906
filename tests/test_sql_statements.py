"""Every report that has a plain-SQL statement returns the same rows as it.

The statements run in DuckDB over the same Parquet tables; rows are compared
as multisets, doubles to ten significant digits.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows

MODULES = [
    "estatelens.plans.customer_queries",
    "estatelens.plans.customer_views",
    "estatelens.plans.federation",
    "estatelens.plans.star_schema",
    "estatelens.plans.olap",
    "estatelens.plans.documents",
    "estatelens.plans.market_trends",
    "estatelens.plans.matching",
    "estatelens.plans.recommendations",
    "estatelens.plans.retention",
    "estatelens.plans.valuation",
    "estatelens.plans.sessions",
    "estatelens.plans.reviews",
    "estatelens.plans.review_search",
    "estatelens.plans.demand",
    "estatelens.plans.price_breaks",
    "estatelens.plans.source_views",
]


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for name, value in inspect.getmembers(mod):
            if name.endswith("_SQL") and isinstance(value, str):
                yield pytest.param(getattr(mod, name[:-4].lower()), value, id=name[:-4].lower())


@pytest.mark.parametrize("report, sql", list(_pairs()))
def test_report_matches_sql(spark, folder, report, sql):
    assert_same_rows(report(spark, folder), sql, folder)
