"""Reports stay whole and exact when one key holds a third of the rows.

The sf0.001 tables are copied with a third of the requests moved to one
customer and one preferred city, a third of the price changes and reviews
moved to one listing, and a third of the site events moved to one user;
reports are then compared with their SQL statements on the skewed copy.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from estatelens.plans import customer_queries as cq
from estatelens.plans import customer_views as cv
from estatelens.plans import documents as docs
from estatelens.plans import federation as fed
from estatelens.plans import matching
from estatelens.plans import olap
from estatelens.plans import reviews
from estatelens.plans import sessions
from estatelens.plans import valuation
from estatelens.sources.schemas import TABLE_SCHEMAS
from estatelens.sources.tables import Tables, table_path
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    t = Tables(spark, src)
    hot_customer = t.customers.agg(F.min("id")).first()[0]
    hot_listing = t.real_estate.agg(F.min("id")).first()[0]
    third = F.abs(F.xxhash64(*[F.col(c) for c in ("mongo_id", "timestamp")])) % 3 == 0
    changed = {
        "property_requests": t.property_requests.withColumn(
            "customer_id", F.when(F.col("request_id") % 3 == 0, F.lit(hot_customer)).otherwise(F.col("customer_id"))
        ).withColumn(
            "preferred_city", F.when(F.col("request_id") % 3 == 0, F.lit("Hot City")).otherwise(F.col("preferred_city"))
        ),
        "property_history": t.property_history.withColumn(
            "oracle_id", F.when(F.abs(F.xxhash64("mongo_id", "reason")) % 3 == 0, F.lit(hot_listing)).otherwise(F.col("oracle_id"))
        ),
        "property_reviews": t.property_reviews.withColumn(
            "oracle_id", F.when(F.abs(F.xxhash64("mongo_id", "reviewer")) % 3 == 0, F.lit(hot_listing)).otherwise(F.col("oracle_id"))
        ),
        "site_activity_logs": t.site_activity_logs.withColumn(
            "user_id", F.when(third, F.lit("hot-user")).otherwise(F.col("user_id"))
        ).withColumn("oracle_id", F.when(third, F.lit(hot_customer)).otherwise(F.col("oracle_id"))),
    }
    for name in TABLE_SCHEMAS:
        if name in changed:
            changed[name].coalesce(1).write.mode("overwrite").parquet(table_path(out, name) + ".d")
            part = [f for f in os.listdir(table_path(out, name) + ".d") if f.endswith(".parquet")][0]
            shutil.copy(os.path.join(table_path(out, name) + ".d", part), table_path(out, name))
        else:
            shutil.copy(table_path(src, name), table_path(out, name))
    return out


REPORTS = [
    (reviews.reviews_with_price, reviews.REVIEWS_WITH_PRICE_SQL),
    (cq.budget_rank_by_city, cq.BUDGET_RANK_BY_CITY_SQL),
    (cq.city_rating_cube, cq.CITY_RATING_CUBE_SQL),
    (cq.rating_by_customer_city, cq.RATING_BY_CUSTOMER_CITY_SQL),
    (cv.dim_city_requests, cv.DIM_CITY_REQUESTS_SQL),
    (cv.consolidated_customers_requests, cv.CONSOLIDATED_CUSTOMERS_REQUESTS_SQL),
    (fed.latest_requests_by_customer, fed.LATEST_REQUESTS_BY_CUSTOMER_SQL),
    (fed.customer_request_summary, fed.CUSTOMER_REQUEST_SUMMARY_SQL),
    (fed.property_price_changes, fed.PROPERTY_PRICE_CHANGES_SQL),
    (olap.olap_review_summary_rollup, olap.OLAP_REVIEW_SUMMARY_ROLLUP_SQL),
    (olap.olap_user_activity_summary, olap.OLAP_USER_ACTIVITY_SUMMARY_SQL),
    (docs.most_active_users, docs.MOST_ACTIVE_USERS_SQL),
    (sessions.session_activity, sessions.SESSION_ACTIVITY_SQL),
    (matching.affordable_listings, matching.AFFORDABLE_LISTINGS_SQL),
    (matching.request_match_candidates, matching.REQUEST_MATCH_CANDIDATES_SQL),
    (valuation.city_price_trend, valuation.CITY_PRICE_TREND_SQL),
    (fed.customer_profile, fed.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_hot_keys_keep_results_whole(spark, skewed, report, sql):
    assert assert_same_rows(report(spark, skewed), sql, skewed) > 0
