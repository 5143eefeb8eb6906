"""The named reports, and their publication as SQL views.

:data:`REPORTS` lists every report by name; :func:`publish_report_catalog`
registers the typed source tables and each report as a temporary view, so
SQL users can write ``SELECT * FROM olap_request_summary`` and Catalyst
inlines the view into their query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.plans import customer_queries as cq
from estatelens.plans import customer_views as cv
from estatelens.plans import documents as docs
from estatelens.plans import federation as fed
from estatelens.plans import market_trends as trends
from estatelens.plans import matching
from estatelens.plans import sessions
from estatelens.plans import source_views as src
from estatelens.plans import olap
from estatelens.plans import star_schema as star
from estatelens.plans import valuation
from estatelens.sources.schemas import TABLE_SCHEMAS
from estatelens.sources.tables import as_tables

#: Consolidation views, by name.
CONSOLIDATIONS = {
    "request_feedback_summary": cv.request_feedback_summary,
    "consolidated_customers_requests": cv.consolidated_customers_requests,
    "consolidated_requests_feedback": cv.consolidated_requests_feedback,
    "consolidated_requests_cities": cv.consolidated_requests_cities,
    "request_budget_summary": fed.request_budget_summary,
    "customer_request_summary": fed.customer_request_summary,
    "latest_requests_by_customer": fed.latest_requests_by_customer,
    "property_price_changes": fed.property_price_changes,
    "property_price_evolution": fed.property_price_evolution,
    "property_review_analysis": fed.property_review_analysis,
    "site_activity_monitoring": fed.site_activity_monitoring,
    "customer_profile": fed.customer_profile,
}

#: Fact and dimension tables of the star schema, by name.
STAR_SCHEMA = {
    "property_price_fact": star.property_price_fact,
    "property_requests_fact": star.property_requests_fact,
    "dim_properties_extended": star.dim_properties_extended,
    "dim_customers_enriched": star.dim_customers_enriched,
    "dim_feedback_rating": star.dim_feedback_rating,
}

#: Customer-store facts and dimensions (one row per request, city or type).
CUSTOMER_FACTS = {
    "fact_requests_feedback": cv.fact_requests_feedback,
    "fact_budget_requests": cv.fact_budget_requests,
    "dim_city_requests": cv.dim_city_requests,
    "dim_property_type_requests": cv.dim_property_type_requests,
    "budget_per_preferred_city": cv.budget_per_preferred_city,
    "rating_per_property_type": cv.rating_per_property_type,
}

#: Summaries with subtotals: rollups, cubes and grouping sets.
OLAP_REPORTS = {
    "olap_request_summary": olap.olap_request_summary,
    "olap_property_type_city_cube": olap.olap_property_type_city_cube,
    "olap_review_summary": olap.olap_review_summary,
    "olap_review_summary_rollup": olap.olap_review_summary_rollup,
    "olap_monthly_city_reviews": olap.olap_monthly_city_reviews,
    "olap_user_activity_summary": olap.olap_user_activity_summary,
    "olap_feedback_by_city": olap.olap_feedback_by_city,
    "feedback_grouping_sets": cq.feedback_grouping_sets,
    "city_rating_cube": cq.city_rating_cube,
    "city_type_rollup": cq.city_type_rollup,
    "city_status_feedback_cube": cq.city_status_feedback_cube,
    "busy_city_type_rollup": cq.busy_city_type_rollup,
    "high_budget_status_cube": cq.high_budget_status_cube,
    "status_grouping_sets": cq.status_grouping_sets,
}

#: Other named reports over the customer store and the documents.
OTHER_REPORTS = {
    "customer_count": cq.customer_count,
    "customers_per_city": cq.customers_per_city,
    "requests_per_type": cq.requests_per_type,
    "rating_by_customer_city": cq.rating_by_customer_city,
    "high_rated_cities": cq.high_rated_cities,
    "low_rating_customers": cq.low_rating_customers,
    "requests_without_feedback": cq.requests_without_feedback,
    "budget_by_city": cq.budget_by_city,
    "high_budget_cities": cq.high_budget_cities,
    "type_demand_by_city": cq.type_demand_by_city,
    "budget_rank_by_city": cq.budget_rank_by_city,
    "customers_without_requests": cq.customers_without_requests,
    "recent_requests": cq.recent_requests,
    "city_stats": cv.city_stats,
    "negative_feedback_clients": cv.negative_feedback_clients,
    "property_summary": cv.property_summary,
    "recent_customers": cv.recent_customers,
    "closed_requests_no_feedback": cv.closed_requests_no_feedback,
    "top_cities_by_requests": cv.top_cities_by_requests,
    "high_budget_positive_feedback": cv.high_budget_positive_feedback,
    "recent_feedback": cv.recent_feedback,
    "surface_by_type": cv.surface_by_type,
}

#: Aggregations over the document collections.
DOCUMENT_AGGREGATIONS = {
    "count_by_reason": docs.count_by_reason,
    "changes_for_reason": docs.changes_for_reason,
    "price_drops": docs.price_drops,
    "recent_price_changes": docs.recent_price_changes,
    "top_price_increases": docs.top_price_increases,
    "avg_diff_by_bracket": docs.avg_diff_by_bracket,
    "avg_price_by_city": docs.avg_price_by_city,
    "price_range_classes": docs.price_range_classes,
    "recent_insights": docs.recent_insights,
    "markets_by_listings": docs.markets_by_listings,
    "markets_by_growth": docs.markets_by_growth,
    "avg_rating_per_property": docs.avg_rating_per_property,
    "review_count_per_property": docs.review_count_per_property,
    "rating_distribution": docs.rating_distribution,
    "review_terms": docs.review_terms,
    "top_rated_reviews": docs.top_rated_reviews,
    "bad_reviews": docs.bad_reviews,
    "low_rating_refs": docs.low_rating_refs,
    "activity_by_day": docs.activity_by_day,
    "last_actions": docs.last_actions,
    "most_active_users": docs.most_active_users,
    "recent_logins": docs.recent_logins,
}

#: Trend reports over demand, prices, review sentiment, visits, owners and matching listings.
TREND_REPORTS = {
    "monthly_request_trend": trends.monthly_request_trend,
    "price_change_velocity": trends.price_change_velocity,
    "review_sentiment_by_city": trends.review_sentiment_by_city,
    "session_activity": sessions.session_activity,
    "owner_portfolio": trends.owner_portfolio,
    "market_snapshot_vs_listings": trends.market_snapshot_vs_listings,
    "affordable_listings": matching.affordable_listings,
    "request_match_candidates": matching.request_match_candidates,
    "city_price_trend": valuation.city_price_trend,
    "listing_valuation": valuation.listing_valuation,
}

#: Every report, by name, with the group it is published under.
REPORT_GROUPS = {
    "consolidation": CONSOLIDATIONS,
    "star_schema": STAR_SCHEMA,
    "customer_fact": CUSTOMER_FACTS,
    "olap": OLAP_REPORTS,
    "report": OTHER_REPORTS,
    "document_aggregation": DOCUMENT_AGGREGATIONS,
    "trend": TREND_REPORTS,
}
REPORTS = {name: fn for group in REPORT_GROUPS.values() for name, fn in group.items()}

#: The source tables under the names of the federation layer's source views.
SOURCE_VIEWS = {
    "cities_view": src.cities_view,
    "owners_view": src.owners_view,
    "property_types_view": src.property_types_view,
    "real_estate_view": src.real_estate_view,
    "customers_view": src.customers_view,
    "property_requests_view": src.property_requests_view,
    "request_feedback_view": src.request_feedback_view,
    "property_history_view_mongodb": src.property_history_view_mongodb,
    "market_insights_view_mongodb": src.market_insights_view_mongodb,
    "property_reviews_view_mongodb": src.property_reviews_view_mongodb,
    "site_activity_logs_view_mongodb": src.site_activity_logs_view_mongodb,
}

#: Reports of the federation layer, where each is also known with ``_view`` after its name.
FEDERATION_VIEWS = [
    "request_budget_summary",
    "customer_request_summary",
    "latest_requests_by_customer",
    "property_price_changes",
    "property_price_evolution",
    "property_review_analysis",
    "site_activity_monitoring",
    "olap_request_summary",
    "olap_review_summary",
    "olap_review_summary_rollup",
    "olap_monthly_city_reviews",
    "olap_property_type_city_cube",
    "olap_user_activity_summary",
    "olap_feedback_by_city",
]

#: Reports of the customer store, where each is also known with ``v_`` before its name.
CUSTOMER_VIEWS = [
    "request_feedback_summary",
    "city_stats",
    "negative_feedback_clients",
    "property_summary",
    "recent_customers",
    "closed_requests_no_feedback",
    "top_cities_by_requests",
    "high_budget_positive_feedback",
    "recent_feedback",
    "surface_by_type",
]

#: Further names under which existing statements know the reports.
ALIASES = {
    **{f"{name}_view": name for name in FEDERATION_VIEWS},
    **{f"v_{name}": name for name in CUSTOMER_VIEWS},
    "view_consolidare_customers_requests": "consolidated_customers_requests",
    "view_consolidare_requests_feedback": "consolidated_requests_feedback",
    "view_consolidare_requests_cities": "consolidated_requests_cities",
    "view_fact_requests_feedback": "fact_requests_feedback",
    "view_fact_budget_requests": "fact_budget_requests",
    "view_dim_city": "dim_city_requests",
    "view_dim_property_type": "dim_property_type_requests",
    "view_analitic_olap_budget_per_city": "budget_per_preferred_city",
    "view_analitic_olap_rating_per_property_type": "rating_per_property_type",
    "view_rollup_city_property_type": "city_type_rollup",
    "view_status_rating_per_city": "city_status_feedback_cube",
    "view_cube_city_rating": "city_rating_cube",
}


def publish_report_catalog(spark: SparkSession, source) -> DataFrame:
    """Register the source tables and every report as temporary views.

    Returns the catalogue: view_name, kind (source table, source view,
    report group or alias) and the number of columns of the view.  Views are lazy: nothing
    is computed until a query reads them.
    """
    t = as_tables(spark, source)
    rows = []
    for name in TABLE_SCHEMAS:
        df = t.table(name)
        df.createOrReplaceTempView(name)
        rows.append((name, "source_table", len(df.columns)))
    for view, fn in SOURCE_VIEWS.items():
        df = fn(spark, t)
        df.createOrReplaceTempView(view)
        rows.append((view, "source_view", len(df.columns)))
    for kind, group in REPORT_GROUPS.items():
        for name, fn in group.items():
            df = fn(spark, t)
            df.createOrReplaceTempView(name)
            rows.append((name, kind, len(df.columns)))
    for alias, target in ALIASES.items():
        spark.table(target).createOrReplaceTempView(alias)
        rows.append((alias, "alias", len(spark.table(target).columns)))
    return spark.createDataFrame(rows, "view_name string, kind string, columns int")


def drop_report_catalog(spark: SparkSession) -> int:
    """Drop the views of :func:`publish_report_catalog`; returns how many there were."""
    reports = [name for group in REPORT_GROUPS.values() for name in group]
    names = {*TABLE_SCHEMAS, *SOURCE_VIEWS, *reports, *ALIASES}
    return sum(spark.catalog.dropTempView(name) for name in sorted(names))


def publish_statement_views(spark: SparkSession, source) -> DataFrame:
    """Publish the reports under the names that existing SQL statements select from.

    Replaces earlier views of these names.  Returns each view's name and the
    number of rows selected from it, counted in one job.
    """
    t = as_tables(spark, source)
    counts = []
    for view, report in ALIASES.items():
        REPORTS[report](spark, t).createOrReplaceTempView(view)
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def drop_statement_views(spark: SparkSession) -> int:
    """Drop the views of :func:`publish_statement_views` and no others; returns how many there were."""
    return sum(spark.catalog.dropTempView(view) for view in ALIASES)
