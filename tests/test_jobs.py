"""Validation, bridge keys, landing, REST paging, export, catalogue, refresh."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from estatelens.plans import quality
from estatelens.plans.catalog import REPORTS, SOURCE_VIEWS, publish_report_catalog
from estatelens.plans.export import export_document_aggregations
from estatelens.plans.refresh import refresh_star_schema
from estatelens.sources import files, landing, rest
from estatelens.sources.schemas import TABLE_SCHEMAS
from tests.rows import D, customer, feedback, request, tables


def test_validation_reports_every_rule(spark, scratch_dir):
    t = tables(
        spark,
        customers=[customer(1), customer(1), customer(2, name="x" * 101)],
        property_requests=[request(10, 1), request(11, 99), request(12, None, status="s" * 21)],
        request_feedback=[feedback(1, 10, rating=0), feedback(2, 77, rating=6), feedback(3, None, rating=None)],
    )
    out = os.path.join(scratch_dir, "violations")
    got = {(r[0], r[1], r[2]): r[3] for r in quality.validate_customer_store(spark, t, out).collect()}
    assert got == {
        ("customers", "duplicate_key", 1): 2,
        ("customers", "too_long", 2): 1,
        ("property_requests", "orphan_customer", 11): 1,
        ("property_requests", "too_long", 12): 1,
        ("request_feedback", "orphan_request", 2): 1,
        ("request_feedback", "rating_range", 1): 1,
        ("request_feedback", "rating_range", 2): 1,
    }
    assert spark.read.parquet(out).count() == len(got)


def test_bridge_keys_fill_only_unambiguous_uuids(spark):
    hist = [
        ("m1", "p1", 7, None, None, None, "x"),
        ("m2", "p1", None, None, None, None, "x"),
        ("m3", "p2", 8, None, None, None, "x"),
        ("m4", "p2", 9, None, None, None, "x"),
        ("m5", "p2", None, None, None, None, "x"),
    ]
    reviews = [("r1", "p3", 5, None, 4, "a", "b")]
    hist.append(("m6", "p3", None, None, None, None, "x"))
    t = tables(spark, property_history=hist, property_reviews=reviews)
    filled = quality.with_bridge_keys(t).property_history
    got = {r["mongo_id"]: (r["oracle_id"], r["oracle_id_origin"]) for r in filled.collect()}
    assert got["m2"] == (7, "derived")
    assert got["m5"] == (None, None)
    assert got["m6"] == (5, "derived")
    assert got["m1"] == (7, "stored")


def test_csv_landing_keeps_text_and_nulls_empty_fields(spark, scratch_dir):
    # Made-up names and comments with quotes, line breaks, edge spaces and accents.
    t = tables(
        spark,
        customers=[customer(1, name=' Ann "A" ', city="Belville  "), customer(2, name="")],
        property_requests=[request(1), request(1)],
        request_feedback=[feedback(1, 1, comments='line one\nline "two", ok'),
                          feedback(2, 1, comments="Ștefan ü")],
    )
    exports = os.path.join(scratch_dir, "exports")
    for name in ("customers", "property_requests", "request_feedback"):
        files.write_csv(t.table(name), os.path.join(exports, name))
    out = os.path.join(scratch_dir, "landed")
    counts = dict(landing.land_customer_store(spark, exports, out).collect())
    assert counts == {"customers": 2, "property_requests": 1, "request_feedback": 2}
    names = {r["id"]: r["full_name"] for r in spark.read.parquet(os.path.join(out, "customers")).collect()}
    assert names == {1: ' Ann "A" ', 2: None}
    comments = {r["comments"] for r in spark.read.parquet(os.path.join(out, "request_feedback")).collect()}
    assert comments == {'line one\nline "two", ok', "Ștefan ü"}
    again = dict(landing.land_customer_store(spark, exports, out).collect())
    assert again == counts


def test_document_landing_tolerates_bad_fields(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "docs", "property_reviews")
    os.makedirs(folder)
    # Made-up review documents, one with a mistyped rating and date, one without _id.
    docs = [
        {"_id": {"$oid": "a" * 24}, "property_id": "p", "oracle_id": 3, "review_date": "2024-02-01",
         "rating": 4, "reviewer": "r", "comment": "fine"},
        {"property_id": "q", "review_date": "not a date", "rating": "five", "reviewer": " ", "comment": ""},
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs))
    got = files.read_documents(spark, "property_reviews", folder).orderBy("property_id").collect()
    assert tuple(got[0])[:5] == ("a" * 24, "p", 3, dt.date(2024, 2, 1), 4)
    assert tuple(got[1]) == (None, "q", None, None, None, " ", None)  # only white space isn't empty
    assert files.read_documents(spark, "property_reviews", folder).schema == TABLE_SCHEMAS["property_reviews"]


def test_rest_pages_land_once_and_resume(spark, scratch_dir):
    gateway = os.path.join(scratch_dir, "gateway", "market_insights")
    os.makedirs(gateway)
    for page in (1, 2, 3):
        body = [{"_id": {"$oid": f"{page:024d}"}, "city": f"C{page}", "average_price": page * 1000,
                 "timestamp": "2024-01-01T00:00:00"}]
        with open(os.path.join(gateway, f"page-{page}.json"), "w") as fh:
            json.dump(body, fh)
    url = "file://" + os.path.join(scratch_dir, "gateway") + "/{collection}/page-{page}.json"
    out = os.path.join(scratch_dir, "landed")
    first = rest.land_rest_collections(spark, url, {"market_insights": 2}, out).collect()
    assert [tuple(r) for r in first] == [("market_insights", 2, 2)]
    second = rest.land_rest_collections(spark, url, {"market_insights": 3}, out).collect()
    assert [tuple(r) for r in second] == [("market_insights", 1, 3)]
    landed = spark.read.parquet(os.path.join(out, "market_insights"))
    assert sorted(r["city"] for r in landed.collect()) == ["C1", "C2", "C3"]


def test_export_writes_ids_as_documents(spark, folder, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    counts = dict(export_document_aggregations(spark, folder, out).collect())
    assert counts["price_drops"] > 0
    line = spark.read.text(os.path.join(out, "price_drops")).first()[0]
    doc = json.loads(line)
    assert "mongo_id" not in doc and ("_id" not in doc or set(doc["_id"]) == {"$oid"})
    grouped = json.loads(spark.read.text(os.path.join(out, "count_by_reason")).first()[0])
    assert set(grouped) <= {"_id", "count"} and "count" in grouped


def test_catalog_publishes_every_report(spark, folder):
    catalog = publish_report_catalog(spark, folder)
    names = {r["view_name"] for r in catalog.collect()}
    assert set(REPORTS) <= names and set(TABLE_SCHEMAS) <= names and set(SOURCE_VIEWS) <= names
    assert "customers" in spark.table("customers_view").columns
    total = spark.sql("SELECT total_requests FROM olap_request_summary WHERE grouping_id = 3").collect()
    assert len(total) == 1


def test_star_schema_refresh_is_repeatable(spark, folder, scratch_dir):
    out = os.path.join(scratch_dir, "star")
    first = dict(refresh_star_schema(spark, folder, out).collect())
    again = dict(refresh_star_schema(spark, folder, out).collect())
    assert first == again and set(first) == {
        "property_price_fact", "property_requests_fact", "dim_properties_extended",
        "dim_customers_enriched", "dim_feedback_rating",
    }
    assert spark.read.parquet(os.path.join(out, "dim_customers_enriched")).count() == first[
        "dim_customers_enriched"
    ]


def test_page_ranges_round_trip():
    pages = [1, 2, 3, 5, 9, 10]
    assert rest.format_pages(pages) == "1-3,5,9-10"
    assert rest.parse_pages(rest.format_pages(pages)) == pages


def test_json_rows_by_path(spark):
    # A made-up page body: one full document, one with a mistyped price, then junk.
    pages = spark.createDataFrame(
        [(1, '[{"_id": {"$oid": "ab"}, "price": 12.50, "city": "Oslo"}, {"price": "n/a", "city": ""}]'),
         (2, "[]"), (3, "not json")],
        "page int, body string",
    )
    got = files.json_rows(
        pages, "body",
        {"mongo_id": ("$['_id']['$oid']", None), "price": ("$.price", "decimal(12,2)"), "city": ("$.city", None)},
        keep=["page"],
    ).collect()
    assert [tuple(r) for r in got] == [(1, "ab", D("12.50"), "Oslo"), (1, None, None, None)]


def test_staged_tables_give_the_same_reports(spark, folder, scratch_dir):
    from estatelens.operators.dedupe import stage_distinct
    from estatelens.plans import customer_queries as cq
    from estatelens.sources.tables import Tables
    from tests.compare import normalized

    raw = Tables(spark, folder)
    staged = stage_distinct(raw, os.path.join(scratch_dir, "staged"))
    assert staged.distinct == {"property_requests", "request_feedback"}
    for report in (cq.city_type_rollup, cq.budget_rank_by_city, cq.city_rating_cube):
        assert normalized(report(spark, staged).collect()) == normalized(report(spark, raw).collect())


def test_bridge_key_job_writes_filled_collections(spark, folder, scratch_dir):
    out = os.path.join(scratch_dir, "bridge")
    summary = {r["collection"]: r for r in quality.attach_bridge_keys(spark, folder, out).collect()}
    for name, row in summary.items():
        assert row["documents"] == row["stored"] + row["derived"] + row["missing"]
        assert spark.read.parquet(os.path.join(out, name)).count() == row["documents"]
    assert summary["property_history"]["derived"] > 0


def _stored_shape(df, name):
    for column, field in files.DOCUMENT_RENAMES.get(name, {}).items():
        df = df.withColumnRenamed(column, field)
    return files.as_documents(df)


def test_document_collections_round_trip_exactly(spark, folder, scratch_dir):
    from estatelens.sources.schemas import DOCUMENT_COLLECTIONS
    from estatelens.sources.tables import Tables

    t = Tables(spark, folder)
    src = os.path.join(scratch_dir, "collections")
    for name in DOCUMENT_COLLECTIONS:
        _stored_shape(t.table(name), name).write.json(os.path.join(src, name))
    out = os.path.join(scratch_dir, "landed")
    counts = dict(landing.land_document_collections(spark, src, out).collect())
    for name in DOCUMENT_COLLECTIONS:
        landed = spark.read.parquet(os.path.join(out, name))
        assert counts[name] == t.table(name).count()
        assert landed.exceptAll(files.empty_to_null(t.table(name))).count() == 0
        assert files.empty_to_null(t.table(name)).exceptAll(landed).count() == 0


def test_rest_collection_round_trips_exactly(spark, folder, scratch_dir):
    from estatelens.sources.tables import Tables

    name = "property_reviews"
    reviews = Tables(spark, folder).table(name)
    docs = _stored_shape(reviews, name)
    page = (F.floor(F.col("_metadata.row_index") / 50) + 1).alias("_pg")
    paged = _stored_shape(reviews.select("*", page), name)
    bodies = paged.groupBy("_pg").agg(F.to_json(F.collect_list(F.struct(*docs.columns))).alias("body"))
    gateway = os.path.join(scratch_dir, "gateway", name)
    os.makedirs(gateway)
    n_pages = 0
    for row in bodies.toLocalIterator():
        n_pages += 1
        with open(os.path.join(gateway, f"page-{row['_pg']}.json"), "w", encoding="utf-8") as fh:
            fh.write(row["body"])
    url = "file://" + os.path.join(scratch_dir, "gateway") + "/{collection}/page-{page}.json"
    out = os.path.join(scratch_dir, "landed")
    rest.land_rest_collections(spark, url, {name: n_pages}, out)
    landed = spark.read.parquet(os.path.join(out, name)).drop("page")
    assert landed.exceptAll(files.empty_to_null(reviews)).count() == 0 and files.empty_to_null(reviews).exceptAll(landed).count() == 0


def test_customer_store_round_trips_through_csv(spark, folder, scratch_dir):
    from estatelens.sources.schemas import CUSTOMER_STORE
    from estatelens.sources.tables import Tables

    t = Tables(spark, folder)
    exports = os.path.join(scratch_dir, "exports")
    for name in CUSTOMER_STORE:
        files.write_csv(t.table(name), os.path.join(exports, name))
    out = os.path.join(scratch_dir, "landed")
    landing.land_customer_store(spark, exports, out)
    for name in CUSTOMER_STORE:
        want = files.empty_to_null(t.table(name)).distinct()
        got = spark.read.parquet(os.path.join(out, name))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_load_ordinals_follow_files_then_rows(spark, scratch_dir):
    from estatelens.operators.bridge import load_ordinals

    path = os.path.join(scratch_dir, "parts")
    spark.range(0, 10, numPartitions=3).write.parquet(path)
    df = spark.read.parquet(path)
    got = load_ordinals(df).collect()
    by_file = sorted(got, key=lambda r: r["ordinal"])
    assert [r["ordinal"] for r in by_file] == list(range(1, 11))
    # Within the written files, ids were stored in ascending order.
    assert [r["id"] for r in by_file] == list(range(10))


def test_ordinal_keys_fill_only_when_stored_keys_agree(spark, folder, scratch_dir):
    summary = quality.attach_ordinal_keys(spark, folder, out_dir=os.path.join(scratch_dir, "o")).first()
    assert summary["documents"] > 0 and summary["stored"] > 0
    if summary["disagreeing"] == 0:
        assert summary["stored"] + summary["derived"] == summary["documents"]
    else:
        assert summary["derived"] == 0


def test_reports_over_landed_tables_skip_the_dedupe(spark, folder, scratch_dir):
    from estatelens.plans import customer_queries as cq
    from estatelens.plans import olap
    from estatelens.sources.schemas import CUSTOMER_STORE, DOCUMENT_COLLECTIONS, LISTING_STORE
    from estatelens.sources.tables import Tables
    from tests.compare import normalized
    from tests.test_plans import plan_text

    raw = Tables(spark, folder)
    landed_dir = os.path.join(scratch_dir, "landed")
    exports = os.path.join(scratch_dir, "exports")
    for name in CUSTOMER_STORE:
        files.write_csv(raw.table(name), os.path.join(exports, name))
    landing.land_customer_store(spark, exports, landed_dir)
    docs = os.path.join(scratch_dir, "docs")
    for name in DOCUMENT_COLLECTIONS:
        _stored_shape(raw.table(name), name).write.json(os.path.join(docs, name))
    landing.land_document_collections(spark, docs, landed_dir)
    landing.land_listing_store(spark, folder, landed_dir)
    landed = landing.landed_tables(spark, landed_dir)
    assert landed.distinct == {"property_requests", "request_feedback"}
    for report in (cq.budget_by_city, cq.city_type_rollup, olap.olap_request_summary):
        assert normalized(report(spark, landed).collect()) == normalized(report(spark, raw).collect())
    import re

    def exchanges(df):
        return len(re.findall(r"\n\(\d+\) Exchange", plan_text(df)))

    assert exchanges(cq.requests_per_type(spark, landed)) == 1
    assert exchanges(cq.requests_per_type(spark, raw)) == 2


def test_budgets_that_are_no_numbers_are_set_aside(spark, scratch_dir):
    # Made-up answers of a gateway.
    budgets = ["12", "12.50", "12,50", "12 EUR", "-1", "1e3", "٣", ".5", "12\n", "", None]
    documents = [{"request_id": str(i), "request_date": "2024-02-30" if i else "2024-02-01", "max_budget": b, "preferred_city": " "} for i, b in enumerate(budgets)]
    bodies = spark.createDataFrame([(json.dumps(documents[:6]),), (json.dumps(documents[4:]),), ("no array",), (None,)], "body string")
    landed = {r.request_id: r for r in landing.land_untyped_requests(bodies, scratch_dir).collect()}
    assert [landed[i].max_budget for i in range(len(budgets))] == [D(12), D("12.5"), *[None] * 9]
    assert (landed[0].request_date, landed[1].request_date, landed[1].preferred_city) == (dt.date(2024, 2, 1), None, " ")
    rejected = spark.read.parquet(os.path.join(scratch_dir, "rejected_budgets")).collect()
    assert {r.request_id: r.max_budget for r in rejected} == dict(list(enumerate(budgets))[2:9])
