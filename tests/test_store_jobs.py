"""Link checks, merged deliveries and the views that existing statements select from."""

from __future__ import annotations

import os

import pytest

from estatelens.plans.catalog import ALIASES, REPORTS, drop_statement_views, publish_statement_views
from estatelens.plans.quality import VALIDATE_STORE_LINKS_SQL, validate_store_links
from estatelens.plans.valuation import listing_valuation
from estatelens.sources import deliveries
from tests.compare import assert_same_rows
from tests.rows import D, tables


def test_broken_links_match_sql(spark, folder, scratch_dir):
    assert_same_rows(validate_store_links(spark, folder, scratch_dir), VALIDATE_STORE_LINKS_SQL, folder)


def test_statement_views_answer_and_are_dropped_alone(spark, folder):
    spark.range(3).createOrReplaceTempView("bystander")
    counts = dict(publish_statement_views(spark, folder).collect())
    assert set(counts) == set(ALIASES)
    for view in ("v_city_stats", "view_dim_city", "olap_request_summary_view"):
        assert counts[view] == spark.sql(f"SELECT * FROM {view}").count()
        assert spark.table(view).columns == REPORTS[ALIASES[view]](spark, folder).columns
    assert drop_statement_views(spark) == len(ALIASES)
    assert not spark.catalog.tableExists("v_city_stats")
    assert spark.table("bystander").count() == 3


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_delivery_replaces_and_adds_whole_rows(spark, scratch_dir):
    schema = "id int, name string, size int"
    landed = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (2, "b", 20), (3, None, None)], schema)
    delivery = spark.createDataFrame([(20, "B", 2), (20, "B", 2), (None, "d", 4)], "size int, name string, id int")
    deliveries.replace_table(landed, scratch_dir)
    want = [(1, "a", 10), (2, "B", 20), (4, "d", None)]
    for _ in range(2):  # the second time changes nothing
        merged = deliveries.merge_delivery(spark, scratch_dir, delivery, "id")
        assert merged.columns == ["id", "name", "size"]
        assert rows(merged.where("id <> 3")) == want
        assert merged.where("id = 3 AND name IS NULL AND size IS NULL").count() == 1


def test_a_stopped_merge_leaves_the_table_and_can_run_again(spark, scratch_dir):
    deliveries.replace_table(spark.createDataFrame([(1, "old")], "id int, name string"), scratch_dir)
    # A write that stopped before its end: some rows, no record that it finished.
    spark.createDataFrame([(9, "half")], "id int, name string").write.parquet(os.path.join(scratch_dir, "version-2"))
    assert rows(deliveries.current_table(spark, scratch_dir)) == [(1, "old")]
    delivery = spark.createDataFrame([(2, "new")], "id int, name string")
    assert rows(deliveries.merge_delivery(spark, scratch_dir, delivery, "id")) == [(1, "old"), (2, "new")]


def test_reading_a_table_never_written_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        deliveries.current_table(spark, os.path.join(scratch_dir, "nothing"))


def test_median_of_an_even_number_is_the_mean_of_the_middle(spark):
    def listing(i, price, size, city=1):
        return (i, D(price), 1, 1, size, None, True, city, 1, 1)

    listings = [listing(1, 100, 10), listing(2, 4000, 10), listing(3, 200, 10), listing(4, 9000, 10),
                listing(5, 0, 10, city=2), listing(6, 50, 0), listing(7, 50, 10, city=None)]
    got = {r.property_id: r for r in listing_valuation(spark, tables(spark, real_estate=listings)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].comparables == 4 and got[1].median_price_per_m2 == 210.0
    assert got[1].estimated_price == 2100.0 and got[5].price_ratio is None
