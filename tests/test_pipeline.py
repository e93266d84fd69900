"""End-to-end invariants of the build on the regular and the odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from util import spark_bag
from venuegrid.plans import jobs
from venuegrid.plans.build import Build
from venuegrid.streaming import jobs as stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_dir):
    raw_dir = f"{data_dir}/{request.param}"
    return raw_dir, Build.open(spark, raw_dir)


def test_derived_businesses_are_tiered_and_clipped(built):
    _, b = built
    d = b.derived_businesses
    assert d.where(F.col("fit_category").isNull()).count() == 0
    assert d.where(F.col("geometry").isNull()).count() == 0
    assert len(d.columns) == 19


def test_venue_lists_match_pairs(built):
    _, b = built
    pairs = b.building_business_pairs
    usable = pairs.where(F.col("bin").isNotNull() & ~F.col("bin").rlike(r"^\p{Zs}*$"))
    s = b.venue_summary
    assert s.agg(F.sum("businessCount")).first()[0] == usable.count()
    buildings = b.derived_buildings
    assert set(r.bin for r in buildings.select("bin").distinct().collect()) == set(r.bin for r in s.select("bin").collect())
    docs = b.venue_documents
    assert docs.count() == buildings.count()
    assert len(docs.columns) == 28 and len(buildings.columns) == 31


def test_streamed_map_businesses_equal_batch(spark, built):
    raw_dir, b = built
    assert spark_bag(stream_jobs.stream_osm_businesses(spark, raw_dir)) == spark_bag(b.osm_businesses)


def test_streamed_licenses_equal_derived_rows(spark, built):
    raw_dir, b = built
    expected = b.derived_businesses.where(F.col("source") == "dca_license")
    assert spark_bag(stream_jobs.stream_clipped_licenses(spark, raw_dir)) == spark_bag(expected)


def test_rebuild_counts_match_jobs(spark, built):
    raw_dir, b = built
    counts = {r.table_name: r.row_count for r in jobs.rebuild_all_tables(spark, raw_dir).collect()}
    assert counts["building_footprints"] == b.building_footprints.count()
    assert counts["derived_businesses"] == b.derived_businesses.count()
    assert counts["derived_buildings"] == b.derived_buildings.count()
    assert len(counts) == 11


def test_triage_accounts_for_every_element(spark, built):
    raw_dir, b = built
    triage = {r.reason: r.n for r in jobs.osm_element_triage(spark, raw_dir).collect()}
    assert sum(triage.values()) == b.raw.table("osm_elements").count()
    assert triage.get("kept", 0) == b.osm_businesses.count()


def test_tier_counts_per_feature_sum_to_derived(spark, built):
    raw_dir, b = built
    per_feature = Counter()
    for r in jobs.tiered_businesses_per_boundary_feature(spark, raw_dir).collect():
        per_feature[r.fit_category] += r.n
    per_tier = {r.fit_category: r.n for r in jobs.business_counts_by_tier(spark, raw_dir).collect()}
    assert dict(per_feature) == per_tier
