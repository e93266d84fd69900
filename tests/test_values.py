"""Number text, blanks, shapes, reruns and resumed streams, with hand-written expectations."""

import pytest
from pyspark.sql import functions as F

from util import spark_bag
from venuegrid.functions import geometry as G
from venuegrid.functions.text import has_text, plain_cast
from venuegrid.plans import pipeline
from venuegrid.plans.build import Build
from venuegrid.sources.raw import RawTables
from venuegrid.sources.store import TableStore
from venuegrid.streaming import jobs as stream_jobs
from venuegrid.streaming import refresh


def test_line_break_is_text_and_type_letters_are_no_number(spark):
    df = spark.createDataFrame([("\n",), ("  ",), ("1.5d",), ("1.5",), ("2F",), ("1e3",), ("0x1p3",)], "v string")
    rows = df.select(has_text("v"), plain_cast(F.col("v"), "double")).collect()
    assert [r[0] for r in rows] == [True, False, True, True, True, True, True]
    assert [r[1] for r in rows] == [None, None, None, 1.5, None, 1000.0, None]


@pytest.mark.parametrize(
    "text, valid",
    [("POLYGON ((.5 +1, 1. 0, -.5 0, .5 +1))", True), ("POLYGON ()", False), ("POLYGON (())", False), ("POLYGON EMPTY", True)],
)
def test_shape_numbers_and_empty_rings(spark, text, valid):
    assert spark.range(1).select(G.area_wkt_is_valid(F.lit(text))).first()[0] is valid


def test_loose_numbers_keep_their_value(spark):
    shape = spark.range(1).select(G.parse_area_wkt(F.lit("POLYGON ((.5 +1, 1. 00, -.5 -007.50, 100 10, .5 +1))"))).first()[0]
    assert [tuple(v) for v in shape[0][0]] == [(0.5, 1.0), (1.0, 0.0), (-0.5, -7.5), (100.0, 10.0), (0.5, 1.0)]


def test_area_keeps_digits_far_from_the_origin(spark):
    text = "POLYGON ((-74.0001 40.7, -74 40.7, -74 40.7001, -74.0001 40.7001, -74.0001 40.7))"
    area = spark.range(1).select(G.shoelace_area(G.parse_area_wkt(F.lit(text)))).first()[0]
    assert abs(area - 1e-8) < 1e-14


def test_finished_rebuild_takes_new_input(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    some = raw.table("corporations").limit(3)
    counts = lambda tables: {r[0]: r[1] for r in pipeline.rebuild_all_tables(spark, tables, str(tmp_path / "t")).collect()}
    assert counts(raw.with_tables(corporations=some))["active_corporations"] == 3
    assert counts(raw)["active_corporations"] == raw.table("corporations").count()
    written = pipeline.export_venue_documents(spark, str(tmp_path / "t"), str(tmp_path / "docs"))
    assert written == TableStore(spark, str(tmp_path / "t")).read("derived_buildings").count()


def test_stream_resumes_on_the_same_paths(spark, odd_dir, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    first = stream_jobs.stream_osm_businesses(spark, odd_dir, *paths).count()
    assert stream_jobs.stream_osm_businesses(spark, odd_dir, *paths).count() == first > 0
    with pytest.raises(ValueError):
        stream_jobs.stream_osm_businesses(spark, odd_dir, paths[0])


def test_refresh_equals_a_build_over_all_deliveries(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    whole = {n: raw.table(n).union(raw.table(f"{n}_batches").drop("received_on")) for n in refresh.SOURCES}
    want = Build(raw.with_tables(**whole)).derived_businesses
    assert spark_bag(refresh.refresh_from_deliveries(spark, odd_dir)) == spark_bag(want)
