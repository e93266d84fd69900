"""Venue choices, rollups and text rules on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from venuegrid.functions.text import clean_text, is_blank, strict_cast
from venuegrid.operators.rollups import certified_rollup_by_bin, landmark_rollup_by_bin
from venuegrid.operators.venues import building_best_tier, building_primary_subcategory, venue_summary

PAIR_SCHEMA = (
    "objectid string, bin string, source string, source_id string, name string, dba_name string, "
    "subcategory string, fit_category string, website string, phone string, address_street string, "
    "address_city string"
)
T1, T2, T3 = "tier_1_high_fit", "tier_2_strong_potential", "tier_3_worth_exploring"


def _pair(obj, bin_, sid, name, sub, fit, source="osm"):
    return (obj, bin_, source, sid, name, None, sub, fit, None, None, "", None)


@pytest.fixture
def pairs(spark):
    rows = [
        # bin A: one cafe and three bars -> best tier 1, primary cafe
        _pair("1", "A", "n/3", "  ", "cafe", T1),
        _pair("1", "A", "n/1", "Bar One", "bar", T2),
        _pair("1", "A", "n/2", "Bar Two", "bar", T2),
        _pair("2", "A", "n/4", "Bar Three", "bar", T2),
        # bin B: a gallery and a cafe tie -> lowest text wins
        _pair("3", "B", "x/2", "0", "gallery", T1),
        _pair("3", "B", "x/1", "\tCafe ", "cafe", T1),
        # bin C: best tier entries have empty subcategory only
        _pair("4", "C", "y/1", None, "", T3),
        # blank bin: never a venue
        _pair("5", " ", "z/1", "Zed", "cafe", T1),
        _pair("6", None, "z/2", "Zed", "cafe", T1),
    ]
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def test_summary_choices(pairs):
    s = {r.bin: r for r in venue_summary(pairs).collect()}
    assert set(s) == {"A", "B", "C"}
    assert s["A"].bestFitCategory == T1 and s["A"].primarySubcategory == "cafe"
    assert s["A"].businessCount == 4
    # list order: rank, then sourceId
    assert [e.sourceId for e in s["A"].containedBusinesses] == ["n/3", "n/1", "n/2", "n/4"]
    # the blank name of the tier-1 entry is skipped; the best tier-2 name wins
    assert s["A"].best_business_name == "Bar One"
    assert s["B"].primarySubcategory == "cafe"
    # '0' is no name; cleaning strips tab and no-break space
    assert s["B"].best_business_name == "Cafe"
    assert s["C"].primarySubcategory is None and s["C"].best_rank == 3
    assert s["C"].best_business_name is None


def test_aggregated_choices_agree_with_lists(pairs):
    lists = {r.bin: (r.best_rank, r.bestFitCategory, r.primarySubcategory) for r in venue_summary(pairs).collect()}
    best = {r.bin: (r.best_rank, r.bestFitCategory) for r in building_best_tier(pairs).collect()}
    primary = {r.bin: r.primarySubcategory for r in building_primary_subcategory(pairs).collect()}
    assert best == {k: v[:2] for k, v in lists.items()}
    assert primary == {k: v[2] for k, v in lists.items()}


def test_landmark_rollup_placeholders(spark):
    # made-up landmark rows exercising placeholders and stray spaces
    rows = [
        ("10", "Italianate ", "0", "LP-00001", "Soho"),
        ("10", "Italianate", "Not determined", "0", "0"),
        ("10", " 0", "Ann Arch", "", None),
        ("11", "Not determined", None, None, "Not determined"),
        ("12", "\t", None, " ", None),
        (" ", "Gothic", None, "LP-2", None),
        (None, "Gothic", None, "LP-3", None),
    ]
    df = spark.createDataFrame(
        rows, "bin string, style_primary string, architect_builder string, landmark_original string, historic_district string"
    ).withColumns({"material_primary": F.lit(None).cast("string"), "use_original": F.lit(None).cast("string")})
    r = {x.bin: x for x in landmark_rollup_by_bin(df).collect()}
    assert set(r) == {"10", "11", "12"}
    assert r["10"].landmark_styles == " 0; Italianate; Italianate "
    assert r["10"].landmark_architects == "Ann Arch"
    assert r["10"].historic_districts == "Soho"
    assert r["10"].is_individual_landmark is True
    assert r["10"].landmark_entry_count == 3
    assert r["11"].landmark_styles is None and r["11"].is_individual_landmark is None
    assert r["11"].historic_districts == "Not determined"
    # a tab is not blank; a lone space counts as an individual landmark
    assert r["12"].landmark_styles == "\t" and r["12"].is_individual_landmark is True


def test_certified_rollup_keeps_case_and_spaces(spark):
    rows = [("7", "Acme", "MBE", None, "Retail"), ("7", "Acme ", "MBE", "", "Retail"), ("7", "acme", None, "X", None)]
    df = spark.createDataFrame(rows, "bin string, vendor_formal_name string, certification string, ethnicity string, naics_sector string")
    r = certified_rollup_by_bin(df).collect()[0]
    assert r.sbs_business_count == 3
    assert r.sbs_business_names == "Acme; Acme ; acme"
    assert r.sbs_certification_types == "MBE" and r.sbs_ethnicities == "X" and r.sbs_naics_sectors == "Retail"


def test_text_rules(spark):
    df = spark.createDataFrame([(" x ",), ("\t0 ",), ("\x1cy ",), ("",), (None,), ("\t",), (" ",)], "s string")
    rows = df.select(clean_text("s").alias("c"), is_blank("s").alias("b")).collect()
    assert [r.c for r in rows] == ["x", None, "y", None, None, None, None]
    assert [r.b for r in rows] == [False, False, False, True, None, False, True]


def test_strict_cast_fails_on_white_space(spark):
    df = spark.createDataFrame([(" ",)], "s string").select(strict_cast("s", "double", "latitude").alias("d"))
    with pytest.raises(Exception, match="cannot read latitude"):
        df.collect()
