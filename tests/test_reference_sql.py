"""Jobs whose result plain SQL can state: compare them with DuckDB, on the
regular tables and on the small tables full of nulls, repeats and odd keys."""

import pytest

from util import duck_bag, spark_bag
from venuegrid.operators import rollups
from venuegrid.plans import diagnostics, jobs, loads, reports

CASES = [
    (jobs.load_active_corporations, loads.LOAD_ACTIVE_CORPORATIONS_SQL),
    (jobs.load_issued_licenses, loads.LOAD_ISSUED_LICENSES_SQL),
    (jobs.load_retail_food_stores, loads.LOAD_RETAIL_FOOD_STORES_SQL),
    (jobs.landmark_rollup_by_bin, rollups.LANDMARK_ROLLUP_SQL),
    (jobs.certified_rollup_by_bin, rollups.CERTIFIED_ROLLUP_SQL),
    (jobs.corporations_by_county_and_type, reports.CORPORATIONS_BY_COUNTY_AND_TYPE_SQL),
    (jobs.license_geocoding_by_status, reports.LICENSE_GEOCODING_BY_STATUS_SQL),
    (jobs.osm_tag_coverage, reports.OSM_TAG_COVERAGE_SQL),
    (jobs.shared_bin_footprints, reports.SHARED_BIN_FOOTPRINTS_SQL),
    (jobs.orphan_certified_bins, diagnostics.ORPHAN_CERTIFIED_BINS_SQL),
    (jobs.orphan_landmark_bins, diagnostics.ORPHAN_LANDMARK_BINS_SQL),
    (jobs.osm_element_triage, diagnostics.OSM_ELEMENT_TRIAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, which):
    raw_dir = f"{data_dir}/{which}"
    scols, srows = spark_bag(job(spark, raw_dir))
    dcols, drows = duck_bag(sql, raw_dir)
    assert scols == dcols
    assert srows == drows
