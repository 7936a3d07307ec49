"""Cleaning and geocoding jobs against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from table_compare import duck, rows_of_duck, rows_of_spark
from haulgeo.plans import loads

CASES = [
    ("clean_data_tab", loads.clean_data_tab, loads.CLEAN_DATA_TAB_SQL),
    ("clean_accessorials_tab", loads.clean_accessorials_tab, loads.CLEAN_ACCESSORIALS_TAB_SQL),
    ("clean_zip_to_zip_tab", loads.clean_zip_to_zip_tab, loads.CLEAN_ZIP_TO_ZIP_TAB_SQL),
    ("inconsistent_consignees", loads.inconsistent_consignees, loads.INCONSISTENT_CONSIGNEES_SQL),
    ("consignee_zip_history", loads.consignee_zip_history, loads.CONSIGNEE_ZIP_HISTORY_SQL),
    ("loads_locations", loads.loads_locations, loads.LOADS_LOCATIONS_SQL),
    ("zip_padding_recovery", loads.zip_padding_recovery, loads.ZIP_PADDING_RECOVERY_SQL),
    ("geocode_drop_report", loads.geocode_drop_report, loads.GEOCODE_DROP_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    sf = os.path.join(data_dir, folder)
    got = rows_of_spark(job(spark, sf))
    want = rows_of_duck(duck(sf), sql)
    assert len(got) == len(want)
    assert got == want


def test_drop_report_partitions_clean_rows(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    z = loads.clean_zip_to_zip_tab(spark, sf).count()
    kept = loads.loads_locations(spark, sf).count()
    dropped = loads.geocode_drop_report(spark, sf).count()
    assert kept + dropped == z


def test_clean_table_keeps_id_counts(spark, data_dir):
    from haulgeo.plans.context import JobContext

    sf = os.path.join(data_dir, "sf0.001")
    loads.clean_zip_to_zip_tab(spark, sf)
    store = JobContext(spark, sf).store
    counts = store.read("zip_to_zip", part="id_counts")
    assert counts.filter("copies > 1").count() > 0
