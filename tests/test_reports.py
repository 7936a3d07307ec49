"""Profiling, quality and summary jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from table_compare import duck, rows_of_duck, rows_of_spark
from haulgeo.plans import reports

CASES = [
    ("profile_clean_tabs", reports.profile_clean_tabs, reports.PROFILE_CLEAN_TABS_SQL),
    ("lane_rate_metrics", reports.lane_rate_metrics, reports.LANE_RATE_METRICS_SQL),
    ("clean_comment_text", reports.clean_comment_text, reports.CLEAN_COMMENT_TEXT_SQL),
    ("carrier_price_summary", reports.carrier_price_summary, reports.CARRIER_PRICE_SUMMARY_SQL),
    ("state_lane_volumes", reports.state_lane_volumes, reports.STATE_LANE_VOLUMES_SQL),
    ("lane_history", reports.lane_history, reports.LANE_HISTORY_SQL),
    ("repeated_load_ids", reports.repeated_load_ids, reports.REPEATED_LOAD_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    sf = os.path.join(data_dir, folder)
    got = rows_of_spark(job(spark, sf))
    want = rows_of_duck(duck(sf), sql)
    assert len(got) == len(want)
    assert got == want


def test_approx_profile_within_tolerance(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    exact = {r["table_name"]: r.asDict() for r in reports.profile_clean_tabs(spark, sf).collect()}
    approx = {r["table_name"]: r.asDict() for r in reports.approx_profile_clean_tabs(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for t, row in exact.items():
        for k, v in row.items():
            if k.startswith("dstc_"):
                assert abs(approx[t][k] - v) <= 0.05 * v
            else:
                assert approx[t][k] == v


def test_validate_raw_tabs_counts_every_check(spark, data_dir):
    from haulgeo.operators.quality import CHECKS

    rows = reports.validate_raw_tabs(spark, os.path.join(data_dir, "odd")).collect()
    assert len(rows) == 3 * len(CHECKS)
    by = {(r["tab"], r["check"]): r["bad_rows"] for r in rows}
    con = duck(os.path.join(data_dir, "odd"))
    n_null = con.execute("select count(*) from raw_data where Shipment_ is null").fetchall()[0][0]
    assert by[("raw_data", "null_load_id")] == n_null
    n_state = con.execute("select count(*) from raw_zip_to_zip where State is null").fetchall()[0][0]
    assert by[("raw_zip_to_zip", "null_state")] == n_state


def test_tab_reconciliation_flags_missing_and_differing(spark, data_dir):
    rows = reports.tab_reconciliation(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for r in rows:
        assert (not (r["in_data"] and r["in_accessorials"] and r["in_zip_to_zip"])) or r["differing"]
        assert list(r["differing"]) == sorted(r["differing"])


def test_raw_rows_stay_in_place_when_copies_are_counted(spark, capsys):
    from haulgeo.operators.quality import with_copies

    # Load ids made up for the test.
    raw = spark.createDataFrame([("7-SH",), ("7-SH",), ("8-SH",), ("PENDING",), (None,)], "Shipment_ string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables too large to be sent to all tasks.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most_sent in (10, 0):
            rows = with_copies(raw, most_sent)
            got = sorted((r["Shipment_"] or "", (r["__copies"] or 0) > 1) for r in rows.collect())
            assert got == [("", False), ("7-SH", True), ("7-SH", True), ("8-SH", False), ("PENDING", False)]
            capsys.readouterr()
            rows.explain()
            assert ("SortMergeJoin" in capsys.readouterr().out) == (most_sent == 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
