"""Steps over all records move and interpret them no more often than needed."""
import pytest

from fleetlog.operators import catalog
from fleetlog.plans.fleet import FleetStore
from tests.conftest import make_log_lines

HEADER = "tick,GPS:Date,GPS:Time,GPS:Latitude,GPS:Longitude,yaw"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_reasons_need_no_array_function(spark):
    records = spark.createDataFrame([("f", 1, 3, 4, None, "17:30:39", "x", "1", "NA"), ("f", 2, 4, 4, "2026-03-14", "17:30:39", "7", "1", "2")],
                                    "flight_id string, row_idx long, n_fields int, n_header int, gps_date string, gps_time string, "
                                    "tick_text string, latitude string, longitude string")
    bad = catalog.quarantine_reasons(records)
    assert [(r.row_idx, r.reasons) for r in bad.collect()] == [(1, "short,no_time,bad_tick,no_fix")]
    assert "lambda" not in plan(bad)


def test_receiver_states_leave_attitude_behind(spark, tmp_path):
    lines = make_log_lines(spark, {"a.csv": [HEADER, "0,2026-03-14,17:30:39,50.5,8.25,1", "9,2026-03-14,17:30:40,50.6,8.25,1"]})
    for name in ("log_lines", "survey_log_lines"):
        lines.write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("s", 50.5, 8.25, 0.0, 100.0)], "site_id string, lat0 double, lon0 double, h0 double, radius_m double").write.parquet(
        str(tmp_path / "sites.parquet"))
    store = FleetStore(spark, str(tmp_path))
    assert not {"roll", "pitch", "yaw"} & set(store.receiver_clock.columns)
    assert [tuple(r) for r in store.launch_sites.collect()] == [("a", "s")]
