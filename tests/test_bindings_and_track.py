from pyspark.sql import functions as F

from fleetlog.functions import bindings as B
from fleetlog.operators import clock as C
from fleetlog.operators import track as T
from fleetlog.sources.logs import bind_positions, log_files
from tests.conftest import make_log_lines


def _bound(spark, header, spec):
    ll = make_log_lines(spark, {"h.csv": [header]})
    f = bind_positions(log_files(ll), spec).first()
    return {n: (f["headers"][f[f"p_{n}"] - 1] if f[f"p_{n}"] else None) for n in spec}


def test_exact_wins_and_angle_rules(spark):
    b = _bound(spark, "GPS:dateTimeStamp,gps:date,GPS:TIME,rollRate,gyroRoll,IMU:roll", B.CLOCK_CHANNELS)
    assert b["gps_date"] == "gps:date" and b["gps_time"] == "GPS:TIME"
    assert _bound(spark, "rollRate,gyroRoll,IMU:roll", B.TRACK_CHANNELS)["roll"] == "IMU:roll"
    # Literal substring binding: "controller" contains "roll", "relative" contains "lat".
    assert _bound(spark, "Controller:sig_level:D,IMU:roll", B.TRACK_CHANNELS)["roll"] == "Controller:sig_level:D"
    assert _bound(spark, "relativeHeight,GPS:Lat", B.TRACK_CHANNELS)["latitude"] == "relativeHeight"


def test_attitude_spec_has_65_columns():
    assert 3 + len(B.SHARED_TIDY) + len(B.ATTITUDE_CHANNELS) == 65
    assert list(B.ATTITUDE_CHANNELS)[-4:] == ["battery_voltage", "battery_current", "battery_percent", "battery_temp"]


def _track_df(spark, rows, header="GPS:Date,GPS:Time,GPS:Latitude,GPS:Longitude,IMU_ATTI(0):alti:D[meters],"
                                  "General:relativeHeight,IMU:roll,IMU:pitch,IMU:yaw"):
    ll = make_log_lines(spark, {"t.csv": [header] + rows})
    ck = C.flight_clock(C.clock_records(ll, B.TRACK_CHANNELS))
    return T.flight_track(ck, keep_raw_heights=True)


def _track(spark, rows):
    return _track_df(spark, rows).orderBy("row_idx").collect()


def test_altitude_fallbacks_and_attitude_defaults(spark):
    d = "2025-12-09"
    rows = [f"{d},17:30:39,1,2,400,5,,1,", f"{d},17:30:40,1,2,,5,,1,",
            f"{d},17:30:41,1,2,400,,,1,", f"{d},17:30:42,1,2,,,,1,",
            f"{d},17:30:43,0,0,,,,,", f"{d},17:30:44,,8,,,,,", f",,1,2,,,,,7"]
    out = _track(spark, rows)
    assert [(r["alt_msl"], r["alt_agl"]) for r in out] == [(400, 5), (5, 5), (400, 400), (0, 0), (0, 0)]
    assert all(r["roll"] == 0.0 for r in out)  # roll blank on every record
    assert out[4]["pitch"] is None  # pitch exists elsewhere in the flight
    assert all(r["yaw"] is None for r in out)  # yaw only on a dropped row
    usage = T.altitude_source_usage(_track_df(spark, rows)).first()
    assert (usage["msl_from_relative"], usage["msl_zero"], usage["agl_from_altitude"], usage["agl_zero"]) == (1, 2, 1, 2)


def test_single_fix_flight_dropped(spark):
    assert _track(spark, ["2025-12-09,17:30:39,1,2,,,,,", "2025-12-09,17:30:40,,2,,,,,"]) == []


def test_magnetometer_bindings_list_thirteen_columns(spark):
    from fleetlog.functions import bindings as B
    from fleetlog.operators.catalog import channel_bindings
    lines = make_log_lines(spark, {"f.csv": ["GPS:Date,GPS:Time,Clock:Tick#,IMU_ATTI(0):magYaw,IMU_ATTI(0):magX,"
                                             "IMU_ATTI(0):magY,IMU_ATTI(0):magZ", "2026-03-14,17:30:39,1,2,3,4,5"]})
    rows = channel_bindings(lines, B.MAGNETOMETER_CHANNELS).orderBy("ordinal").collect()
    assert [r["column"] for r in rows][-3:] == ["mag_x", "mag_y", "mag_z"]
    assert len(rows) == 13
    # mag+y binds the earlier magYaw header, as the substring rule says.
    assert rows[-2]["header"] == "IMU_ATTI(0):magYaw"
