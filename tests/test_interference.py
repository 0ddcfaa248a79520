"""Spoofing runs, lost RTK fixes, incidents and wear signals on small made-up flights."""
import os

import pytest

from fleetlog.operators import catalog, fleet, interference, reports
from fleetlog.session import materialize, remove_stored_tables
from tests.conftest import make_log_lines

STATES = "flight_id string, row_idx long, t_us long, t_rel double, spoof_state double, rtk_state double, lat double, lon double"


def states(spark, rows):
    return spark.createDataFrame([("f", i, int(t * 1e6), float(t), s, r, 1.0, 2.0) for i, t, s, r in rows], STATES)


def test_spoofing_runs_end_at_zero_and_null(spark):
    df = states(spark, [(1, 10, 1.0, None), (2, 11, 2.0, None), (3, 12, None, None), (70_000, 13, 3.0, None),
                        (70_001, 9, 1.0, None), (70_002, 14, 0.0, None)])
    got = [(r.run_id, r.start_s, r.end_s, r.n_samples, r.max_state) for r in interference.spoofing_runs(df).orderBy("run_id").collect()]
    assert got == [(1, 10.0, 11.0, 2, 2.0), (2, 13.0, 9.0, 2, 3.0)]


def test_a_run_continues_across_row_blocks(spark):
    df = states(spark, [(65_535, 1, 1.0, None), (65_536, 2, 1.0, None), (131_072, 3, 1.0, None)])
    assert [r.n_samples for r in interference.spoofing_runs(df).collect()] == [3]


def test_rtk_losses_last_until_the_next_fix_or_the_end(spark):
    df = states(spark, [(1, 1, None, 34.0), (2, 2, None, 50.0), (3, 3, None, None), (4, 4, None, 34.0), (5, 5, None, 16.0),
                        (70_000, 7, None, 50.0), (70_001, 8, None, 0.0), (70_002, 10, None, 1.0), (70_003, 12, None, None)])
    got = [(r.row_idx, r.lost_us, r.to_state, r.regained, r.duration_s)
           for r in interference.rtk_fix_losses(df).orderBy("row_idx").collect()]
    assert got == [(4, 4_000_000, 34.0, True, 3.0), (70_001, 8_000_000, 0.0, False, 2.0)]


def test_touching_intervals_form_one_incident(spark):
    hour = 3_600_000_000
    rows = [("f", "jamming", 1, 0, 5, 1), ("f", "spoofing", 1, 5, 5, None), ("f", "rtk", 1, 5, 2 * hour, None),
            ("f", "jamming", 2, hour, hour + 1, 2), ("f", "rtk", 2, 2 * hour + 1, 2 * hour + 1, None), ("g", "rtk", 1, 3, 4, None)]
    df = spark.createDataFrame(rows, "flight_id string, kind string, number long, start_us long, end_us long, level int")
    got = [tuple(r) for r in interference.merge_incidents(df).orderBy("flight_id", "incident_id").collect()]
    assert got == [("f", 1, 0, 2 * hour, 2, 1, 1, 2), ("f", 2, 2 * hour + 1, 2 * hour + 1, 0, 0, 1, None),
                   ("g", 1, 3, 4, 0, 0, 1, None)]


def test_controller_warming_counts_only_spinning_time(spark):
    rows = [("f", 1, "rback", 0.0, 10.0, 20.0), ("f", 2, "rback", 60.0, 10.0, 22.0), ("f", 3, "rback", 90.0, 0.0, 50.0),
            ("f", 4, "rback", 7200.0, 5.0, 25.0), ("f", 5, "rback", 7260.0, 5.0, 26.0), ("f", 6, "rback", 7300.0, None, 90.0),
            ("f", 1, "lback", 0.0, 3.0, 20.0), ("f", 1, "lfront", 0.0, 0.0, 20.0)]
    df = spark.createDataFrame(rows, "flight_id string, row_idx long, motor string, t_rel double, speed double, esctemp double")
    got = {r.motor: tuple(r)[2:] for r in reports.esc_temperature_rise(df).collect()}
    assert got == {"rback": (2.0, 20.0, 26.0, 3.0), "lback": (0.0, 20.0, 20.0, None)}


def test_compass_follows_motor_current(spark):
    def row(flight, amps, z, t=1):
        return (flight, t, amps, "1", "1", "1", "0", "0", z)
    df = spark.createDataFrame(
        [row("f", "1", "10"), row("f", "2", "-12"), row("f", "3", "14"), row("f", "x", "99"), row("f", "9", "99", None),
         row("g", "1", "5"), row("h", None, "5")],
        "flight_id string, t_us long, motor_current_rfront string, motor_current_lfront string, motor_current_lback string, "
        "motor_current_rback string, mag_x string, mag_y string, mag_z string")
    got = {r.flight_id: r for r in reports.compass_motor_interference(df).collect()}
    assert set(got) == {"f", "g"} and got["f"].n_rows == 3
    assert (got["f"].corr, got["f"].field_per_a) == (pytest.approx(1), pytest.approx(2))
    assert got["g"].corr is None and got["g"].field_per_a is None


def test_binding_overrides(spark):
    lines = make_log_lines(spark, {"a.csv": ["relativeHeight,GPS:Lat,controller,IMU_ATTI(0):roll"], "b.csv": ["GPS:Latitude,roll"]})
    rules = catalog.overridden_rules({"latitude": ["GPS:Latitude", "gps:lat"], "roll": ["IMU_ATTI(0):roll"]})
    got = {(r.flight_id, r.channel): (r.usual_header, r.chosen_header) for r in catalog.binding_overrides(lines, rules).collect()
           if r.overridden}
    assert got == {("a", "latitude"): ("relativeHeight", "GPS:Lat"), ("a", "roll"): ("controller", "IMU_ATTI(0):roll")}
    with pytest.raises(ValueError):
        catalog.overridden_rules({"speed": ["x"]})


def test_stored_tables_can_be_removed(spark):
    stored = materialize(spark.range(3), "numbers")
    files = [f.removeprefix("file://") for f in stored.inputFiles()]
    remove_stored_tables(spark)
    assert files and not any(os.path.exists(f) for f in files)


def test_poses_near_bands_include_both_ends_of_the_margin(spark):
    s, hour = 1_000_000, 3_600_000_000
    bands = spark.createDataFrame([("f", 1, 10 * s, 12 * s), ("f", 2, 14 * s, 14 * s), ("f", 3, 9 * hour, 9 * hour),
                                   ("g", 1, 50 * s, 20 * s)], "flight_id string, band_id long, first_us long, last_us long")
    times = {"f": [*range(0, 25), 3600 * 9 + 2], "g": [30]}
    frames = spark.createDataFrame([(f, k, t * s, 1.0, 2.0, 3.0, 0.0, None if t == 11 else 0.0, 90.0) for f in times
                                    for k, t in enumerate(times[f])],
                                   "flight_id string, frame long, t_us long, e double, n double, u double, roll double, pitch double, yaw double")
    got = {(r.band_id, r.frame): r for r in interference.poses_near_bands(bands, frames, margin_s=2).collect()}
    assert sorted(got) == [(1, k) for k in range(8, 15)] + [(2, k) for k in range(12, 17)] + [(3, 25)]
    assert [got[1, k].in_band for k in range(8, 15)] == [False, False, True, True, True, False, False]
    assert got[1, 8].t_rel == -2.0 and got[1, 11].r00 is None and got[1, 11].r22 is None
    assert got[1, 10].r00 == pytest.approx(1.0) and got[1, 10].r01 == pytest.approx(0.0)


def test_wear_report_compares_aircraft_with_their_model(spark):
    march = 1_773_000_000_000_000  # in March 2026
    summary = spark.createDataFrame([("a1", "A", march, 1800.0), ("a2", "A", march, 1800.0), ("b1", "B", march, 60.0),
                                     ("c1", "C", march, None), ("d1", "A", None, None)],
                                    "flight_id string, aircraft_serial string, start_us long, duration_s double")
    sag = spark.createDataFrame([("a1", 0.1), ("a2", 0.3), ("b1", 0.5), ("d1", 9.0)], "flight_id string, sag_v_per_a double")
    esc = spark.createDataFrame([("a1", 1.0), ("a1", 4.0), ("a1", None)], "flight_id string, rise_per_min double")
    imbalance = spark.createDataFrame([("b1", 2.0)], "flight_id string, spread_a double")
    compass = spark.createDataFrame([("a1", -0.5), ("a2", None)], "flight_id string, corr double")
    aircraft = spark.createDataFrame([("A", "Q4"), ("B", "Q4")], "aircraft_serial string, model string")
    wear = fleet.flight_wear(summary, sag, esc, imbalance, compass, aircraft)
    got = [tuple(r) for r in fleet.aircraft_wear_report(wear).orderBy("aircraft_serial").collect()]
    assert got == [("A", "2026-03", "Q4", 2, 1.0, pytest.approx(0.2), 4.0, None, 0.5, 0.3, 4.0, 2.0, 0.5),
                   ("B", "2026-03", "Q4", 1, pytest.approx(1 / 60), 0.5, None, 2.0, None, 0.3, 4.0, 2.0, 0.5),
                   ("C", "2026-03", "unknown", 1, None, None, None, None, None, None, None, None, None)]
