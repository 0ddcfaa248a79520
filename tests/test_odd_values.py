"""Single odd cells and flights must not end a job or spoil the others' results (all input is made up)."""
import pytest
from pyspark.sql import functions as F

from fleetlog.functions.csvtext import split_csv_line, split_csv_raw
from fleetlog.functions.geo import rotation
from fleetlog.functions.gnss_time import gnss_unix_seconds
from fleetlog.operators import clock, learn, motion, reports


@pytest.mark.parametrize("cell", ["x" * 1_000_000, 'a""' * 50_000, "a,b" * 5_000])
def test_long_quoted_cells_are_split(spark, cell):
    df = spark.createDataFrame([(f'1,"{cell}",2',)], "line string")
    row = df.select(split_csv_line(F.col("line")).alias("cells"), split_csv_raw(F.col("line")).alias("raw")).first()
    assert row.cells == ["1", cell.replace('""', '"'), "2"]
    assert ",".join(row.raw) == f'1,"{cell}",2'


def test_times_are_neither_cut_nor_refused_for_their_length(spark):
    df = spark.createDataFrame([("20260314", "73039"), ("20260314", "1730391"), ("2026-03-14", "17:30:39.1234567"),
                                ("2026-03-14", "17:30:39")], "d string, t string")
    got = [r[0] for r in df.select(gnss_unix_seconds(F.col("d"), F.col("t"))).collect()]
    assert got == [1773473439, None, 1773509439, 1773509439]


def test_ticks_too_far_apart_for_a_long(spark):
    rows = [("f", 1, 100, -9 * 10**18), ("f", 2, 100, 9 * 10**18), ("f", 3, 101, 5)]
    out = clock.flight_clock(spark.createDataFrame(rows, "flight_id string, row_idx long, unix long, tick long")).collect()
    assert len(out) == 3 and all(0 <= r.fraction < 1 for r in out)


def test_correlation_of_a_constant_channel_is_null(spark):
    rows = [("f", 0.1, 1.0, 2.0, 5.0), ("f", 0.1, 2.0, 3.0, 1.0), ("g", 1.0, 1.0, 7.0, 4.0), ("g", 2.0, 2.0, 7.0, 2.0)]
    df = spark.createDataFrame(rows, "flight_id string, gps_hw_jamind double, gps_num_sv double, gps_hw_noiseperms double, gps_hw_agccnt double")
    out = {r.flight_id: r for r in reports.rfi_correlation(df).collect()}
    assert out["f"].corr_sv is None and out["g"].corr_noise is None
    assert out["g"].corr_sv == pytest.approx(1) and out["g"].corr_agc == pytest.approx(-1)


def test_battery_line(spark):
    rows = [("f", 22.0, -10.0), ("f", 21.0, -20.0), ("f", 23.0, 5.0), ("g", 22.0, -3.0), ("h", None, -3.0)]
    out = {r.flight_id: r for r in reports.battery_sag_under_load(
        spark.createDataFrame(rows, "flight_id string, battery_v double, battery_a double")).collect()}
    assert set(out) == {"f", "g"} and out["f"].n_rows == 2
    assert (out["f"].sag_v_per_a, out["f"].rest_v) == (pytest.approx(0.1), pytest.approx(23.0))
    assert out["g"].sag_v_per_a is None and out["g"].rest_v is None


def test_motor_fit_with_a_single_sample(spark):
    motors = spark.createDataFrame([("f", "rfront", 100.0, 5.0)], "flight_id string, motor string, speed double, current double")
    out = learn.motor_fault_scores(motors, spark.createDataFrame([("f", "M1")], "flight_id string, model string")).collect()
    assert len(out) == 1 and out[0].mean_residual_a == 0 and out[0].score is None


def test_null_angle_gives_null_matrix(spark):
    df = spark.createDataFrame([(1.0, 2.0, None)], "r double, p double, y double")
    assert set(df.select(*rotation(F.col("r"), F.col("p"), F.col("y"))).first()) == {None}


def test_long_gap_and_trimmed_frames(spark):
    rows = [("f", 1, 0, 0.0), ("f", 2, 5_000 * 10**6, 5000.0)]
    track = spark.createDataFrame(rows, "flight_id string, row_idx long, t_us long, x double")
    frames = motion.resample(track, ["x"], fps=2).orderBy("frame").collect()
    assert [r.frame for r in frames] == list(range(10_000)) and frames[9_999].x == pytest.approx(4999.5)
    trimmed = motion.resample(track, ["x"], fps=2, offset_s=4_000).orderBy("frame").collect()
    assert [(r.frame, r.t_rel) for r in trimmed] == [(k, (k - 8_000) / 2) for k in range(8_000, 10_000)]
    late = motion.resample(track, ["x"], fps=2, offset_s=9_000).collect()
    assert sorted(r.frame for r in late) == [9_998, 9_999]
