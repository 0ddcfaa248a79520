import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlog.functions.geo import MATRIX_COLUMNS
from fleetlog.operators import motion as M
from fleetlog.operators import track as T
from fleetlog.operators.ordered import previous_values, row_bucket, running_sums

US = 1_000_000


def _track_df(spark, ts, vals, col="v", flight="f"):
    rows = [(flight, i, int(t * US), None if v is None else float(v)) for i, (t, v) in enumerate(zip(ts, vals))]
    return spark.createDataFrame(rows, f"flight_id string, row_idx bigint, t_us bigint, {col} double")


def test_unwrap(spark):
    df = _track_df(spark, range(7), [170, -170, 0, 180, 0, -175, 175], "yaw")
    out = M.unwrap_angles(df, ["yaw"]).orderBy("row_idx").collect()
    assert [r["yaw"] for r in out] == [170, 190, 360, 540, 360, 185, 175]
    df = _track_df(spark, range(3), [170, None, -170], "yaw")
    assert [r["yaw"] for r in M.unwrap_angles(df, ["yaw"]).orderBy("row_idx").collect()] == [170, None, 190]


def test_resample_and_trim(spark):
    df = _track_df(spark, [0, 0.5, 0.5, 1, 2], [0, 10, 20, 30, 50])
    fr = M.resample(df, ["v"], fps=4).orderBy("frame").collect()
    assert [r["frame"] for r in fr] == list(range(8))
    assert [r["v"] for r in fr] == [0, 5, 20, 25, 30, 35, 40, 45]
    frames = M.resample(df, ["v"], fps=4)
    for off, first in [(-1, 0), (0.5, 2), (0.6, 3), (930, 6)]:
        got = M.trim_start(frames, off, fps=4).agg(F.min("frame")).first()[0]
        assert got == first
    yaw = _track_df(spark, [0, 1], [170, -170], "yaw")
    fr = M.resample(M.unwrap_angles(yaw, ["yaw"]), ["yaw"], fps=4).orderBy("frame").collect()
    assert [r["yaw"] for r in fr] == [170, 175, 180, 185]
    same = _track_df(spark, [3, 3], [1, 2])
    assert M.resample(same, ["v"], fps=4).count() == 0


def test_overview_marks(spark):
    df = _track_df(spark, [0, 0.5, 0.5, 1, 2], [0, 10, 20, 30, 50], "alt_msl")
    df = df.withColumn("yaw", F.lit(0.0)).withColumn("lat", F.lit(1.0)).withColumn("lon", F.lit(2.0))
    out = M.flight_overview(df, fps=4).orderBy("frame").collect()
    assert out[0]["is_start"] and not out[1]["is_start"]
    assert [r["t_rel"] for r in out if r["is_end"]] == [1.75]


def _fixes(spark, pts):
    rows = [("f", i, i * US, float(lat), float(lon), float(h), float(h)) for i, (lat, lon, h) in enumerate(pts)]
    return spark.createDataFrame(rows, "flight_id string, row_idx bigint, t_us bigint, lat double, lon double, "
                                       "alt_msl double, alt_agl double")


def test_ecef_and_enu(spark):
    e = T.ecef_positions(_fixes(spark, [(0, 0, 0), (0, 90, 0), (90, 0, 0)])).orderBy("row_idx").collect()
    assert e[0]["x"] == pytest.approx(6378137) and abs(e[0]["y"]) < 1e-6
    assert e[1]["y"] == pytest.approx(6378137) and abs(e[1]["x"]) < 1e-6
    assert e[2]["z"] == pytest.approx(6356752.314245, abs=1e-6)
    loc = T.local_track(_fixes(spark, [(0, 0, 0), (0, 0.001, 0), (0.001, 0, 0)])).orderBy("row_idx").collect()
    assert (loc[0]["e"], loc[0]["n"], loc[0]["u"]) == (0, 0, 0)
    assert loc[1]["e"] == pytest.approx(111.319491, abs=1e-6) and loc[1]["u"] == pytest.approx(-0.000971, abs=1e-6)
    assert loc[2]["n"] == pytest.approx(110.574276, abs=1e-6) and loc[2]["u"] == pytest.approx(-0.000965, abs=1e-6)


def test_rotation_and_body_points(spark):
    rows = [("f", 0, 0.0, 0.0, 90.0, 0.0, 0.0, 0.0), ("f", 1, 0.0, 0.0, 0.0, 10.0, 20.0, 30.0),
            ("f", 2, 0.0, 30.0, 90.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "flight_id string, frame bigint, roll double, pitch double, yaw double, "
                                     "e double, n double, u double")
    poses = M.with_rotation(df)
    m = poses.orderBy("frame").collect()
    ident = [1, 0, 0, 0, 1, 0, 0, 0, 1]
    assert all(abs(m[0][c] - v) < 1e-12 for c, v in zip(MATRIX_COLUMNS, ident))
    pts = spark.createDataFrame([("Q", "nose", 1.0, 0.0, 0.0)], "model string, point_id string, bx double, "
                                                                  "by double, bz double")
    models = spark.createDataFrame([("f", "Q")], "flight_id string, model string")
    p = M.rotor_point_paths(poses, models, pts).orderBy("frame").collect()
    assert (round(p[1]["e"], 9), round(p[1]["n"], 9), round(p[1]["u"], 9)) == (10, 21, 30)
    assert (round(p[2]["e"], 6), round(p[2]["n"], 6), round(p[2]["u"], 6)) == (0.866025, 0, -0.5)
    # Orthonormal: R^T R = I for an arbitrary attitude.
    r = M.with_rotation(spark.createDataFrame([(12.0, -7.0, 200.0)], "roll double, pitch double, yaw double")).first()
    R = [[r[f"r{i}{j}"] for j in range(3)] for i in range(3)]
    for i in range(3):
        for j in range(3):
            dot = sum(R[k][i] * R[k][j] for k in range(3))
            assert math.isclose(dot, 1.0 if i == j else 0.0, abs_tol=1e-12)


def test_extent_padding(spark):
    rows = [("f", i, float(e), float(n), 2.0) for i, (e, n) in enumerate([(0, -5), (100, 5)])]
    df = spark.createDataFrame(rows, "flight_id string, frame bigint, e double, n double, u double")
    x = M.replay_extent(df).first()
    assert (x["e_span"], x["n_span"], x["u_span"], x["max_span"]) == (100, 10, 60, 100)
    assert (x["u_min"], x["u_max"]) == (-28, 32)


def test_bucketed_scans_match_plain_windows(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        for i in range(40):
            if rnd.random() < 0.2:
                continue
            rows.append((f, i, rnd.choice([None, 1.0, 2.0, 3.0, -4.0])))
    df = spark.createDataFrame(rows, "flight_id string, row_idx bigint, v double")
    w = Window.partitionBy("flight_id").orderBy("row_idx")
    plain = df.select("flight_id", "row_idx",
                      F.lag("v").over(w).alias("lag"),
                      F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lnn"),
                      F.lead("v").over(w).alias("lead"),
                      F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
                      .alias("cum")).orderBy("flight_id", "row_idx").collect()
    for size in (1, 3, 7, 1000):
        b = row_bucket(size=size)
        p1 = previous_values(df, ["flight_id"], ["row_idx"], ["v"], b)
        p2 = previous_values(df, ["flight_id"], ["row_idx"], ["v"], b, ignore_nulls=True, prefix="nn_")
        p3 = previous_values(df, ["flight_id"], ["row_idx"], ["v"], b, reverse=True, prefix="next_")
        c = running_sums(df, ["flight_id"], ["row_idx"], ["v"], b)
        got = (p1.join(p2.select("flight_id", "row_idx", "nn_v"), ["flight_id", "row_idx"])
               .join(p3.select("flight_id", "row_idx", "next_v"), ["flight_id", "row_idx"])
               .join(c.select("flight_id", "row_idx", "cum_v"), ["flight_id", "row_idx"])
               .orderBy("flight_id", "row_idx").collect())
        assert [(r["prev_v"], r["nn_v"], r["next_v"], r["cum_v"]) for r in got] == \
               [(r["lag"], r["lnn"], r["lead"], r["cum"]) for r in plain], size


def test_resample_exact_hit_on_duplicate_time_uses_integer_grid(spark):
    from fleetlog.operators.motion import resample
    t0 = 1_770_000_000_000_000
    # Two fixes share the 35 s instant; 35e6 * (20 / 1e6) is not exactly 700 in floating point.
    rows = [("F", 1, t0, 0.0), ("F", 2, t0 + 35_000_000, 10.0), ("F", 3, t0 + 35_000_000, 20.0),
            ("F", 4, t0 + 36_000_000, 40.0)]
    df = spark.createDataFrame(rows, "flight_id string, row_idx bigint, t_us bigint, v double")
    fr = {r["frame"]: r for r in resample(df, ["v"], 20.0).collect()}
    assert len(fr) == 720
    assert fr[700]["t_us"] == t0 + 35_000_000
    assert fr[700]["v"] == 20.0          # the last of the equal times starts the next segment
    assert fr[699]["v"] == pytest.approx(10.0 * 34.95 / 35.0)
    assert fr[719]["v"] == pytest.approx(20.0 + 20.0 * 0.95)
    # A fractional rate keeps frame times floored: 3 frames per second.
    f3 = sorted((r["frame"], r["t_us"] - t0) for r in resample(df, ["v"], 3.0).collect())
    assert f3[:4] == [(0, 0), (1, 333_333), (2, 666_666), (3, 1_000_000)]
    assert len(f3) == 108
