"""Scans in buckets against plain Python over whole flights, with made-up samples."""
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.operators import motion, reports
from fleetlog.operators.ordered import find_runs, row_bucket


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_runs_across_buckets(spark, size):
    rng = random.Random(size)
    rows = [(f, i, rng.choice([1, 1, 1, 2, None]), rng.random()) for f in ("a", "b", None) for i in sorted(rng.sample(range(90), 60))]
    df = spark.createDataFrame(rows, "flight string, i long, kind int, v double").repartition(4)
    got = find_runs(df, ["flight"], ["i"], "kind", row_bucket("i", size), {"a": F.col("v")}, {"z": F.col("v")}, {"top": F.col("v")},
                    {"n": F.lit(1)}).collect()
    expected = []
    for flight, own in itertools.groupby(rows, key=lambda r: r[0]):
        number = itertools.count(1)
        for kind, run in itertools.groupby(own, key=lambda r: r[2]):
            v = [r[3] for r in run]
            expected.append((flight, kind, next(number) if kind else None, v[0], v[-1], max(v), len(v)))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_samples_are_shuffled_once_for_jamming_bands(spark):
    rfi = spark.createDataFrame([], "flight_id string, row_idx long, t_us long, t_rel double, gps_hw_jamind double, gps_hw_jamming_state double")
    plan = reports.jamming_bands(rfi)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(flight_id") == 2  # samples by flight and bucket, then runs by flight


def plain_unwrap(values):
    out, turns, before = [], 0, None
    for v in values:
        if v is not None:
            if before is not None and abs(v - before) > 180:
                turns -= math.copysign(math.ceil((abs(v - before) - 180) / 360), v - before)
            before = v
        out.append(None if v is None else v + 360 * turns)
    return out


def test_unwrapping_and_resampling_over_hours(spark):
    rng, rows = random.Random(8), []
    for flight in "ab":
        t = 1_770_000_000_000_000
        for i in range(300):  # gaps of up to two hours: time buckets with many fixes, one or none
            t += rng.choice([0, 500_000, 1_000_000, 1_000_000, 300_000_000, 7_000_000_000 if i % 40 == 0 else 2_000_000])
            rows.append((flight, i, t, rng.choice([rng.uniform(-180, 180), rng.uniform(-900, 900), None]), rng.random()))
    track = spark.createDataFrame(rows, "flight_id string, row_idx long, t_us long, yaw double, v double").repartition(5)
    got = {(r.flight_id, r.row_idx): r.yaw for r in motion.unwrap_angles(track, ["yaw"]).collect()}
    frames = {}
    for r in motion.resample(track, ["yaw", "v"], fps=0.01, angles=["yaw"]).collect():
        frames.setdefault(r.flight_id, []).append((r.frame, r.t_us, r.yaw, r.v))
    for flight in "ab":
        own = [r for r in rows if r[0] == flight]
        yaw = plain_unwrap([r[3] for r in own])
        assert [got[flight, r[1]] for r in own] == pytest.approx(yaw)
        times = [r[2] for r in own]
        made = sorted(frames[flight])
        assert [f[0] for f in made] == list(range(math.ceil((times[-1] - times[0]) / 100e6)))
        for _, at, angle, v in made:
            k = np.searchsorted(times, at, "right") - 1
            part = (at - times[k]) / (times[k + 1] - times[k])
            assert v == pytest.approx(own[k][4] + part * (own[k + 1][4] - own[k][4]))
            if part == 0 or None in yaw[k : k + 2]:
                assert angle == (yaw[k] if part == 0 else None)
            else:
                assert angle == pytest.approx(yaw[k] + part * (yaw[k + 1] - yaw[k]))
