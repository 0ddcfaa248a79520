"""Learned models: held-out accuracy, a brute-force least-squares fit, and clustering of separated spots."""
import os

import numpy as np
from pyspark.sql import functions as F

from fleetlog.operators import learn
from fleetlog.plans import queries as q


def test_jamming_model_beats_majority_on_held_out_flights(spark, data_dir):
    scored = q.jamming_state_model(spark, os.path.join(data_dir, "sf0.1"))
    test = scored.filter((F.col("split") == "test") & F.col("state").isNotNull() & (F.col("state") >= 0))
    n = test.count()
    assert n > 100
    acc = test.filter(F.col("state") == F.col("predicted_state")).count() / n
    majority = test.groupBy("state").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority
    assert scored.count() == q.rfi_report(spark, os.path.join(data_dir, "sf0.1")).count()


def test_motor_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for model, (a, b) in {"M1": (0.5, 0.002), "M2": (1.0, 0.003)}.items():
        speed = rng.uniform(1000, 9000, 200)
        cur = a + b * speed + rng.normal(0, 0.1, 200)
        rows += [(f"F-{model}", "rfront", float(s), float(c), model) for s, c in zip(speed, cur)]
    # Odd rows: idle motors and blank current are left out of the fit.
    rows += [("F-M1", "rfront", 0.0, 5.0, "M1"), ("F-M1", "rfront", 3000.0, None, "M1")]
    df = spark.createDataFrame(rows, "flight_id string, motor string, speed double, current double, model string")
    fit = {r["model"]: r for r in learn.motor_current_fit(df).collect()}
    for model in ("M1", "M2"):
        sel = [(s, c) for _, _, s, c, m in rows if m == model and s > 0 and c is not None]
        s, c = np.array(sel).T
        slope, intercept = np.polyfit(s, c, 1)
        assert fit[model]["n_fit"] == len(sel)
        assert abs(fit[model]["slope"] - slope) < 1e-9
        assert abs(fit[model]["intercept"] - intercept) < 1e-6


def test_launch_clusters_group_separated_spots(spark):
    spots = {"A": (47.0, 8.0), "B": (47.5, 8.6), "C": (-33.9, 151.2)}
    rows = []
    for name, (lat, lon) in spots.items():
        for i in range(5):
            fid = f"{name}{i}"
            rows.append((fid, 1, lat + i * 1e-5, lon - i * 1e-5, 400.0))
            rows.append((fid, 2, lat + 0.01, lon + 0.01, 450.0))  # later fixes do not count
    track = spark.createDataFrame(rows, "flight_id string, row_idx bigint, lat double, lon double, alt_msl double")
    out = learn.launch_point_clusters(track).collect()
    assert len(out) == 15
    by_spot = {}
    for r in out:
        by_spot.setdefault(r["flight_id"][0], set()).add(r["cluster_id"])
    assert all(len(v) == 1 for v in by_spot.values())
    assert len(set().union(*by_spot.values())) == 3
    assert max(r["dist_m"] for r in out) < 10.0


def test_launch_points_far_apart_have_a_centre_in_reach_each(spark):
    # Made-up flights: a chain of spots 3 km apart, each with a few takeoffs, and many lone spots.
    rows = [(f"c{i}-{j}", 1, 40.0 + i * 0.027, -4.0 + j * 1e-6, 400.0) for i in range(30) for j in range(3)]
    rows += [(f"s{i}", 1, -50.0 + i * 0.2, (i * 37) % 360 - 180.0, 0.0) for i in range(300)]
    track = spark.createDataFrame(rows, "flight_id string, row_idx bigint, lat double, lon double, alt_msl double")
    out = learn.launch_point_clusters(track).collect()
    assert sorted(r.flight_id for r in out) == sorted(r[0] for r in rows)
    assert max(r.dist_m for r in out) <= 5000
    lone = {r.cluster_id for r in out if r.flight_id[0] == "s"}
    assert len(lone) == 300
    assert 8 <= len({r.cluster_id for r in out} - lone) <= 20  # 87 km in clusters of at most 10 km
