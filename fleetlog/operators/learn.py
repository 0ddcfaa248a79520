"""Models learned from the fleet's own telemetry.

* A classifier of the receiver's jamming state from noise, AGC and the
  jamming indicator, trained on a deterministic subset of flights and scored
  on every sample (held-out flights give an honest accuracy).
* Per aircraft model, the normal relation of motor current to speed, fitted
  by least squares with aggregate functions; flights are scored by how far
  each motor departs from it.
* Clusters of flights' takeoff points found by k-means in Earth-centred
  coordinates, iterated until the centres settle.
"""
from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.geo import ecef
from fleetlog.session import materialize

JAM_FEATURES = ("gps_hw_noiseperms", "gps_hw_agccnt", "gps_hw_jamind")
HOLDOUT_BUCKETS = 5  # one flight in five is held out for evaluation


def holdout_flag(flight_id) -> F.Column:
    """Deterministic flight-level split: True for held-out (test) flights."""
    return F.pmod(F.xxhash64(flight_id), F.lit(HOLDOUT_BUCKETS)) == 0


def jamming_state_model(rfi: DataFrame, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """Trains on training flights' samples with a known state; scores every sample.

    Output: flight_id, row_idx, split, state, predicted_state, confidence.
    Missing features are encoded as 0 plus a presence indicator.
    """
    feats = []
    df = rfi.withColumn("split", F.when(holdout_flag(F.col("flight_id")), "test").otherwise("train"))
    for c in JAM_FEATURES:
        df = df.withColumn(f"_{c}", F.coalesce(F.col(c), F.lit(0.0))).withColumn(
            f"_{c}_present", F.col(c).isNotNull().cast("double"))
        feats += [f"_{c}", f"_{c}_present"]
    df = df.withColumn("state", F.round("gps_hw_jamming_state").cast("int"))
    labelled = df.filter(F.col("state").isNotNull() & (F.col("state") >= 0))
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, seed=seed)
    train = labelled.filter(F.col("split") == "train").withColumn("label", F.col("state").cast("double"))
    if train.isEmpty():  # nothing to learn from
        return df.select("flight_id", "row_idx", "split", "state", F.lit(None).cast("int").alias("predicted_state"),
                         F.lit(None).cast("double").alias("confidence"))
    model = Pipeline(stages=[assembler, tree]).fit(train)
    scored = model.transform(df)
    return scored.select(
        "flight_id", "row_idx", "split", "state",
        F.col("prediction").cast("int").alias("predicted_state"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def motor_current_fit(motors: DataFrame) -> DataFrame:
    """Per aircraft model: least-squares line current = a + b·speed over
    spinning samples, with the residual spread."""
    s = motors.filter((F.col("speed") > 0) & F.col("current").isNotNull())
    g = s.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_fit"),
        F.avg("current").alias("_current"), F.avg("speed").alias("_speed"),
        F.regr_sxx("current", "speed").alias("_sxx"), F.regr_sxy("current", "speed").alias("_sxy"),
        F.regr_syy("current", "speed").alias("_syy"))
    # Without any spread in speed there is no line, only the mean current.
    g = g.withColumn("slope", F.coalesce(F.try_divide("_sxy", "_sxx"), F.lit(0.0)))
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("slope"), F.lit(0.0))
    return g.select("model", "n_fit", "slope", (F.col("_current") - F.col("slope") * F.col("_speed")).alias("intercept"),
                    F.sqrt(sse / F.greatest(F.col("n_fit") - 2, F.lit(1))).alias("resid_sd"))


def motor_fault_scores(motors: DataFrame, flight_models: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Scores each flight's motors by their mean departure from the model's
    normal current at the same speed, in units of the model's residual spread.

    ``motors``: flight_id, motor, speed, current (one row per sample and motor).
    """
    fit = motor_current_fit(motors.join(flight_models, "flight_id"))
    # Means and centred sums per flight and motor give the residuals, so samples never meet the few models.
    per = motors.filter((F.col("speed") > 0) & F.col("current").isNotNull()).groupBy("flight_id", "motor").agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("current").alias("_current"), F.avg("speed").alias("_speed"),
        F.regr_sxx("current", "speed").alias("_sxx"), F.regr_sxy("current", "speed").alias("_sxy"),
        F.regr_syy("current", "speed").alias("_syy"))
    slope = F.col("slope")
    spread = F.greatest(F.col("_syy") - slope * F.col("_sxy") * 2 + slope * slope * F.col("_sxx"), F.lit(0.0))
    per = (per.join(flight_models, "flight_id").join(fit, "model")
           .withColumn("mean_residual_a", F.col("_current") - (F.col("intercept") + slope * F.col("_speed")))
           .withColumn("rms_residual_a", F.sqrt(F.col("mean_residual_a") ** 2 + spread / F.col("n_samples"))))
    z = F.when(F.col("resid_sd") > 0, F.col("mean_residual_a") / (F.col("resid_sd") / F.sqrt(F.col("n_samples"))))
    return per.select("flight_id", "motor", "model", "n_samples", "mean_residual_a", "rms_residual_a",
                      z.alias("score"), F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("flagged"))


XYZ = ("x", "y", "z")


def launch_point_clusters(track: DataFrame, max_dist_m: float = 5000.0, tol_m: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Clusters each flight's first fix (smallest row index).

    Points are clustered in Earth-centred metres, so distances are true
    chord lengths anywhere on the globe; k-means iterates until no centre
    moves more than ``tol_m``.  There are as many clusters as it takes for
    every point to lie within ``max_dist_m`` of its centre.  Output: flight_id, cluster_id, lat, lon,
    centre_lat, centre_lon, dist_m, cluster_size.
    """
    first = track.groupBy("flight_id").agg(F.min_by(F.struct("lat", "lon"), "row_idx").alias("p"))
    pts = first.select("flight_id", "p.lat", "p.lon")
    pts = materialize(pts.withColumns(dict(zip(XYZ, ecef(F.col("lat"), F.col("lon"), F.lit(0.0)), strict=True))), "launch_points")
    places = materialize(pts.groupBy(*XYZ).agg(F.count(F.lit(1)).alias("weight")), "launch_places")
    centres = settled_centres(places, max_dist_m, tol_m, max_iter).withColumn("cluster_id", F.monotonically_increasing_id())
    members = nearest_centres(places, centres, max_dist_m).select(*XYZ, F.col("near.*"))
    members = materialize(pts.join(members, list(XYZ)).join(centres.select("cluster_id", F.struct(*XYZ).alias("centre")), "centre"),
                          "launch_members")
    sizes = members.groupBy("cluster_id").agg(F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
                                              F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("flight_id", "cluster_id", "lat", "lon", "centre_lat", "centre_lon",
                                                    F.sqrt("d2").alias("dist_m"), "cluster_size")


def _cell(size: float) -> list[F.Column]:
    return [F.floor(F.col(c) / size).alias(i) for c, i in zip(XYZ, "ijk", strict=True)]


def _seen_around(centres: DataFrame, size: float, *columns: str) -> DataFrame:
    """Centres as the struct ``centre``, once for each cell (i, j, k) of their own and the adjacent ones."""
    at = centres.select(F.struct(*columns, *XYZ).alias("centre"), *_cell(size))
    for c in "ijk":
        at = at.withColumn("step", F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)]))).withColumn(c, F.col(c) + F.col("step")).drop("step")
    return at


def _squared_distance() -> F.Column:
    return sum((F.col(c) - F.col(f"centre.{c}")) ** 2 for c in XYZ)


def nearest_centres(places: DataFrame, centres: DataFrame, reach_m: float) -> DataFrame:
    """Places with ``near``, the squared distance ``d2`` and position ``centre`` of the nearest centre in reach, or NULL.

    Places meet only the centres of their own and the adjacent cells, which are as wide as the reach.
    """
    d2 = _squared_distance()
    return (places.select(*XYZ, "weight", *_cell(reach_m)).join(_seen_around(centres, reach_m), ["i", "j", "k"], "left")
            .groupBy(*XYZ, "weight").agg(F.min(F.when(d2 <= reach_m**2, F.struct(d2.alias("d2"), "centre"))).alias("near")))


def heaviest_in_reach(centres: DataFrame, reach_m: float) -> DataFrame:
    """Centres (x, y, z, weight) without a heavier one in reach, so that one spot across a cell's edge has one centre."""
    own = centres.select(*XYZ, "weight", *_cell(reach_m)).alias("a")
    other = _seen_around(centres, reach_m, "weight").alias("b")
    heavier = F.struct("centre.weight", *[f"centre.{c}" for c in XYZ]) > F.struct("a.weight", *XYZ)
    same_cell = reduce(and_, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in "ijk"])
    return own.join(other, same_cell & heavier & (_squared_distance() <= reach_m**2), "left_anti").select(*XYZ, "weight")


def settled_centres(places: DataFrame, reach_m: float, tol_m: float, max_iter: int) -> DataFrame:
    """K-means centres (x, y, z) of weighted places, with one within ``reach_m`` of every place.

    Places without a centre in reach found new ones at the means of small cells.  Each step lowers the sum of squared
    distances, counted up to the reach, so this ends.
    """
    mean = [*[(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in XYZ], F.sum("weight").alias("weight")]
    own_cell = F.array(*_cell(reach_m / 2))  # its diagonal is in reach
    centres = materialize(heaviest_in_reach(places.groupBy(own_cell.alias("cell")).agg(*mean), reach_m), "centres")
    rounds = 0
    while True:
        rounds += 1
        found = nearest_centres(places, centres, reach_m).select(
            *XYZ, "weight", F.col("near.centre").alias("centre"), F.when(F.col("near").isNull(), own_cell).alias("cell"))
        step = F.sqrt(_squared_distance())
        means = materialize(found.groupBy("centre", "cell").agg(*mean).withColumn("step", step), "centres")
        founded, moved = means.agg(F.count(F.when(F.col("step").isNull(), 1)), F.max("step")).first()
        if not founded and ((moved or 0) <= tol_m or rounds >= max_iter):
            return centres.select(*XYZ)  # those that all places were found to have in reach
        centres = means.where("step IS NOT NULL").select(*XYZ, "weight")
        if founded:
            centres = materialize(centres.unionAll(heaviest_in_reach(means.where("step IS NULL"), reach_m)), "centres")
