"""Fleet-level tables: the master flight list and reports built on it.

Everything here works on per-flight rows (one row per flight), so no step
touches raw samples; per-aircraft rankings use a salted two-stage top-k so
that an aircraft flying a large share of all flights is still split.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.gnss_time import utc_date, utc_micros, utc_month
from fleetlog.operators.ordered import previous_values, running_sums

TOPK_SALTS = 64
OVERLAP_BUCKET_US = 3_600_000_000  # interval-join bucket width: one hour


def flight_sites(uploads: DataFrame, sites: DataFrame) -> DataFrame:
    """flight_id, site_id: the latest upload's site, when it is a known site."""
    s = sites.select("site_id").distinct()
    return (uploads.filter(F.col("site_id").isNotNull()).join(s, "site_id", "left_semi")
            .select(F.regexp_replace("file_name", r"\.csv$", "").alias("flight_id"), "site_id"))


def flight_summary(records: DataFrame, clock: DataFrame, track: DataFrame, distance: DataFrame,
                   sites_of_flights: DataFrame) -> DataFrame:
    """One row per flight: aircraft, site, UTC start and end, counts and distance.

    ``records``: flight_id, aircraft_serial per record (every record of the flight).
    """
    base = records.groupBy("flight_id").agg(F.min("aircraft_serial").alias("aircraft_serial"),
                                            F.count(F.lit(1)).alias("n_records"))
    times = clock.groupBy("flight_id").agg(F.min("t_us").alias("start_us"), F.max("t_us").alias("end_us"),
                                           F.count("t_us").alias("n_timed"))
    fixes = track.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_fixes"))
    j = (base.join(sites_of_flights, "flight_id", "left").join(times, "flight_id", "left")
         .join(fixes, "flight_id", "left").join(distance.select("flight_id", "horiz_m"), "flight_id", "left"))
    return j.select(
        "flight_id", "aircraft_serial", "site_id", "start_us", "end_us",
        ((F.col("end_us") - F.col("start_us")) / F.lit(1e6)).alias("duration_s"),
        "n_records", F.coalesce("n_timed", F.lit(0)).cast("bigint").alias("n_timed"),
        F.coalesce("n_fixes", F.lit(0)).cast("bigint").alias("n_fixes"), "horiz_m")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    tiebreak_id: str, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order``, in two stages: top-k within
    (group, salt) first, then top-k of those candidates per group."""
    group = list(group)
    salt = F.pmod(F.xxhash64(F.col(tiebreak_id)), F.lit(TOPK_SALTS))
    s = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cand = s.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def longest_flights_per_aircraft(summary: DataFrame, k: int = 3) -> DataFrame:
    s = summary.filter(F.col("duration_s").isNotNull()).select("aircraft_serial", "flight_id", "duration_s")
    t = top_k_per_group(s, ["aircraft_serial"], [F.col("duration_s").desc(), F.col("flight_id").asc()], k,
                        "flight_id")
    return t.select("aircraft_serial", F.col("rank").cast("int"), "flight_id", "duration_s")


def latest_flights_per_aircraft(summary: DataFrame, k: int = 3) -> DataFrame:
    s = summary.filter(F.col("start_us").isNotNull()).select("aircraft_serial", "flight_id", "start_us",
                                                             "duration_s")
    t = top_k_per_group(s, ["aircraft_serial"], [F.col("start_us").desc(), F.col("flight_id").asc()], k,
                        "flight_id")
    return t.select("aircraft_serial", F.col("rank").cast("int"), "flight_id", "start_us", "duration_s")


def aircraft_daily_usage(summary: DataFrame) -> DataFrame:
    s = summary.filter(F.col("start_us").isNotNull())
    return s.groupBy("aircraft_serial", utc_date(F.col("start_us")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("duration_s").alias("flight_seconds"),
        F.max("duration_s").alias("max_flight_s"))


def rolling_flight_hours(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day hours and flights per aircraft and day flown.

    Each day's totals are spread to the days it counts for and summed by an
    aggregation; only days actually flown are reported.
    """
    spread = daily.select("aircraft_serial", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
                          .alias("day"), "flight_seconds", "n_flights")
    sums = spread.groupBy("aircraft_serial", "day").agg(
        (F.sum("flight_seconds") / 3600).alias("hours_7d"), F.sum("n_flights").cast("bigint").alias("flights_7d"))
    return sums.join(daily.select("aircraft_serial", "day"), ["aircraft_serial", "day"], "left_semi")


def flight_hours_rollup(summary: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Hours by (model, site, month), (model, month), (model) and overall."""
    s = (summary.filter(F.col("start_us").isNotNull())
         .join(aircraft.select("aircraft_serial", "model"), "aircraft_serial", "left")
         .select(F.coalesce("model", F.lit("unknown")).alias("model"), "site_id",
                 utc_month(F.col("start_us")).alias("month"), "duration_s"))
    r = s.rollup("model", "month", "site_id").agg(
        F.count(F.lit(1)).alias("n_flights"), (F.sum("duration_s") / 3600).alias("hours"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "model_site_month").when(F.col("_g") == 1, "model_month")
             .when(F.col("_g") == 3, "model").otherwise("total"))
    return r.select(level.alias("level"), "model", "site_id", "month", "n_flights", "hours")


def flights_outside_service(summary: DataFrame, aircraft: DataFrame) -> DataFrame:
    s = summary.filter(F.col("start_us").isNotNull()).withColumn("day", utc_date(F.col("start_us")))
    a = aircraft.select("aircraft_serial", "commissioned_on", "retired_on", F.lit(True).alias("_reg"))
    j = s.join(a, "aircraft_serial", "left")
    reason = (F.when(F.col("_reg").isNull(), "unregistered")
              .when(F.col("day") < F.col("commissioned_on"), "before_service")
              .when(F.col("retired_on").isNotNull() & (F.col("day") > F.col("retired_on")), "after_retirement"))
    return j.select("flight_id", "aircraft_serial", "day", reason.alias("reason")).filter(F.col("reason").isNotNull())


def pilot_hours(summary: DataFrame, uploads: DataFrame) -> DataFrame:
    u = uploads.select(F.regexp_replace("file_name", r"\.csv$", "").alias("flight_id"),
                       F.trim("pilot_code").alias("pilot_code"))
    j = summary.filter(F.col("start_us").isNotNull()).join(u, "flight_id").filter(F.col("pilot_code").isNotNull())
    return j.groupBy("pilot_code", utc_month(F.col("start_us")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), (F.sum("duration_s") / 3600).alias("hours"),
        F.count_distinct("aircraft_serial").alias("n_aircraft"))


def upload_latency(summary: DataFrame, uploads: DataFrame, late_after_s: float = 30 * 86400.0) -> DataFrame:
    u = uploads.select(F.regexp_replace("file_name", r"\.csv$", "").alias("flight_id"), "first_uploaded_at",
                       "n_uploads")
    j = summary.filter(F.col("end_us").isNotNull()).join(u, "flight_id")
    lat = (utc_micros(F.col("first_uploaded_at")) - F.col("end_us")) / F.lit(1e6)
    return j.select("flight_id", "end_us", "first_uploaded_at", lat.alias("latency_s"),
                    (lat > late_after_s).alias("late"), "n_uploads")


def battery_trend_by_aircraft(battery: DataFrame, summary: DataFrame) -> DataFrame:
    j = battery.join(summary, "flight_id").filter(
        F.col("start_v").isNotNull() & F.col("end_v").isNotNull() & F.col("duration_s").isNotNull() &
        (F.col("duration_s") >= 60))
    rate = (F.col("start_v") - F.col("end_v")) / (F.col("duration_s") / 60)
    return j.groupBy("aircraft_serial", utc_month(F.col("start_us")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(rate).alias("mean_drop_v_per_min"),
        F.max(rate).alias("max_drop_v_per_min"))


def jamming_exposure_by_site(bands: DataFrame, summary: DataFrame, sites: DataFrame) -> DataFrame:
    per_flight = bands.groupBy("flight_id").agg(
        F.max(F.when(F.col("level") == 2, 1).otherwise(0)).alias("_jammed"),
        F.sum(F.when(F.col("level") == 1, F.col("end_s") - F.col("start_s"))).alias("_l1"),
        F.sum(F.when(F.col("level") == 2, F.col("end_s") - F.col("start_s"))).alias("_l2"))
    s = sites.select("site_id", F.trim("site_name").alias("site_name"))
    j = (summary.filter(F.col("start_us").isNotNull() & F.col("site_id").isNotNull())
         .join(s, "site_id").join(per_flight, "flight_id", "left"))
    return j.groupBy("site_id", utc_month(F.col("start_us")).alias("month"), "site_name").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("_jammed") == 1, 1)).alias("n_jammed"),
        F.coalesce(F.sum("_l1"), F.lit(0.0)).alias("band_seconds_l1"),
        F.coalesce(F.sum("_l2"), F.lit(0.0)).alias("band_seconds_l2")).select(
        "site_id", "month", "site_name", "n_flights", "n_jammed", "band_seconds_l1", "band_seconds_l2")


def jamming_hotspots(track: DataFrame, rfi: DataFrame) -> DataFrame:
    j = track.select("flight_id", "row_idx", "lat", "lon").join(
        rfi.select("flight_id", "row_idx", "gps_hw_jamming_state"), ["flight_id", "row_idx"])
    cells = j.select(F.floor(F.col("lat") * 100).cast("bigint").alias("lat_cell"),
                     F.floor(F.col("lon") * 100).cast("bigint").alias("lon_cell"),
                     "flight_id", (F.col("gps_hw_jamming_state") >= 2).alias("_j"))
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count(F.when(F.col("_j"), 1)).alias("n_jammed"),
        F.count_distinct("flight_id").alias("n_flights")).withColumn(
        "jammed_share", F.col("n_jammed") / F.col("n_samples"))


def approx_altitude_quantiles(track: DataFrame, flight_models: DataFrame,
                              qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """Approximate AGL percentiles per model (rank error at most 1/accuracy)."""
    j = track.select("flight_id", "alt_agl").join(flight_models, "flight_id")
    agg = j.groupBy("model").agg(F.percentile_approx("alt_agl", list(qs), accuracy).alias("_v"),
                                 F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("alt_agl_q"))
    return agg.select("model", F.inline(pairs), "n").select("model", "q", "alt_agl_q", "n")


def approx_distinct_pilots(summary: DataFrame, uploads: DataFrame, rsd: float = 0.02) -> DataFrame:
    u = uploads.select(F.regexp_replace("file_name", r"\.csv$", "").alias("flight_id"),
                       F.col("site_id").alias("_site"), "pilot_code")
    j = summary.filter(F.col("start_us").isNotNull()).drop("site_id").join(u, "flight_id").filter(
        F.col("_site").isNotNull())
    return j.groupBy(F.col("_site").alias("site_id"), utc_month(F.col("start_us")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.approx_count_distinct("pilot_code", rsd).alias("pilots"),
        F.approx_count_distinct("aircraft_serial", rsd).alias("aircraft"))


def overlapping_flights(summary: DataFrame, bucket_us: int = OVERLAP_BUCKET_US) -> DataFrame:
    """Pairs of flights of one aircraft whose closed time spans intersect.

    Interval join: every flight is listed in each hour bucket its span
    touches; candidate pairs meet in a shared bucket, and a pair is kept only
    in the bucket holding the later start, so each pair appears once.
    """
    s = summary.filter(F.col("start_us").isNotNull() & F.col("end_us").isNotNull()).select(
        "flight_id", "aircraft_serial", "start_us", "end_us")
    b = s.withColumn("_b", F.explode(F.sequence(F.floor(F.col("start_us") / bucket_us),
                                                F.floor(F.col("end_us") / bucket_us))))
    a = b.select(*[F.col(c).alias(f"a_{c}") for c in b.columns])
    c = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    j = a.join(c, (F.col("a_aircraft_serial") == F.col("b_aircraft_serial")) & (F.col("a__b") == F.col("b__b")) &
               (F.col("a_flight_id") < F.col("b_flight_id")))
    lo = F.greatest("a_start_us", "b_start_us")
    hi = F.least("a_end_us", "b_end_us")
    j = j.filter((lo <= hi) & (F.floor(lo / bucket_us) == F.col("a__b")))
    return j.select(F.col("a_flight_id").alias("flight_a"), F.col("b_flight_id").alias("flight_b"),
                    F.col("a_aircraft_serial").alias("aircraft_serial"), ((hi - lo) / F.lit(1e6)).alias("overlap_s"))


def tick_drift_fit(anchors: DataFrame, bucket_s: int = 86_400, stage=lambda df, label: df) -> DataFrame:
    """Least-squares line of anchor tick against GNSS second per counter segment.

    ``stage(df, label)`` is applied to the per-second segment table, which
    the fit reads three times (for example to store it and cut lineage)."""
    a = anchors.filter(F.col("first_tick").isNotNull()).select("flight_id", "unix", "first_tick")
    bucket = F.floor(F.col("unix") / bucket_s)
    p = previous_values(a, ["flight_id"], ["unix"], ["first_tick"], bucket)
    p = p.withColumn("_reset", F.coalesce((F.col("first_tick") < F.col("prev_first_tick")).cast("long"), F.lit(0)))
    s = running_sums(p, ["flight_id"], ["unix"], ["_reset"], bucket)
    seg = stage(s.select("flight_id", F.col("cum__reset").cast("int").alias("segment"), "unix", "first_tick"),
                "tick_segments")
    keys = ["flight_id", "segment"]
    # Two passes over centred values: a tick counter runs at MHz rates, so the
    # line is nearly exact and the one-pass form Syy - Sxy^2/Sxx would lose
    # most digits of the residual sum to cancellation.
    means = seg.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_seconds"), F.avg("unix").alias("_mx"),
                                   F.avg("first_tick").alias("_my")).filter(F.col("n_seconds") >= 2)
    c = seg.join(means, keys).select(*keys, "n_seconds", "_mx", "_my",
                                     (F.col("unix") - F.col("_mx")).alias("_dx"),
                                     (F.col("first_tick") - F.col("_my")).alias("_dy"))
    slope = F.sum(F.col("_dx") * F.col("_dy")) / F.sum(F.col("_dx") * F.col("_dx"))
    fit = c.groupBy(*keys, "n_seconds", "_mx", "_my").agg(slope.alias("slope"))
    resid = c.join(fit.select(*keys, "slope"), keys).select(
        *keys, (F.col("_dy") - F.col("slope") * F.col("_dx")).alias("_r"))
    rmse = resid.groupBy(*keys).agg(F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse"))
    return fit.join(rmse, keys).select(
        "flight_id", "segment", "n_seconds", "slope",
        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "rmse")


# Grid levels (degrees) for the nearest-site search, finest first.  The last
# level's 3x3 neighbourhood covers the whole globe, so every launch resolves.
SITE_GRID_LEVELS = (0.5, 4.0, 30.0, 180.0)
_R_MIN = 6_356_752.0  # polar radius, m: a safe lower bound for distances on the ellipsoid
_ANTIPODE_SHIFT = 45_000.0  # m: a site's vertical misses the earth's centre, and so its antipode, by less than this


def _cell(lat, lon, g: float):
    n_lon = int(round(360.0 / g))
    return (F.floor((lat + 90.0) / g).cast("int"),
            F.pmod(F.floor((lon + 180.0) / g).cast("int"), F.lit(n_lon)))


def _outside_block_bound(lat, g: float):
    """Lower bound (m) on the horizontal distance from a point at ``lat`` to any site outside the 3x3 cell blocks
    around the point and its antipode: the site is more than ``g`` degrees away from both in latitude, or in
    longitude within the block's latitude band."""
    from math import radians, sin
    if g >= 90.0:
        # The 3x3 block of such cells covers the globe: nothing lies outside.
        return F.lit(float("inf"))
    half = radians(g) / 2
    phi = F.abs(F.radians(lat))
    band = F.least(phi + F.lit(radians(2 * g)), F.lit(radians(90.0)))
    s_lon = F.sqrt(F.greatest(F.cos(phi) * F.cos(band), F.lit(0.0))) * F.lit(sin(half))
    theta = F.least(F.lit(2 * half), 2 * F.asin(F.least(s_lon, F.lit(1.0))))
    return F.lit(0.99 * _R_MIN) * F.sin(theta) - F.lit(_ANTIPODE_SHIFT)


def nearest_sites(points: DataFrame, sites: DataFrame, stage=None) -> DataFrame:
    """Nearest site of each point by horizontal distance in the site's ENU frame.

    ``points``: flight_id, lat, lon, h.  ``sites``: site_id, lat0, lon0, h0.
    Returns flight_id, nearest_site_id, nearest_dist_m (ties to the smaller id).
    Each level is an equi-join on grid cells; no pair outside a point's
    neighbourhood is formed, and a point leaves the search as soon as its best
    candidate is provably nearest.  Horizontal distance shrinks again beyond a
    quarter of the globe, so the cells around a point's antipode are searched too.
    """
    from fleetlog.functions.geo import enu
    remaining = points.select("flight_id", "lat", "lon", "h")
    resolved = None
    for g in SITE_GRID_LEVELS:
        clat, clon = _cell(F.col("lat0"), F.col("lon0"), g)
        keyed = sites.select("site_id", "lat0", "lon0", "h0", clat.alias("_ca"), clon.alias("_co"))
        n_lon = int(round(360.0 / g))
        sides = F.array(*[F.struct(a.alias("ca"), o.alias("co")) for a, o in (
            _cell(F.col("lat"), F.col("lon"), g), _cell(-F.col("lat"), F.col("lon") + 180.0, g))])
        offs = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("do")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
        probes = (remaining.select("*", F.explode(sides).alias("_p")).select("*", F.explode(offs).alias("_o"))
                  .select("flight_id", "lat", "lon", "h", (F.col("_p.ca") + F.col("_o.da")).alias("_ca"),
                          F.pmod(F.col("_p.co") + F.col("_o.do"), F.lit(n_lon)).alias("_co"))
                  .distinct())
        cand = probes.join(keyed, ["_ca", "_co"])
        e, n, _ = enu(F.col("lat"), F.col("lon"), F.coalesce("h", F.lit(0.0)), F.col("lat0"), F.col("lon0"),
                      F.col("h0"))
        best = cand.withColumn("_d", F.sqrt(e * e + n * n)).groupBy("flight_id", "lat").agg(
            F.min_by(F.struct("_d", "site_id"), F.struct("_d", "site_id")).alias("b"))
        best = best.select("flight_id", F.col("b.site_id").alias("nearest_site_id"),
                           F.col("b._d").alias("nearest_dist_m"),
                           (F.col("b._d") <= _outside_block_bound(F.col("lat"), g)).alias("_ok"))
        if stage is not None:
            best = stage(best, f"nearest_site_{g}")
        done = best.filter("_ok").drop("_ok")
        resolved = done if resolved is None else resolved.unionByName(done)
        remaining = remaining.join(done.select("flight_id"), "flight_id", "left_anti")
    return resolved


def launch_site_mismatch(track: DataFrame, flight_sites_df: DataFrame, sites: DataFrame, stage=None) -> DataFrame:
    """Flights whose first fix lies outside the recorded site's radius or nearer another site."""
    from fleetlog.functions.geo import enu
    launch = (track.join(flight_sites_df.filter(F.col("site_id").isNotNull()), "flight_id")
              .groupBy("flight_id", "site_id")
              .agg(F.min_by(F.struct("lat", "lon", "alt_msl"), "row_idx").alias("p"))
              .select("flight_id", F.col("site_id").alias("recorded_site_id"), F.col("p.lat").alias("lat"),
                      F.col("p.lon").alias("lon"), F.col("p.alt_msl").alias("h")))
    s = sites.select("site_id", "lat0", "lon0", "h0", "radius_m")
    rec = launch.join(s.withColumnRenamed("site_id", "recorded_site_id"), "recorded_site_id")
    e, n, _ = enu(F.col("lat"), F.col("lon"), F.coalesce("h", F.lit(0.0)), F.col("lat0"), F.col("lon0"), F.col("h0"))
    rec = rec.withColumn("launch_dist_m", F.sqrt(e * e + n * n))
    near = nearest_sites(rec.select("flight_id", "lat", "lon", "h"), s, stage)
    j = rec.join(near, "flight_id")
    return j.filter((F.col("launch_dist_m") > F.col("radius_m")) | (F.col("nearest_site_id") != F.col("recorded_site_id"))
                    ).select("flight_id", "recorded_site_id", "launch_dist_m", "nearest_site_id", "nearest_dist_m")


WEAR_SIGNALS = ("sag", "esc", "imbalance", "compass")


def flight_wear(summary: DataFrame, sag: DataFrame, esc: DataFrame, imbalance: DataFrame, compass: DataFrame,
                aircraft: DataFrame) -> DataFrame:
    """Aircraft, model, month and the four wear signals of every timed flight; missing signals are NULL.

    The signals come from the per-flight reports of battery sag, controller warming, motor imbalance and
    compass interference.
    """
    return (summary.where(F.col("start_us").isNotNull())
            .select("flight_id", "aircraft_serial", "duration_s", utc_month(F.col("start_us")).alias("month"))
            .join(sag.select("flight_id", F.col("sag_v_per_a").alias("sag")), "flight_id", "left")
            .join(esc.groupBy("flight_id").agg(F.max("rise_per_min").alias("esc")), "flight_id", "left")
            .join(imbalance.select("flight_id", F.col("spread_a").alias("imbalance")), "flight_id", "left")
            .join(compass.select("flight_id", F.abs("corr").alias("compass")), "flight_id", "left")
            .join(aircraft.select("aircraft_serial", "model"), "aircraft_serial", "left")
            .withColumn("model", F.coalesce("model", F.lit("unknown"))))


def aircraft_wear_report(wear: DataFrame) -> DataFrame:
    """Per aircraft and month, the median of each wear signal beside that of all flights of its model."""
    per_model = wear.groupBy("model", "month").agg(*[F.median(s).alias(f"model_{s}") for s in WEAR_SIGNALS])
    per_aircraft = wear.groupBy("aircraft_serial", "month", "model").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum(F.col("duration_s") / 3600).alias("hours"),
        *[F.median(s).alias(s) for s in WEAR_SIGNALS])
    return per_aircraft.join(per_model, ["model", "month"]).select(
        "aircraft_serial", "month", "model", "n_flights", "hours", *WEAR_SIGNALS, *[f"model_{s}" for s in WEAR_SIGNALS])


# SQL statements of the fleet tables above over a table named flight_summary
# (and the registries).  They state each result declaratively and serve as an
# independent check of the DataFrame plans.

AIRCRAFT_DAILY_USAGE_SQL = """
SELECT aircraft_serial, CAST(make_timestamp(start_us) AS DATE) AS day, count(*) AS n_flights,
       sum(duration_s) AS flight_seconds, max(duration_s) AS max_flight_s
FROM flight_summary WHERE start_us IS NOT NULL
GROUP BY 1, 2
"""

ROLLING_FLIGHT_HOURS_SQL = """
WITH d AS (
  SELECT aircraft_serial, CAST(make_timestamp(start_us) AS DATE) AS day, count(*) AS n, sum(duration_s) AS s
  FROM flight_summary WHERE start_us IS NOT NULL GROUP BY 1, 2)
SELECT a.aircraft_serial, a.day, sum(b.s / 3600) AS hours_7d, sum(b.n) AS flights_7d
FROM d a JOIN d b ON a.aircraft_serial = b.aircraft_serial AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2
"""

FLIGHT_HOURS_ROLLUP_SQL = """
WITH f AS (
  SELECT coalesce(a.model, 'unknown') AS model, s.site_id, strftime(make_timestamp(s.start_us), '%Y-%m') AS month,
         s.duration_s
  FROM flight_summary s LEFT JOIN aircraft a USING (aircraft_serial) WHERE s.start_us IS NOT NULL)
SELECT 'model_site_month' AS level, model, site_id, month, count(*) AS n_flights, sum(duration_s / 3600) AS hours
FROM f GROUP BY model, site_id, month
UNION ALL SELECT 'model_month', model, NULL, month, count(*), sum(duration_s / 3600) FROM f GROUP BY model, month
UNION ALL SELECT 'model', model, NULL, NULL, count(*), sum(duration_s / 3600) FROM f GROUP BY model
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(duration_s / 3600) FROM f
"""

LONGEST_FLIGHTS_SQL = """
SELECT * FROM (
  SELECT aircraft_serial,
         CAST(row_number() OVER (PARTITION BY aircraft_serial ORDER BY duration_s DESC, flight_id) AS INT) AS rank,
         flight_id, duration_s
  FROM flight_summary WHERE duration_s IS NOT NULL)
WHERE rank <= 3
"""

LATEST_FLIGHTS_SQL = """
SELECT * FROM (
  SELECT aircraft_serial,
         CAST(row_number() OVER (PARTITION BY aircraft_serial ORDER BY start_us DESC, flight_id) AS INT) AS rank,
         flight_id, start_us, duration_s
  FROM flight_summary WHERE start_us IS NOT NULL)
WHERE rank <= 3
"""

OVERLAPPING_FLIGHTS_SQL = """
SELECT a.flight_id AS flight_a, b.flight_id AS flight_b, a.aircraft_serial,
       (least(a.end_us, b.end_us) - greatest(a.start_us, b.start_us)) / 1e6 AS overlap_s
FROM flight_summary a JOIN flight_summary b
  ON a.aircraft_serial = b.aircraft_serial AND a.flight_id < b.flight_id
 AND a.start_us <= b.end_us AND b.start_us <= a.end_us
WHERE a.start_us IS NOT NULL AND a.end_us IS NOT NULL AND b.start_us IS NOT NULL AND b.end_us IS NOT NULL
"""
