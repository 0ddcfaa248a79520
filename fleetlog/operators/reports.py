"""Radio-interference, battery, motor and GNSS report tables at native rate."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.bindings import MOTORS
from fleetlog.functions.numeric import to_double
from fleetlog.operators.ordered import find_runs, previous_values, row_bucket
from fleetlog.session import materialize

RFI_REPORT_CHANNELS = ("gps_num_sv", "gps_hw_noiseperms", "gps_hw_agccnt", "gps_hw_jamind",
                       "gps_hw_jamming_state", "battery_v", "battery_a")


def timed_rows(clock: DataFrame) -> DataFrame:
    """Rows with a valid time and t_rel, seconds since the flight's first
    such row by row index."""
    timed = clock.filter(F.col("t_us").isNotNull())
    # Stored, so that its true size is known: while it is small, the rows need no shuffle to be joined with it.
    t0 = materialize(timed.groupBy("flight_id").agg(F.min_by("t_us", "row_idx").alias("_t0")), "flight_starts")
    return timed.join(t0, "flight_id").withColumn("t_rel", (F.col("t_us") - F.col("_t0")) / F.lit(1e6)).drop("_t0")


def rfi_report(clock: DataFrame) -> DataFrame:
    """Satellites, noise, AGC, jamming indicator and state, battery V and A."""
    t = timed_rows(clock)
    return t.select(
        "flight_id", "row_idx", "t_us", "t_rel",
        *[to_double(F.col(c)).alias(c) for c in ("gps_num_sv", "gps_hw_noiseperms", "gps_hw_agccnt",
                                                  "gps_hw_jamind", "gps_hw_jamming_state")],
        (to_double(F.col("battery_voltage")) / 1000).alias("battery_v"),
        (to_double(F.col("battery_current")) / 1000).alias("battery_a"))


def motor_report(clock: DataFrame, metrics=("current", "pwm", "speed")) -> DataFrame:
    """One row per timed sample and motor with the requested metrics, unscaled."""
    t = timed_rows(clock)
    motors = F.array(*[
        F.struct(F.lit(m.lower()).alias("motor"),
                 *[to_double(F.col(f"motor_{k}_{m.lower()}")).alias(k) for k in metrics])
        for m in MOTORS])
    return (t.select("flight_id", "row_idx", "t_rel", F.inline(motors))
            .select("flight_id", "row_idx", "motor", "t_rel", *metrics))


def jamming_runs(rfi: DataFrame, time: str, start: str, end: str) -> DataFrame:
    """Maximal runs of samples (by row index) with jamming class 1 or 2, and ``time`` at their ``start`` and ``end``.

    A missing state counts as none; flights without any jamming indicator have no runs.
    """
    state = F.coalesce(F.col("gps_hw_jamming_state"), F.lit(0.0))
    classed = rfi.withColumn("level", F.when(state >= 2, 2).when(state == 1, 1))
    runs = find_runs(classed, ["flight_id"], ["row_idx"], "level", row_bucket(),
                     first={start: F.col(time)}, last={end: F.col(time)},
                     total={"n_samples": F.lit(1), "_indicated": F.col("gps_hw_jamind").isNotNull().cast("long")})
    indicated = F.sum("_indicated").over(Window.partitionBy("flight_id"))
    return (runs.withColumn("_indicated", indicated).where("_indicated > 0 AND level IS NOT NULL")
            .withColumnRenamed("run", "band_id").drop("_indicated"))


def jamming_bands(rfi: DataFrame) -> DataFrame:
    """Level, start, end and samples of every jamming band."""
    return jamming_runs(rfi, "t_rel", "start_s", "end_s").select("flight_id", "band_id", "level", "start_s", "end_s", "n_samples")


def channel_availability(rfi: DataFrame) -> DataFrame:
    """Whether each flight has any value in each RFI channel."""
    agg = rfi.groupBy("flight_id").agg(*[(F.count(c) > 0).alias(c) for c in RFI_REPORT_CHANNELS])
    return agg.unpivot("flight_id", list(RFI_REPORT_CHANNELS), "channel", "present")


def battery_per_flight(clock: DataFrame) -> DataFrame:
    """Start, end and lowest voltage, charge used, peak temperature, mean current."""
    t = clock.filter(F.col("t_us").isNotNull()).select(
        "flight_id", "row_idx", "t_us",
        (to_double(F.col("voltage")) / 1000).alias("v"),
        to_double(F.col("percent")).alias("pct"),
        to_double(F.col("temp")).alias("temp"),
        to_double(F.col("current")).alias("ma"))
    o = F.struct("t_us", "row_idx")
    mean_a = F.avg("ma") / 1000

    def first_of(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), o))

    def last_of(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), o))
    agg = t.groupBy("flight_id").agg(
        F.count("v").alias("_nv"),
        first_of("v").alias("start_v"), last_of("v").alias("end_v"), F.min("v").alias("min_v"),
        (first_of("pct") - last_of("pct")).alias("pct_used"),
        F.max("temp").alias("max_temp"), mean_a.alias("mean_current_a"))
    return agg.filter("_nv > 0").drop("_nv")


def battery_sag_under_load(rfi: DataFrame) -> DataFrame:
    """Per flight, the least-squares line of battery voltage against discharge current.

    ``sag_v_per_a`` is positive where voltage falls under load; both it and
    ``rest_v``, the voltage at no current, are null if the current never varies.
    """
    amps = (-F.col("battery_a")).alias("amps")
    t = rfi.filter(F.col("battery_v").isNotNull() & (F.col("battery_a") < 0)).select("flight_id", "battery_v", amps)
    slope = F.when(F.min("amps") < F.max("amps"), F.try_divide(F.covar_pop("amps", "battery_v"), F.var_pop("amps")))
    agg = t.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_rows"), (-slope).alias("sag_v_per_a"),
                                     F.avg("battery_v").alias("_v"), F.avg("amps").alias("_a"))
    return agg.select("flight_id", "n_rows", "sag_v_per_a", (F.col("_v") + F.col("sag_v_per_a") * F.col("_a")).alias("rest_v"))


def motor_health_per_flight(motors: DataFrame) -> DataFrame:
    """Per flight and motor: spinning samples, mean current and speed while spinning, peak ESC temperature."""
    spin = F.col("speed") > 0
    agg = motors.groupBy("flight_id", "motor").agg(
        F.count("speed").alias("_ns"),
        F.count(F.when(spin, 1)).alias("spinning_samples"),
        F.avg(F.when(spin, F.col("current"))).alias("mean_current"),
        F.avg(F.when(spin, F.col("speed"))).alias("mean_speed"),
        F.max("esctemp").alias("max_esc_temp"))
    return agg.filter("_ns > 0").select("flight_id", "motor", "spinning_samples", "mean_current", "mean_speed",
                                        "max_esc_temp")


def esc_temperature_rise(motors: DataFrame) -> DataFrame:
    """Per flight and motor, degrees that the speed controller warms up per minute of spinning.

    Only time between neighbouring samples that both spin counts; without any the rise is null.
    """
    t = (motors.filter(F.col("speed").isNotNull() & F.col("esctemp").isNotNull())
         .withColumn("spin_s", F.when(F.col("speed") > 0, F.col("t_rel"))))
    p = previous_values(t, ["flight_id", "motor"], ["t_rel", "row_idx"], ["spin_s"], F.floor(F.col("t_rel") / 3600))
    at = F.struct("t_rel", "row_idx")
    agg = p.filter("speed > 0").groupBy("flight_id", "motor").agg(
        (F.coalesce(F.sum(F.col("t_rel") - F.col("prev_spin_s")), F.lit(0.0)) / 60).alias("spin_min"),
        F.min_by("esctemp", at).alias("start_temp"), F.max_by("esctemp", at).alias("end_temp"))
    return agg.withColumn("rise_per_min", F.try_divide(F.col("end_temp") - F.col("start_temp"), "spin_min"))


def motor_imbalance(health: DataFrame) -> DataFrame:
    """Flights whose four motors draw unequal current, with the hungriest motor."""
    order = F.array_position(F.array(*[F.lit(m.lower()) for m in MOTORS]), F.col("motor"))
    agg = health.filter(F.col("mean_current").isNotNull()).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("mean_current").alias("_hi"), F.min("mean_current").alias("_lo"),
        F.max_by("motor", F.struct(F.col("mean_current"), -order)).alias("worst_motor"))
    return agg.filter(F.col("_n") == len(MOTORS)).select(
        "flight_id", (F.col("_hi") - F.col("_lo")).alias("spread_a"),
        F.when(F.col("_lo") > 0, F.col("_hi") / F.col("_lo")).alias("ratio"), "worst_motor")


def gnss_quality_per_flight(clock: DataFrame) -> DataFrame:
    """Satellites, horizontal dilution and share of timed rows without a fix."""
    t = clock.filter(F.col("t_us").isNotNull()).select(
        "flight_id", to_double(F.col("sats")).alias("sats"), to_double(F.col("hdop")).alias("hdop"),
        (to_double(F.col("latitude")).isNull() | to_double(F.col("longitude")).isNull()).alias("no_fix"))
    return t.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.median("sats").alias("median_sats"),
        F.min("sats").alias("min_sats"),
        F.max("hdop").alias("max_hdop"),
        F.try_divide(F.count(F.when(F.col("hdop") > 2, 1)), F.count("hdop")).alias("share_hdop_over_2"),
        (F.count(F.when(F.col("no_fix"), 1)) / F.count(F.lit(1))).alias("no_fix_share"))


def rtk_fix_share(clock: DataFrame) -> DataFrame:
    """Share of timed rows with an RTK fixed solution (state 50), RTK dilution range."""
    t = clock.filter(F.col("t_us").isNotNull() & F.col("has_rtk_state")).select(
        "flight_id", to_double(F.col("rtk_state")).alias("s"), to_double(F.col("rtk_hdop")).alias("h"))
    return t.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_timed"),
        (F.count(F.when(F.col("s") == 50, 1)) / F.count(F.lit(1))).alias("share_fixed"),
        F.min("h").alias("min_rtk_hdop"), F.max("h").alias("max_rtk_hdop"))


def correlation(a, b):
    """Pearson correlation of two columns that are null in the same rows; null if either never varies."""
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def rfi_correlation(rfi: DataFrame) -> DataFrame:
    """Pearson correlation of the jamming indicator with satellites, noise and AGC."""
    def corr(x):
        both = F.col("gps_hw_jamind").isNotNull() & F.col(x).isNotNull()
        a, b = F.when(both, F.col("gps_hw_jamind")), F.when(both, F.col(x))
        return correlation(a, b)
    agg = rfi.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("gps_hw_jamind").alias("_ni"),
        corr("gps_num_sv").alias("corr_sv"), corr("gps_hw_noiseperms").alias("corr_noise"),
        corr("gps_hw_agccnt").alias("corr_agc"))
    return agg.filter("_ni > 0").drop("_ni")


def magnetic_field_stats(mag: DataFrame) -> DataFrame:
    """Field magnitude mean, spread and range per flight."""
    x, y, z = (to_double(F.col(c)) for c in ("mag_x", "mag_y", "mag_z"))
    m = mag.filter(F.col("unix").isNotNull()).select("flight_id", F.sqrt(x * x + y * y + z * z).alias("m"))
    m = m.filter(F.col("m").isNotNull())
    return m.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("m").alias("mean_m"), F.stddev_samp("m").alias("stddev_m"),
        F.min("m").alias("min_m"), F.max("m").alias("max_m"))


def compass_motor_interference(clock: DataFrame) -> DataFrame:
    """Per flight, how the magnetic field's magnitude moves with the total current of the motors.

    A strong correlation points to the motors, a poor field without one to the compass calibration.
    """
    amps = sum((to_double(F.col(f"motor_current_{m.lower()}")) for m in MOTORS[1:]),
               to_double(F.col(f"motor_current_{MOTORS[0].lower()}")))
    x, y, z = (to_double(F.col(c)) for c in ("mag_x", "mag_y", "mag_z"))
    t = (clock.filter(F.col("t_us").isNotNull())
         .select("flight_id", amps.alias("amps"), F.sqrt(x * x + y * y + z * z).alias("field")).dropna())
    slope = F.when(F.min("amps") < F.max("amps"), F.try_divide(F.covar_pop("amps", "field"), F.var_pop("amps")))
    return t.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_rows"), correlation("amps", "field").alias("corr"),
                                      slope.alias("field_per_a"))


# SQL statements of two report tables over a table named rfi_report, stating
# each result declaratively as an independent check of the plans above.

JAMMING_BANDS_SQL = """
WITH s AS (
  SELECT flight_id, row_idx, t_rel,
         CASE WHEN coalesce(gps_hw_jamming_state, 0) >= 2 THEN 2
              WHEN coalesce(gps_hw_jamming_state, 0) = 1 THEN 1 END AS cls
  FROM rfi_report
  WHERE flight_id IN (SELECT flight_id FROM rfi_report GROUP BY 1 HAVING count(gps_hw_jamind) > 0)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY row_idx)
          - row_number() OVER (PARTITION BY flight_id, cls ORDER BY row_idx) AS grp
  FROM s),
b AS (
  SELECT flight_id, cls AS level, min(row_idx) AS r0, arg_min(t_rel, row_idx) AS start_s,
         arg_max(t_rel, row_idx) AS end_s, count(*) AS n_samples
  FROM r WHERE cls IS NOT NULL GROUP BY flight_id, cls, grp)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY r0) AS band_id, level, start_s, end_s, n_samples
FROM b
"""

CHANNEL_AVAILABILITY_SQL = """
SELECT flight_id, channel, bool_or(v IS NOT NULL) AS present
FROM (SELECT flight_id, 'gps_num_sv' AS channel, gps_num_sv AS v FROM rfi_report
      UNION ALL SELECT flight_id, 'gps_hw_noiseperms', gps_hw_noiseperms FROM rfi_report
      UNION ALL SELECT flight_id, 'gps_hw_agccnt', gps_hw_agccnt FROM rfi_report
      UNION ALL SELECT flight_id, 'gps_hw_jamind', gps_hw_jamind FROM rfi_report
      UNION ALL SELECT flight_id, 'gps_hw_jamming_state', gps_hw_jamming_state FROM rfi_report
      UNION ALL SELECT flight_id, 'battery_v', battery_v FROM rfi_report
      UNION ALL SELECT flight_id, 'battery_a', battery_a FROM rfi_report)
GROUP BY 1, 2
"""
