"""Takeoffs and landings found in the logs themselves."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.bindings import MOTORS
from fleetlog.functions.numeric import to_double
from fleetlog.operators.ordered import find_runs, time_bucket

#: Metres above the launch point that count as aloft where a log has no motor speeds.
ALOFT_M = 1.0


def flight_legs(samples: DataFrame, rest_s: float) -> DataFrame:
    """One row per leg: flight_id, leg_id from 1, takeoff_us, landing_us and air_s.

    ``samples``: clocked records with motor speeds and relative_height as text.  An aircraft is aloft while any motor
    turns.  A stop ends a leg if it lasts more than ``rest_s`` seconds and the log shows the aircraft at rest, so
    neither a bounce at landing nor a gap in the log does.
    """
    speeds = [to_double(F.col(f"motor_speed_{m.lower()}")) for m in MOTORS]
    fastest = F.greatest(*speeds)
    timed = samples.where("t_us IS NOT NULL").select(
        "flight_id", "row_idx", "t_us", (fastest > 0).alias("_spins"), (to_double(F.col("relative_height")) > ALOFT_M).alias("_high"))
    has_speed = timed.groupBy("flight_id").agg((F.count("_spins") > 0).alias("_has_speed"))
    state = F.when(F.col("_has_speed"), F.col("_spins")).otherwise(F.col("_high"))
    states = timed.join(has_speed, "flight_id").withColumn("aloft", state).where("aloft IS NOT NULL")
    runs = find_runs(states, ["flight_id"], ["t_us", "row_idx"], "aloft", time_bucket(),
                     first={"takeoff_us": F.col("t_us")}, last={"landing_us": F.col("t_us")}).where("aloft")
    along = Window.partitionBy("flight_id").orderBy("run")
    stop = F.col("takeoff_us") - F.lag("landing_us").over(along)
    runs = runs.withColumn("_new", F.coalesce((stop > F.lit(rest_s * 1e6)).cast("long"), F.lit(1)))
    legs = runs.withColumn("leg_id", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    legs = legs.groupBy("flight_id", "leg_id").agg(F.min("takeoff_us").alias("takeoff_us"), F.max("landing_us").alias("landing_us"))
    return legs.withColumn("air_s", (F.col("landing_us") - F.col("takeoff_us")) / F.lit(1e6))


def leg_places(legs: DataFrame, fixes: DataFrame) -> DataFrame:
    """First and last fix of each leg; legs without a fix are left out.

    Legs and fixes meet by flight and hour, and an hour holds few legs, so a long flight is spread over many tasks.
    """
    hours = F.explode(F.sequence(time_bucket("takeoff_us"), time_bucket("landing_us"))).alias("_hour")
    spans = legs.select("flight_id", "leg_id", "takeoff_us", "landing_us", hours)
    met = (fixes.select("flight_id", "row_idx", "t_us", "lat", "lon", time_bucket().alias("_hour")).join(spans, ["flight_id", "_hour"])
           .where(F.col("t_us").between(F.col("takeoff_us"), F.col("landing_us"))))
    at = F.struct("t_us", "row_idx")
    ends = [pick(c, at).alias(f"{end}_{c}") for end, pick in (("takeoff", F.min_by), ("landing", F.max_by)) for c in ("lat", "lon")]
    return met.groupBy("flight_id", "leg_id").agg(*ends)


def aircraft_logbook(samples: DataFrame, fixes: DataFrame, uploads: DataFrame, rest_s: float) -> DataFrame:
    """Every leg with its aircraft, pilot, site and the places of takeoff and landing.

    ``samples`` also carry aircraft_serial; ``uploads`` hold one current row per log file.
    """
    legs = flight_legs(samples, rest_s)
    serials = samples.groupBy("flight_id").agg(F.min("aircraft_serial").alias("aircraft_serial"))
    people = uploads.select(F.regexp_replace("file_name", r"\.csv$", "").alias("flight_id"), F.trim("pilot_code").alias("pilot_code"), "site_id")
    joined = reduce(lambda a, b: a.join(b, "flight_id", "left"), [serials, people], legs)
    return joined.join(leg_places(legs, fixes), ["flight_id", "leg_id"], "left").select(
        "flight_id", "leg_id", "aircraft_serial", "pilot_code", "site_id", "takeoff_us", "landing_us", "air_s",
        "takeoff_lat", "takeoff_lon", "landing_lat", "landing_lon")
