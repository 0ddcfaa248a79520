"""Spoofing, lost RTK fixes and jamming of every flight, and the incidents they add up to."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.geo import MATRIX_COLUMNS
from fleetlog.functions.numeric import to_double
from fleetlog.operators.fleet import nearest_sites
from fleetlog.operators.motion import REPLAY_CHANNELS, with_rotation
from fleetlog.operators.ordered import find_runs, previous_values, row_bucket, running_sums, time_bucket
from fleetlog.operators.reports import jamming_runs, timed_rows

RTK_FIXED = 50


def receiver_states(clock: DataFrame) -> DataFrame:
    """Timed rows with the receiver's spoofing state, RTK state and position as numbers."""
    return timed_rows(clock).select(
        "flight_id", "row_idx", "t_us", "t_rel", to_double(F.col("gps_hw_spoof_state")).alias("spoof_state"),
        to_double(F.col("rtk_gps_state")).alias("rtk_state"), to_double(F.col("latitude")).alias("lat"),
        to_double(F.col("longitude")).alias("lon"))


def launch_sites(track: DataFrame, sites: DataFrame, stage=None) -> DataFrame:
    """flight_id and the ``site_id`` nearest to the flight's first fix."""
    first = track.groupBy("flight_id").agg(F.min_by(F.struct("lat", "lon", "alt_msl"), "row_idx").alias("p"))
    points = first.select("flight_id", "p.lat", "p.lon", F.col("p.alt_msl").alias("h"))
    return nearest_sites(points, sites, stage).select("flight_id", F.col("nearest_site_id").alias("site_id"))


def spoofing_runs(states: DataFrame) -> DataFrame:
    """Maximal runs of rows with a spoofing state other than 0; a missing state counts as 0."""
    spoofed = states.withColumn("_on", F.when(F.col("spoof_state") != 0, F.lit(1)))
    runs = find_runs(spoofed, ["flight_id"], ["row_idx"], "_on", row_bucket(),
                     first={"start_s": F.col("t_rel"), "first_us": F.col("t_us")},
                     last={"end_s": F.col("t_rel"), "last_us": F.col("t_us")},
                     most={"max_state": F.col("spoof_state")}, total={"n_samples": F.lit(1)})
    return runs.where("_on = 1").select("flight_id", F.col("run").alias("run_id"), "start_s", "end_s", "n_samples", "max_state",
                                        "first_us", "last_us")


def rtk_fix_losses(states: DataFrame) -> DataFrame:
    """Every row at which the RTK solution stops being fixed, and when it is fixed again.

    ``until_us`` is the time of the next fixed row, or of the flight's last row with a state if none follows.
    """
    known = states.where(F.col("rtk_state").isNotNull()).select("flight_id", "row_idx", "t_us", "rtk_state", "lat", "lon")
    ends = known.groupBy("flight_id").agg(F.max_by("t_us", "row_idx").alias("_end_us"))
    fixed, was_fixed = F.col("rtk_state") == RTK_FIXED, F.coalesce(F.col("prev_rtk_state") == RTK_FIXED, F.lit(False))
    # Losses and returns alternate, so the change after a loss is its return.
    changes = previous_values(known, ["flight_id"], ["row_idx"], ["rtk_state"], row_bucket()).where(fixed != was_fixed)
    changes = previous_values(changes, ["flight_id"], ["row_idx"], ["t_us"], row_bucket(), reverse=True, prefix="next_")
    until = F.coalesce("next_t_us", "_end_us")
    return changes.where(~fixed).join(ends, "flight_id").select(
        "flight_id", "row_idx", F.col("t_us").alias("lost_us"), F.col("rtk_state").alias("to_state"),
        F.col("next_t_us").isNotNull().alias("regained"), ((until - F.col("t_us")) / F.lit(1e6)).alias("duration_s"),
        "lat", "lon", until.alias("until_us"))


def band_times(rfi: DataFrame) -> DataFrame:
    """Level and the times of the first and last sample of every jamming band."""
    return jamming_runs(rfi, "t_us", "first_us", "last_us").select("flight_id", "band_id", "level", "first_us", "last_us")


def poses_near_bands(bands: DataFrame, frames: DataFrame, margin_s: float = 5.0, yaw_is_heading: bool = True) -> DataFrame:
    """Frames from ``margin_s`` before to ``margin_s`` after each band of their flight, with rotations.

    ``bands``: flight_id, band_id, first_us, last_us.  A frame near several bands appears for each.
    Bands and frames meet in blocks of time, so a long flight with many bands is not joined whole.
    """
    margin = F.lit(round(margin_s * 1e6))
    spans = (bands.select("flight_id", "band_id", "first_us", "last_us", (F.col("first_us") - margin).alias("_from"),
                          (F.col("last_us") + margin).alias("_to")).where("_from <= _to")
             .withColumn("_block", F.explode(F.sequence(time_bucket("_from"), time_bucket("_to")))))
    near = (frames.withColumn("_block", time_bucket()).join(spans, ["flight_id", "_block"])
            .where(F.col("t_us").between(F.col("_from"), F.col("_to")))
            .withColumn("t_rel", (F.col("t_us") - F.col("first_us")) / F.lit(1e6))
            .withColumn("in_band", F.col("t_us").between(F.col("first_us"), F.col("last_us"))))
    return with_rotation(near, yaw_is_heading).select("flight_id", "band_id", "frame", "t_rel", "in_band",
                                                      *REPLAY_CHANNELS, *MATRIX_COLUMNS)


def interference_intervals(rfi: DataFrame, spoofing: DataFrame, losses: DataFrame) -> DataFrame:
    """Jamming bands, spoofing runs and lost fixes as time intervals: flight_id, kind, number, start_us, end_us, level."""
    none = F.lit(None).cast("int")
    both = (band_times(rfi).select("flight_id", F.lit("jamming").alias("kind"), F.col("band_id").alias("number"),
                                   F.col("first_us").alias("a"), F.col("last_us").alias("b"), "level")
            .unionAll(spoofing.select("flight_id", F.lit("spoofing"), "run_id", "first_us", "last_us", none))
            .unionAll(losses.select("flight_id", F.lit("rtk"), "row_idx", "lost_us", "until_us", none)))
    return both.select("flight_id", "kind", "number", F.least("a", "b").alias("start_us"),
                       F.greatest("a", "b").alias("end_us"), "level")


def merge_incidents(intervals: DataFrame) -> DataFrame:
    """Intervals that overlap or touch, directly or through others, as one incident per flight.

    Along the starts and ends in time order, an incident begins where no interval is open.
    """
    start = F.struct(F.col("start_us").alias("at"), F.lit(0).alias("closes"))
    end = F.struct(F.col("end_us").alias("at"), F.lit(1).alias("closes"))
    edges = intervals.select("*", F.inline(F.array(start, end))).withColumn("open", 1 - 2 * F.col("closes"))
    order = ["at", "closes", "kind", "number"]  # at equal times starts come first, so touching intervals meet
    edges = running_sums(edges, ["flight_id"], order, ["open"], time_bucket("at"))
    begins = (F.col("closes") == 0) & (F.col("cum_open") == 1)
    edges = running_sums(edges.withColumn("begins", begins.cast("long")), ["flight_id"], order, ["begins"], time_bucket("at"))

    def n(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}")
    return (edges.where("closes = 0").groupBy("flight_id", F.col("cum_begins").alias("incident_id"))
            .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), n("jamming"), n("spoofing"), n("rtk"),
                 F.max("level").cast("int").alias("max_jamming_level")))
