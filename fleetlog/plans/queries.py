"""Every fleet query as a function of (spark, root) returning a DataFrame.

``root`` is a folder holding the fleet's Parquet tables (log_lines,
flight_files, aircraft, sites, airframe_points).  Column names and order are
the published output of each query.
"""
from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions import bindings as B
from fleetlog.functions.csvtext import split_csv_line
from fleetlog.functions.gnss_time import CANDIDATE_FORMATS, utc_timestamp
from fleetlog.functions.numeric import to_double
from fleetlog.operators import catalog, clock, fleet, interference, learn, motion, reports, track
from fleetlog.plans.fleet import FleetStore
from fleetlog.session import materialize, work_dir
from fleetlog.sources.logs import log_records


# -- raw logs -----------------------------------------------------------------
def read_logs_long(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every raw log as text, keyed by flight, row and header position."""
    recs = log_records(FleetStore(spark, root).log_lines, keep_fields=True, file_columns=("headers",))
    cells = F.transform("headers", lambda h, i: F.struct((i + 1).alias("col_pos"), h.alias("header"),
                                                         F.try_element_at("fields", i + 1).alias("cell")))
    return recs.select("flight_id", "row_idx", F.inline(cells))


def numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every raw cell parsed as a finite number where it is one."""
    return read_logs_long(spark, root).select("flight_id", "row_idx", "col_pos", "header",
                                              to_double(F.col("cell")).alias("value"))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.header_layouts(FleetStore(spark, root).log_lines)


def channel_bindings(spark: SparkSession, root: str) -> DataFrame:
    return catalog.channel_bindings(FleetStore(spark, root).log_lines)


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_lines_report(FleetStore(spark, root).log_lines)


# -- clock ----------------------------------------------------------------------
def gnss_epoch(spark: SparkSession, root: str) -> DataFrame:
    return clock.gnss_epoch(clock.clock_records(FleetStore(spark, root).log_lines))


def second_anchors(spark: SparkSession, root: str) -> DataFrame:
    return clock.second_anchors(clock.clock_records(FleetStore(spark, root).log_lines))


def tick_rates(spark: SparkSession, root: str) -> DataFrame:
    a = clock.second_anchors(clock.clock_records(FleetStore(spark, root).log_lines))
    return clock.tick_rates(a).drop("first_tick")


def median_tick_rate(spark: SparkSession, root: str) -> DataFrame:
    a = clock.second_anchors(clock.clock_records(FleetStore(spark, root).log_lines))
    return clock.median_tick_rate(clock.tick_rates(a))


def infer_date_formats(spark: SparkSession, root: str, candidates: Sequence[str] = CANDIDATE_FORMATS) -> DataFrame:
    """The format in which each flight's log writes dates and times."""
    return clock.infer_date_formats(clock.clock_records(FleetStore(spark, root).log_lines), candidates)


def flight_clock(spark: SparkSession, root: str, date_formats: Sequence[str] | None = None) -> DataFrame:
    """Sub-second time of every record; with ``date_formats``, each flight's dates are read in the one that fits it."""
    return FleetStore(spark, root, date_formats).clock().select("flight_id", "row_idx", "unix", "fraction",
                                                  "fractional_seconds", "t_us")


def elapsed_time(spark: SparkSession, root: str) -> DataFrame:
    return clock.elapsed_time(FleetStore(spark, root).clock()).select("flight_id", "row_idx", "t_us", "t_rel",
                                                                      "start_utc")


def clock_quality(spark: SparkSession, root: str) -> DataFrame:
    return clock.clock_quality(FleetStore(spark, root).clock())


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return clock.time_gaps(FleetStore(spark, root).clock())


def tick_drift_fit(spark: SparkSession, root: str) -> DataFrame:
    a = clock.second_anchors(clock.clock_records(FleetStore(spark, root).log_lines))
    return fleet.tick_drift_fit(a, stage=materialize)


# -- track and coordinates ---------------------------------------------------------
def flight_track(spark: SparkSession, root: str, date_formats: Sequence[str] | None = None) -> DataFrame:
    return FleetStore(spark, root, date_formats).track.select(*track.TRACK_COLUMNS)


#: Headers that some exporters give a channel whose usual rule picks another column of theirs.
TRACK_OVERRIDES = {"latitude": ["GPS:Latitude", "GPS:Lat"], "roll": ["IMU_ATTI(0):roll"]}


def corrected_flight_track(spark: SparkSession, root: str, overrides: dict[str, list[str]] | None = None) -> DataFrame:
    """Flight tracks with channels read from the given headers where a file has them.

    ``overrides`` lists headers, best first, for any of latitude, longitude, altitude, relative, roll,
    pitch and yaw.  The usual and the chosen header of every file and channel are stored for inspection.
    """
    fs = FleetStore(spark, root)
    rules = catalog.overridden_rules(TRACK_OVERRIDES if overrides is None else overrides)
    chosen = materialize(catalog.binding_overrides(fs.log_lines, rules), "binding_overrides")
    changed = chosen.groupBy("flight_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("overridden"), F.struct("position", "channel")))).alias("changed"))
    tracks = track.flight_track(fs.clock(rules))
    return tracks.join(changed, "flight_id").select(
        *track.TRACK_COLUMNS, F.array_join(F.col("changed.channel"), ",").alias("overridden"))


def altitude_source_usage(spark: SparkSession, root: str) -> DataFrame:
    t = track.flight_track(FleetStore(spark, root).track_clock, keep_raw_heights=True)
    return track.altitude_source_usage(t)


def ecef_positions(spark: SparkSession, root: str) -> DataFrame:
    return track.ecef_positions(FleetStore(spark, root).track)


def local_track(spark: SparkSession, root: str) -> DataFrame:
    return FleetStore(spark, root).local.select("flight_id", "row_idx", "t_us", "e", "n", "u", "roll", "pitch",
                                                "yaw", "lat0", "lon0", "h0")


def site_enu_positions(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return track.site_enu_positions(fs.track, fs.flight_sites, fs.sites).select(
        "flight_id", "row_idx", "site_id", "e", "n", "u", "horiz_m", "outside")


def unwrapped_angles(spark: SparkSession, root: str) -> DataFrame:
    t = FleetStore(spark, root).track.select("flight_id", "row_idx", "t_us", "roll", "pitch", "yaw")
    return motion.unwrap_angles(t, stage=materialize).select("flight_id", "row_idx", "t_us", "roll", "pitch", "yaw")


RESAMPLED = ("e", "n", "u", "alt_agl", "alt_msl", "lat", "lon", "roll", "pitch", "yaw")


def resampled_track(spark: SparkSession, root: str, fps: float = motion.DEFAULT_FPS,
                    offset_s: float | None = None) -> DataFrame:
    local = FleetStore(spark, root).local.select("flight_id", "row_idx", "t_us", *RESAMPLED)
    return motion.resample(local, RESAMPLED, fps, offset_s=offset_s, angles=track.ANGLES, stage=materialize)


def trimmed_frames(spark: SparkSession, root: str, fps: float = motion.DEFAULT_FPS,
                   offset_s: float = motion.DEFAULT_OFFSET_S) -> DataFrame:
    return resampled_track(spark, root, fps, offset_s).select("flight_id", "frame", "t_rel", "e", "n", "u", "roll",
                                                              "pitch", "yaw")


def attitude_matrices(spark: SparkSession, root: str) -> DataFrame:
    return motion.attitude_matrices(FleetStore(spark, root).track)


def replay_poses(spark: SparkSession, root: str) -> DataFrame:
    return FleetStore(spark, root).poses


def replay_extent(spark: SparkSession, root: str) -> DataFrame:
    return motion.replay_extent(FleetStore(spark, root).poses)


def rotor_point_paths(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return motion.rotor_point_paths(fs.poses, fs.flight_models, fs.airframe_points)


def flight_overview(spark: SparkSession, root: str) -> DataFrame:
    return motion.flight_overview(FleetStore(spark, root).track, stage=materialize)


def flight_distance(spark: SparkSession, root: str) -> DataFrame:
    return FleetStore(spark, root).distance.select("flight_id", "n_fixes", "duration_s", "horiz_m", "path_m")


def flight_max_range(spark: SparkSession, root: str) -> DataFrame:
    return motion.flight_max_range(FleetStore(spark, root).local)


def turn_rate_extremes(spark: SparkSession, root: str) -> DataFrame:
    t = FleetStore(spark, root).track.select("flight_id", "row_idx", "t_us", "roll", "pitch", "yaw")
    return motion.turn_rate_extremes(materialize(motion.unwrap_angles(t, stage=materialize), "unwrapped"))


# -- reports --------------------------------------------------------------------------
def rfi_report(spark: SparkSession, root: str) -> DataFrame:
    return FleetStore(spark, root).rfi


def motor_report(spark: SparkSession, root: str) -> DataFrame:
    c = FleetStore(spark, root).clock(B.MOTOR_CHANNELS)
    return reports.motor_report(c)


def jamming_bands(spark: SparkSession, root: str) -> DataFrame:
    return reports.jamming_bands(FleetStore(spark, root).rfi)


def spoofing_runs(spark: SparkSession, root: str) -> DataFrame:
    """When each flight's receiver was being spoofed."""
    return interference.spoofing_runs(FleetStore(spark, root).receiver_states).select(
        "flight_id", "run_id", "start_s", "end_s", "n_samples", "max_state")


def rtk_fix_losses(spark: SparkSession, root: str) -> DataFrame:
    """Every loss of a fixed RTK solution with its duration and the nearest site."""
    fs = FleetStore(spark, root)
    return interference.rtk_fix_losses(fs.receiver_states).drop("until_us").join(fs.launch_sites, "flight_id", "left")


def interference_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Jamming, spoofing and lost RTK fixes of each flight merged into incidents with time and site."""
    fs = FleetStore(spark, root)
    intervals = materialize(interference.interference_intervals(
        fs.rfi, interference.spoofing_runs(fs.receiver_states), interference.rtk_fix_losses(fs.receiver_states)), "intervals")
    return interference.merge_incidents(intervals).join(fs.launch_sites, "flight_id", "left")


def jamming_replay(spark: SparkSession, root: str, fps: float = 10, margin_s: float = 5,
                   yaw_is_heading: bool = True) -> DataFrame:
    """Replay poses through every strong jamming band, to see how each aircraft behaved while jammed."""
    fs = FleetStore(spark, root)
    bands = materialize(interference.band_times(fs.rfi).where("level = 2"), "strong_bands")
    local = fs.local.select("flight_id", "row_idx", "t_us", *motion.REPLAY_CHANNELS).join(
        bands.select("flight_id").distinct(), "flight_id", "left_semi")
    frames = motion.resample(local, motion.REPLAY_CHANNELS, fps, angles=track.ANGLES, stage=materialize)
    return interference.poses_near_bands(bands, frames, margin_s, yaw_is_heading)


def channel_availability(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_availability(FleetStore(spark, root).rfi)


def battery_per_flight(spark: SparkSession, root: str) -> DataFrame:
    return reports.battery_per_flight(FleetStore(spark, root).clock(B.BATTERY_EXACT))


def battery_sag_under_load(spark: SparkSession, root: str) -> DataFrame:
    return reports.battery_sag_under_load(FleetStore(spark, root).rfi)


def motor_health_per_flight(spark: SparkSession, root: str) -> DataFrame:
    c = FleetStore(spark, root).clock(B.MOTOR_CHANNELS)
    return reports.motor_health_per_flight(reports.motor_report(c, ("current", "pwm", "speed", "esctemp")))


def esc_temperature_rise(spark: SparkSession, root: str) -> DataFrame:
    """How fast each motor's speed controller warms up while the motor spins."""
    motors = reports.motor_report(FleetStore(spark, root).clock(B.MOTOR_CHANNELS), ("speed", "esctemp"))
    return reports.esc_temperature_rise(materialize(motors, "esc_temperatures"))


def compass_motor_interference(spark: SparkSession, root: str) -> DataFrame:
    """Whether motor currents disturb each flight's compass."""
    currents = {k: v for k, v in B.MOTOR_CHANNELS.items() if k.startswith("motor_current_")}
    return reports.compass_motor_interference(FleetStore(spark, root).clock({**B.MAGNETOMETER_CHANNELS, **currents}))


def motor_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return reports.motor_imbalance(motor_health_per_flight(spark, root))


def aircraft_wear_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly wear sheet of every aircraft: battery, speed controllers, motors and compass beside its model's."""
    fs = FleetStore(spark, root)
    metrics = ("current", "speed", "esctemp")
    motors = {k: v for k, v in B.MOTOR_CHANNELS.items() if k.split("_")[1] in metrics}
    samples = fs.clock({**B.RFI_CHANNELS, **B.MAGNETOMETER_CHANNELS, **motors})
    per_motor = materialize(reports.motor_report(samples, metrics), "motors")
    wear = fleet.flight_wear(
        fs.summary, reports.battery_sag_under_load(reports.rfi_report(samples)), reports.esc_temperature_rise(per_motor),
        reports.motor_imbalance(reports.motor_health_per_flight(per_motor)), reports.compass_motor_interference(samples),
        fs.aircraft)
    return fleet.aircraft_wear_report(materialize(wear, "flight_wear"))


def gnss_quality_per_flight(spark: SparkSession, root: str) -> DataFrame:
    c = FleetStore(spark, root).clock({**B.GNSS_QUALITY_EXACT, "latitude": B.LATITUDE, "longitude": B.LONGITUDE})
    return reports.gnss_quality_per_flight(c)


def rtk_fix_share(spark: SparkSession, root: str) -> DataFrame:
    c = FleetStore(spark, root).clock(B.RTK_EXACT, presence=("rtk_state",))
    return reports.rtk_fix_share(c)


def rfi_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfi_correlation(FleetStore(spark, root).rfi)


def magnetic_field_stats(spark: SparkSession, root: str) -> DataFrame:
    recs = clock.clock_records(FleetStore(spark, root).log_lines, B.MAGNETOMETER_CHANNELS)
    return reports.magnetic_field_stats(recs)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes every record that cannot be timed or parsed, with its raw line
    and reasons, to the quarantine folder; returns the written records."""
    chans = {**B.CLOCK_CHANNELS, "latitude": B.LATITUDE, "longitude": B.LONGITUDE}
    recs = log_records(FleetStore(spark, root).log_lines, chans, keep_line=True).withColumn("tick_text", F.col("tick"))
    bad = catalog.quarantine_reasons(recs).select("flight_id", "row_idx", "line", "reasons")
    path = _quarantine_root(spark, "rows")
    bad.write.parquet(path)
    return spark.read.parquet(path).select("flight_id", "row_idx", "reasons")


# -- catalog ------------------------------------------------------------------------
def _as_instants(df: DataFrame, *columns: str) -> DataFrame:
    """Publishes catalog times (stored as UTC wall-clock) as TIMESTAMP instants."""
    return df.withColumns({c: utc_timestamp(F.col(c)) for c in columns})


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return _as_instants(catalog.catalog_reconciliation(fs.log_lines, fs.flight_files), "last_uploaded_at")


def upload_aircraft_match(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return catalog.upload_aircraft_match(fs.uploads, fs.log_lines, fs.aircraft)


def validate_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Checks every log file; writes the rejected ones with their reasons to
    the quarantine folder.  ``catalog.accepted_lines`` gives downstream jobs
    the lines of the files that passed."""
    fs = FleetStore(spark, root)
    fixes = fs.track.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_fixes"))
    checks = materialize(catalog.file_checks(fs.log_lines, fs.flight_files, fs.aircraft, fixes), "file_checks")
    catalog.rejected_with_reasons(checks).write.parquet(_quarantine_root(spark, "files"))
    return checks


def _quarantine_root(spark: SparkSession, kind: str) -> str:
    """A new folder for this run's quarantined ``kind`` (rows or files) inside
    the shared work folder; earlier runs' quarantine is left in place."""
    return work_dir(spark, f"fleetlog-quarantine/{kind}-{uuid.uuid4().hex[:12]}")


def upload_latency(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return _as_instants(fleet.upload_latency(fs.summary, fs.uploads), "first_uploaded_at")


# -- fleet ----------------------------------------------------------------------------
def flight_summary(spark: SparkSession, root: str) -> DataFrame:
    return FleetStore(spark, root).summary


def aircraft_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return fleet.aircraft_daily_usage(FleetStore(spark, root).summary)


def rolling_flight_hours(spark: SparkSession, root: str) -> DataFrame:
    return fleet.rolling_flight_hours(fleet.aircraft_daily_usage(FleetStore(spark, root).summary))


def flight_hours_rollup(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.flight_hours_rollup(fs.summary, fs.aircraft)


def longest_flights_per_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return fleet.longest_flights_per_aircraft(FleetStore(spark, root).summary)


def latest_flights_per_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return fleet.latest_flights_per_aircraft(FleetStore(spark, root).summary)


def flights_outside_service(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.flights_outside_service(fs.summary, fs.aircraft)


def pilot_hours(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.pilot_hours(fs.summary, fs.uploads)


def battery_trend_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.battery_trend_by_aircraft(battery_per_flight(spark, root), fs.summary)


def jamming_exposure_by_site(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.jamming_exposure_by_site(reports.jamming_bands(fs.rfi), fs.summary, fs.sites)


def jamming_hotspots(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.jamming_hotspots(fs.track, fs.rfi)


def approx_altitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.approx_altitude_quantiles(fs.track, fs.flight_models)


def approx_distinct_pilots(spark: SparkSession, root: str) -> DataFrame:
    fs = FleetStore(spark, root)
    return fleet.approx_distinct_pilots(fs.summary, fs.uploads)


def overlapping_flights(spark: SparkSession, root: str) -> DataFrame:
    return fleet.overlapping_flights(FleetStore(spark, root).summary)


# -- whole jobs that write per-flight CSV files -----------------------------------------
def _output_root(spark: SparkSession, name: str) -> str:
    """Folder for a job's files inside the shared work folder of this session."""
    return work_dir(spark, f"fleetlog-output/{name}/logs")


# -- learned models ------------------------------------------------------------------------
def jamming_state_model(spark: SparkSession, root: str) -> DataFrame:
    """Jamming state predicted for every sample by a tree trained on four flights in five."""
    return learn.jamming_state_model(FleetStore(spark, root).rfi)


def motor_fault_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per flight and motor, departure from the aircraft model's normal current at the same speed."""
    fs = FleetStore(spark, root)
    motors = materialize(reports.motor_report(fs.clock(B.MOTOR_CHANNELS)), "motors")
    return learn.motor_fault_scores(motors, fs.flight_models)


def launch_point_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Takeoff points of all flights grouped into launch spots by k-means."""
    return learn.launch_point_clusters(FleetStore(spark, root).track)


def launch_site_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Flights launched outside their recorded site's radius or nearer another site."""
    fs = FleetStore(spark, root)
    return fleet.launch_site_mismatch(fs.track, fs.flight_sites, fs.sites, stage=materialize)
