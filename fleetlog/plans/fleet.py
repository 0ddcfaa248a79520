"""Shared building blocks for queries over one fleet store.

``FleetStore`` reads the tables of one folder and builds the common
intermediate DataFrames (clocked records, tracks, local tracks, RFI rows).
Each is a lazy plan; nothing is collected.
"""
from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions import bindings as B
from fleetlog.operators import catalog, clock, fleet, interference, motion, reports, track
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table


class FleetStore:
    """``date_formats``: candidates to choose each flight's date format from, instead of the known exporters' formats."""

    def __init__(self, spark: SparkSession, root: str, date_formats: Sequence[str] | None = None):
        self.spark, self.root, self.date_formats = spark, root, date_formats

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @cached_property
    def flight_files(self) -> DataFrame:
        return self.table("flight_files")

    @cached_property
    def aircraft(self) -> DataFrame:
        return self.table("aircraft")

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @cached_property
    def airframe_points(self) -> DataFrame:
        return self.table("airframe_points")

    @cached_property
    def flight_and_survey_lines(self) -> DataFrame:
        """Lines of flight logs and of survey logs; a file found in both counts as a flight log."""
        survey = self.table("survey_log_lines").join(self.log_lines.select("file_name").distinct(), "file_name", "left_anti")
        return self.log_lines.unionByName(survey.select(self.log_lines.columns))

    # -- clock ---------------------------------------------------------------
    def clock(self, channels=None, lines: DataFrame | None = None, **kw) -> DataFrame:
        """Clocked records of GNSS-timed files with the given channels as text.

        The records are stored once, parsed and clocked in one pass, so that
        later steps read a narrow table instead of re-parsing raw lines.
        """
        recs = clock.clock_records(self.log_lines if lines is None else lines, channels, **kw)
        if self.date_formats:
            recs = clock.with_inferred_formats(materialize(recs, "records"), self.date_formats)
        # The texts that the clock was read from are not asked for later.
        unread = {"tick_text", "gps_date", "gps_time"} - set(channels or ())
        return clock.flight_clock(recs.drop(*unread), stage=materialize)

    @cached_property
    def track_clock(self) -> DataFrame:
        return self.clock(B.TRACK_CHANNELS)

    @cached_property
    def track(self) -> DataFrame:
        return materialize(track.flight_track(self.track_clock), "track")

    @cached_property
    def local(self) -> DataFrame:
        return materialize(track.local_track(self.track), "local_track")

    @cached_property
    def rfi(self) -> DataFrame:
        return materialize(reports.rfi_report(self.clock(B.RFI_CHANNELS)), "rfi")

    @cached_property
    def receiver_clock(self) -> DataFrame:
        """Clocked records of flight and survey logs with position and receiver states, without attitude."""
        channels = {c: rule for c, rule in B.TRACK_CHANNELS.items() if c not in track.ANGLES}
        channels |= {c: B.ATTITUDE_CHANNELS[c] for c in ("gps_hw_spoof_state", "rtk_gps_state")}
        return self.clock(channels, self.flight_and_survey_lines)

    @cached_property
    def receiver_states(self) -> DataFrame:
        return materialize(interference.receiver_states(self.receiver_clock), "receiver_states")

    @cached_property
    def launch_sites(self) -> DataFrame:
        """Nearest site to the first fix of every flight and survey log."""
        level = self.receiver_clock.withColumns({a: F.lit(None).cast("string") for a in track.ANGLES})
        return interference.launch_sites(track.flight_track(level), self.sites, stage=materialize)

    @cached_property
    def uploads(self) -> DataFrame:
        return catalog.latest_uploads(self.flight_files)

    @cached_property
    def flight_sites(self) -> DataFrame:
        return fleet.flight_sites(self.uploads, self.sites)

    @cached_property
    def flight_models(self) -> DataFrame:
        """flight_id, model for flights whose folder serial is a registered aircraft."""
        from fleetlog.sources.logs import log_files
        files = log_files(self.log_lines).select("flight_id", "aircraft_serial")
        return files.join(self.aircraft.select("aircraft_serial", "model"), "aircraft_serial").select(
            "flight_id", "model")

    @cached_property
    def distance(self) -> DataFrame:
        return motion.flight_distance(self.local)

    @cached_property
    def summary(self) -> DataFrame:
        from fleetlog.sources.logs import record_numbers
        return fleet.flight_summary(record_numbers(self.log_lines), self.track_clock, self.track, self.distance, self.flight_sites)

    @cached_property
    def poses(self) -> DataFrame:
        return motion.replay_poses(self.local, stage=materialize)
