"""Typed, cleaned flight tracks and local coordinates."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.geo import ecef, enu
from fleetlog.functions.numeric import to_double, to_long
from fleetlog.session import materialize

ANGLES = ("roll", "pitch", "yaw")
TRACK_COLUMNS = ("flight_id", "row_idx", "t_us", "lat", "lon", "alt_agl", "alt_msl", "roll", "pitch", "yaw")


def typed_track_channels(clock: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Numeric position, height and attitude channels on clocked records, and ``extra`` ones."""
    return clock.select(
        "flight_id", "row_idx", "t_us",
        to_double(F.col("latitude")).alias("lat"),
        to_double(F.col("longitude")).alias("lon"),
        to_double(F.col("altitude")).alias("altitude"),
        to_double(F.col("relative_height")).alias("relative"),
        *[to_double(F.col(a)).alias(a) for a in (*ANGLES, *extra)])


def flight_track(clock: DataFrame, min_rows: int = 2, keep_raw_heights: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Clean track: valid time and position; MSL/AGL fallbacks; an angle absent
    from the whole flight becomes 0; flights with fewer than ``min_rows`` fixes
    are dropped.  Expects clocked records carrying the ``TRACK_CHANNELS``;
    ``extra`` channels come along as numbers."""
    typed = typed_track_channels(clock, extra)
    valid = F.col("t_us").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    per_flight = typed.groupBy("flight_id").agg(
        *[F.count(a).alias(f"n_{a}") for a in ANGLES],
        F.count(F.when(valid, 1)).alias("n_fixes"))
    # Stored, so that its true size is known: while it is small, the rows need no shuffle to be joined with it.
    per_flight = materialize(per_flight.filter(F.col("n_fixes") >= min_rows), "flight_channels")
    kept = typed.filter(valid).join(per_flight, "flight_id")
    cols = [
        "flight_id", "row_idx", "t_us", "lat", "lon",
        F.coalesce("relative", "altitude", F.lit(0.0)).alias("alt_agl"),
        F.coalesce("altitude", "relative", F.lit(0.0)).alias("alt_msl"),
        *[F.when(F.col(f"n_{a}") == 0, F.lit(0.0)).otherwise(F.col(a)).alias(a) for a in ANGLES],
    ]
    if keep_raw_heights:
        cols += ["altitude", "relative"]
    return kept.select(*cols, *extra)


def extracted_times(records: DataFrame) -> DataFrame:
    """Adds ``t_us`` to records that carry ``unix`` and ``fractional_seconds`` as text."""
    fraction = F.coalesce(to_double(F.col("fractional_seconds")), F.lit(0.0))
    t_us = to_long(F.col("unix")) * F.lit(1_000_000) + F.round(fraction * F.lit(1e6)).cast("bigint")
    return records.withColumn("t_us", F.when(t_us > 0, t_us))


def altitude_source_usage(track_raw: DataFrame) -> DataFrame:
    """Per flight, how often each altitude fell back to the other channel or to 0."""
    a, r = F.col("altitude").isNull(), F.col("relative").isNull()
    return track_raw.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count(F.when(a & ~r, 1)).alias("msl_from_relative"),
        F.count(F.when(a & r, 1)).alias("msl_zero"),
        F.count(F.when(r & ~a, 1)).alias("agl_from_altitude"),
        F.count(F.when(a & r, 1)).alias("agl_zero"))


def ecef_positions(track: DataFrame) -> DataFrame:
    """Earth-centred coordinates of every fix, MSL altitude as ellipsoid height."""
    x, y, z = ecef(F.col("lat"), F.col("lon"), F.col("alt_msl"))
    return track.select("flight_id", "row_idx", x.alias("x"), y.alias("y"), z.alias("z"))


def track_origins(track: DataFrame) -> DataFrame:
    """Each flight's origin: its fix of smallest row index."""
    o = track.groupBy("flight_id").agg(F.min_by(F.struct("lat", "lon", "alt_msl"), "row_idx").alias("o"))
    return o.select("flight_id", F.col("o.lat").alias("lat0"), F.col("o.lon").alias("lon0"),
                    F.col("o.alt_msl").alias("h0"))


def with_enu(df: DataFrame, h: str = "alt_msl") -> DataFrame:
    """Adds e, n, u about (lat0, lon0, h0) columns already on the rows."""
    e, n, u = enu(F.col("lat"), F.col("lon"), F.coalesce(F.col(h), F.lit(0.0)),
                  F.col("lat0"), F.col("lon0"), F.coalesce(F.col("h0"), F.lit(0.0)))
    return df.withColumn("e", e).withColumn("n", n).withColumn("u", u)


def local_track(track: DataFrame) -> DataFrame:
    """Track in east/north/up metres about each flight's first fix."""
    return with_enu(track.join(materialize(track_origins(track), "flight_origins"), "flight_id"))


def site_enu_positions(track: DataFrame, flight_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Track about the reference point of each flight's launch site.

    ``flight_sites``: flight_id, site_id.  Flights without a known site give no rows.
    """
    s = sites.select("site_id", F.col("lat0"), F.col("lon0"), F.col("h0"), "radius_m")
    j = track.join(flight_sites.filter(F.col("site_id").isNotNull()), "flight_id").join(s, "site_id")
    j = with_enu(j)
    horiz = F.sqrt(F.col("e") * F.col("e") + F.col("n") * F.col("n"))
    return j.withColumn("horiz_m", horiz).withColumn("outside", F.col("horiz_m") > F.col("radius_m"))
