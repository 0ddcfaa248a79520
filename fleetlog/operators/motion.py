"""Angle unwrapping, uniform resampling, trimming and replay poses.

Ordering within a flight is by (t_us, row_idx).  A track is shuffled and sorted
once, by flight and time bucket; whole turns and the next fix are found within
each bucket, and one row per bucket tells what goes on across its borders.
Frames are emitted per track segment with ``explode(sequence(...))``, so no
range join between frames and fixes is needed.
"""
from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.geo import MATRIX_COLUMNS, rotation
from fleetlog.functions.gnss_time import utc_text
from fleetlog.operators.ordered import previous_values, time_bucket
from fleetlog.operators.track import ANGLES

TIME_ORDER = ("t_us", "row_idx")
DEFAULT_FPS = 20.0
DEFAULT_OFFSET_S = 930.0
US = 1_000_000


def _same(df: DataFrame, label: str) -> DataFrame:
    return df


def _turns(step: Column) -> Column:
    """Whole turns to add after a step between two angles: none up to 180° in magnitude, or if one is missing."""
    turns = F.when(F.abs(step) > 180, -F.signum(step) * F.ceil((F.abs(step) - 180) / 360))
    return F.coalesce(turns, F.lit(0.0))


def scan_buckets(track: DataFrame, columns: Sequence[str], angles: Sequence[str], following: Sequence[str] = ()) -> DataFrame:
    """Each fix with its number ``_n`` in its time bucket and the whole turns ``_turns_<angle>`` made there so far.

    With ``following``, ``_next`` has these columns and the turns of the bucket's next fix.  This is the one
    ordered scan of the track; what goes on across buckets comes from ``across_buckets``.
    """
    own = Window.partitionBy("flight_id", "_bucket").orderBy(*TIME_ORDER)
    before, upto = (own.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    turns = [f"_turns_{a}" for a in angles]
    rows = track.select(*dict.fromkeys(("flight_id", *TIME_ORDER, *columns)), time_bucket().alias("_bucket"))
    rows = rows.select("*", F.row_number().over(own).alias("_n"),
                       *[_turns(F.col(a) - F.last(a, ignorenulls=True).over(before)).alias(t) for a, t in zip(angles, turns, strict=True)])
    rows = rows.withColumns({t: F.sum(t).over(upto) for t in turns}) if turns else rows
    return rows.withColumn("_next", F.lead(F.struct(*following, *turns)).over(own)) if following else rows


def across_buckets(scanned: DataFrame, angles: Sequence[str]) -> DataFrame:
    """For every time bucket of every flight, the whole turns ``_before_<angle>`` that precede those made in it."""
    each = [F.count(F.lit(1)).alias("_fixes")]
    for a in angles:
        known = F.when(F.col(a).isNotNull(), F.col("_n"))
        each += [F.min_by(a, known).alias(f"_first_{a}"), F.max_by(a, known).alias(f"_last_{a}"),
                 F.max_by(f"_turns_{a}", "_n").alias(f"_made_{a}")]
    along = Window.partitionBy("flight_id").orderBy("_bucket")
    before, upto = (along.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    buckets = scanned.groupBy("flight_id", "_bucket").agg(*each)
    buckets = buckets.select("*", *[_turns(F.col(f"_first_{a}") - F.last(f"_last_{a}", ignorenulls=True).over(before)).alias(f"_border_{a}")
                                    for a in angles])
    return buckets.select("flight_id", "_bucket", *[
        (F.sum(f"_border_{a}").over(upto) + F.coalesce(F.sum(f"_made_{a}").over(before), F.lit(0.0))).alias(f"_before_{a}") for a in angles])


def unwrap_angles(track: DataFrame, angles: Sequence[str] = ANGLES, stage=_same) -> DataFrame:
    """Makes each angle continuous: a step over 180° in magnitude adds or
    removes whole turns from this and all later values; NULLs stay NULL and
    do not break the chain; a step of exactly ±180 is kept.

    ``stage(df, label)`` can store the scanned track, so that it is scanned only once."""
    angles = list(angles)
    scanned = stage(scan_buckets(track, track.columns, angles), "scanned")
    joined = scanned.join(across_buckets(scanned, angles), ["flight_id", "_bucket"])
    return joined.select(*[(F.col(c) + 360 * (F.col(f"_turns_{c}") + F.col(f"_before_{c}"))).alias(c) if c in angles else c
                           for c in track.columns])


#: Frames made at once between two fixes.
FRAMES_PER_BLOCK = 4096


def _floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def frame_grid(fps: float) -> tuple[int, int]:
    """The frame rate as ``p`` frames per ``m`` microseconds, both integers."""
    r = Fraction(fps).limit_denominator(max(10_000, math.ceil(100 / fps)))
    return r.numerator, r.denominator * US


def frames_before(d_us: Column, fps: float) -> Column:
    """Number of grid frames strictly before offset ``d_us`` >= 0 from t0, that
    is ceil(d_us * fps / 1e6), in exact integer arithmetic."""
    p, m = frame_grid(fps)
    dq = _floor_div(d_us, m)
    dr = d_us - dq * F.lit(m)
    return dq * F.lit(p) - _floor_div(-dr * F.lit(p), m)


def frame_offset(k: Column, fps: float) -> Column:
    """Microseconds from t0 to frame ``k``: floor(k * 1e6 / fps), exactly."""
    p, m = frame_grid(fps)
    kq = _floor_div(k, p)
    return kq * F.lit(m) + _floor_div((k - kq * F.lit(p)) * F.lit(m), p)


def segments(track: DataFrame, columns: Sequence[str], angles: Sequence[str], stage=_same) -> DataFrame:
    """Every fix but a flight's last, with the next fix in ``_next`` and the flight's first and last time.

    ``angles`` are unwrapped.  The track is scanned once, bucket by bucket; the last fix of a bucket gets the
    first one of the flight's next bucket from a table with one row per bucket.
    """
    columns, angles = list(columns), list(angles)
    scanned = stage(scan_buckets(track, columns, angles, ["t_us", *columns]), "scanned")

    def unwrapped(c: str, of: str = "") -> Column:
        value = F.col(of + c)
        return (value + 360 * (F.col(f"{of}_turns_{c}") + F.col(f"_before_{c}")) if c in angles else value).alias(c)

    turns = across_buckets(scanned, angles)
    along = Window.partitionBy("flight_id").orderBy("_bucket")
    times = scanned.groupBy("flight_id").agg(F.min("t_us").alias("_t0"), F.max("t_us").alias("_t1"))
    first = scanned.where("_n = 1").join(turns, ["flight_id", "_bucket"])
    first = first.select("flight_id", "_bucket", F.struct("t_us", *[unwrapped(c) for c in columns]).alias("_first"))
    buckets = (turns.join(first.withColumn("_after", F.lead("_first").over(along)).drop("_first"), ["flight_id", "_bucket"])
               .join(times, "flight_id"))
    here = F.when(F.col("_next").isNotNull(), F.struct(F.col("_next.t_us").alias("t_us"), *[unwrapped(c, "_next.") for c in columns]))
    return (scanned.join(buckets, ["flight_id", "_bucket"])
            .select("flight_id", "t_us", "_t0", "_t1", *[unwrapped(c) for c in columns], F.coalesce(here, "_after").alias("_next"))
            .where(F.col("_next").isNotNull()))


def resample(track: DataFrame, columns: Sequence[str], fps: float = DEFAULT_FPS,
             max_frames: int | None = None, offset_s: float | None = None, angles: Sequence[str] = (), stage=_same) -> DataFrame:
    """Linear interpolation of ``columns`` onto t0 + k·1e6/fps µs (floored),
    k = 0 … ceil((t1 − t0)·fps/1e6) − 1, per flight.

    Each segment between consecutive fixes emits the frames inside
    [t_j, t_next).  Among equal times the first fix ends the earlier segment
    and the last one starts the next.  An exact hit takes the fix; a NULL
    endpoint otherwise gives NULL.  Output: flight_id, frame, t_us, columns.

    Columns named in ``angles`` are unwrapped first, as by ``unwrap_angles``, in the same scan of the track;
    ``stage(df, label)`` can store that scan.  With ``offset_s``, only the frames that ``trim_start`` would keep
    are made, with its ``t_rel``.
    """
    if fps <= 0:
        raise ValueError("fps must be positive")
    cols = list(columns)
    seg = segments(track, cols, [a for a in angles if a in cols], stage)
    seg = seg.withColumn("_i0", first_kept(frames_before(F.col("_t1") - F.col("_t0"), fps), offset_s, fps))
    # Integer frame arithmetic: a floating product such as 35e6 * (20 / 1e6)
    # is 700.0000000000001, which would move a frame to the wrong segment.
    lo = frames_before(F.col("t_us") - F.col("_t0"), fps)
    hi = frames_before(F.col("_next.t_us") - F.col("_t0"), fps) - 1
    seg = seg.withColumn("_lo", F.greatest(lo, "_i0")).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    if max_frames is not None:
        too_long = seg.filter(F.col("_hi") >= max_frames).limit(1).collect()
        if too_long:
            raise ValueError(f"flight {too_long[0]['flight_id']} exceeds max_frames={max_frames}")
    # Blocks of frames first, then the frames of each, so that a long gap never forms one array.
    blocks = seg.withColumn("_block", F.explode(F.sequence(_floor_div(F.col("_lo"), FRAMES_PER_BLOCK),
                                                           _floor_div(F.col("_hi"), FRAMES_PER_BLOCK))))
    start = F.col("_block") * FRAMES_PER_BLOCK
    frames = blocks.withColumn("frame", F.explode(F.sequence(
        F.greatest("_lo", start), F.least("_hi", start + (FRAMES_PER_BLOCK - 1)))))
    ft = F.col("_t0") + frame_offset(F.col("frame").cast("bigint"), fps)
    frames = frames.withColumn("_ft", ft)
    span = (F.col("_next.t_us") - F.col("t_us")).cast("double")
    w = (F.col("_ft") - F.col("t_us")) / span
    vals = [F.when(F.col("_ft") == F.col("t_us"), F.col(c))
            .otherwise(F.col(c) + w * (F.col(f"_next.{c}") - F.col(c))).alias(c) for c in cols]
    t_rel = [] if offset_s is None else [((F.col("frame") - F.col("_i0")) / F.lit(float(fps))).alias("t_rel")]
    return frames.select("flight_id", F.col("frame").cast("bigint").alias("frame"),
                         F.col("_ft").alias("t_us"), *t_rel, *vals)


def first_kept(n_frames: Column, offset_s: float | None, fps: float) -> Column:
    """First frame of a flight from the offset on, always leaving at least the last two."""
    k = 0 if offset_s is None else math.ceil(offset_s * fps)
    return F.greatest(F.lit(0), F.least(F.lit(k), n_frames - 2)).cast("bigint")


def trim_start(frames: DataFrame, offset_s: float = DEFAULT_OFFSET_S, fps: float = DEFAULT_FPS) -> DataFrame:
    """Keeps frames from i0 = max(0, min(ceil(offset·fps), n − 2)); t_rel restarts at i0."""
    n = frames.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_n"))
    i0 = first_kept(F.col("_n"), offset_s, fps)
    j = frames.join(n, "flight_id").withColumn("_i0", i0).filter(F.col("frame") >= F.col("_i0"))
    return j.withColumn("t_rel", (F.col("frame") - F.col("_i0")) / F.lit(float(fps))).drop("_n", "_i0")


def with_rotation(df: DataFrame, yaw_is_heading: bool = True) -> DataFrame:
    """Adds the nine body-to-world matrix entries from roll, pitch, yaw (degrees)."""
    ms = rotation(F.col("roll"), F.col("pitch"), F.col("yaw"), yaw_is_heading)
    return df.select("*", *[m.alias(name) for m, name in zip(ms, MATRIX_COLUMNS)])


def attitude_matrices(track: DataFrame, yaw_is_heading: bool = True) -> DataFrame:
    return with_rotation(track, yaw_is_heading).select("flight_id", "row_idx", *MATRIX_COLUMNS)


REPLAY_CHANNELS = ("e", "n", "u", "roll", "pitch", "yaw")


def replay_poses(local: DataFrame, fps: float = DEFAULT_FPS, offset_s: float = DEFAULT_OFFSET_S,
                 stage=_same) -> DataFrame:
    """Per-frame local position, unwrapped attitude and rotation, trimmed to the offset.

    ``stage(df, label)`` is applied between steps (for example to store
    intermediate tables and cut lineage).
    """
    frames = stage(resample(local, REPLAY_CHANNELS, fps, offset_s=offset_s, angles=ANGLES, stage=stage), "frames")
    return with_rotation(frames).select("flight_id", "frame", "t_rel", *REPLAY_CHANNELS, *MATRIX_COLUMNS)


def replay_extent(poses: DataFrame, pad: float = 30.0) -> DataFrame:
    """Padded east/north/up bounding box per flight, for scaling a 3D view."""
    aggs = []
    for a in ("e", "n", "u"):
        aggs += [F.min(a).alias(f"{a}_lo"), F.max(a).alias(f"{a}_hi")]
    b = poses.groupBy("flight_id").agg(*aggs)
    inf = float("inf")
    out = []
    for a in ("e", "n", "u"):
        lo, hi = F.col(f"{a}_lo"), F.col(f"{a}_hi")
        finite = lo.isNotNull() & hi.isNotNull() & (F.abs(lo) < inf) & (F.abs(hi) < inf)
        flat = F.abs(lo - hi) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(hi)
        mn = F.when(~finite, F.lit(-pad)).when(flat, lo - pad).otherwise(lo)
        mx = F.when(~finite, F.lit(pad)).when(flat, hi + pad).otherwise(hi)
        out += [mn.alias(f"{a}_min"), mx.alias(f"{a}_max")]
    e = b.select("flight_id", *out)
    for a in ("e", "n", "u"):
        e = e.withColumn(f"{a}_span", F.col(f"{a}_max") - F.col(f"{a}_min"))
    return e.withColumn("max_span", F.greatest("e_span", "n_span", "u_span"))


def rotor_point_paths(poses: DataFrame, flight_models: DataFrame, points: DataFrame) -> DataFrame:
    """World position of each airframe point of the flight's model on every frame.

    ``flight_models``: flight_id, model.  The join to the points is on model.
    """
    pts = points.select("model", "point_id", "bx", "by", "bz").distinct()
    j = poses.join(flight_models, "flight_id").join(pts, "model")
    b = [F.col("bx"), F.col("by"), F.col("bz")]
    r = [F.col(c) for c in MATRIX_COLUMNS]
    e = r[0] * b[0] + r[1] * b[1] + r[2] * b[2] + F.col("e")
    n = r[3] * b[0] + r[4] * b[1] + r[5] * b[2] + F.col("n")
    u = r[6] * b[0] + r[7] * b[1] + r[8] * b[2] + F.col("u")
    return j.select("flight_id", "frame", "point_id", e.alias("e"), n.alias("n"), u.alias("u"))


def flight_overview(track: DataFrame, fps: float = DEFAULT_FPS, stage=_same) -> DataFrame:
    """Resampled altitude, unwrapped heading and ground track with start/end marks."""
    frames = stage(resample(track, ["alt_msl", "yaw", "lat", "lon"], fps, angles=["yaw"], stage=stage), "overview_frames")
    t0 = track.groupBy("flight_id").agg(F.min("t_us").alias("_t0"))
    last = frames.groupBy("flight_id").agg(F.max("frame").alias("_last"))
    j = frames.join(t0, "flight_id").join(last, "flight_id")
    return j.select("flight_id", "frame",
                    ((F.col("t_us") - F.col("_t0")) / F.lit(1e6)).alias("t_rel"),
                    utc_text(F.col("_t0")).alias("start_utc"),
                    "alt_msl", "yaw", "lat", "lon",
                    (F.col("frame") == 0).alias("is_start"),
                    (F.col("frame") == F.col("_last")).alias("is_end"))


def flight_distance(local: DataFrame) -> DataFrame:
    """Horizontal and 3D path length, fix count and duration per flight."""
    p = previous_values(local.select("flight_id", "row_idx", "t_us", "e", "n", "u"), ["flight_id"],
                        TIME_ORDER, ["e", "n", "u"], time_bucket())
    de, dn, du = (F.col(c) - F.col(f"prev_{c}") for c in ("e", "n", "u"))
    return p.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        ((F.max("t_us") - F.min("t_us")) / F.lit(1e6)).alias("duration_s"),
        F.coalesce(F.sum(F.sqrt(de * de + dn * dn)), F.lit(0.0)).alias("horiz_m"),
        F.coalesce(F.sum(F.sqrt(de * de + dn * dn + du * du)), F.lit(0.0)).alias("path_m"))


def flight_max_range(local: DataFrame) -> DataFrame:
    """Largest horizontal distance from the first fix, largest up and altitudes."""
    h = F.sqrt(F.col("e") * F.col("e") + F.col("n") * F.col("n"))
    d = local.withColumn("_h", h)
    return d.groupBy("flight_id").agg(
        F.max("_h").alias("max_horiz_m"),
        F.max("u").alias("max_up_m"),
        F.max("alt_agl").alias("max_alt_agl"),
        F.max("alt_msl").alias("max_alt_msl"),
        F.max_by("t_us", F.struct(F.col("_h"), -F.col("row_idx"))).alias("t_max_horiz_us"))


def turn_rate_extremes(unwrapped: DataFrame) -> DataFrame:
    """Fastest heading change, steepest bank and pitch, total turn per flight."""
    yawed = unwrapped.filter(F.col("yaw").isNotNull()).select("flight_id", "row_idx", "t_us", "yaw")
    p = previous_values(yawed, ["flight_id"], TIME_ORDER, ["t_us", "yaw"], time_bucket())
    dt = (F.col("t_us") - F.col("prev_t_us")) / F.lit(1e6)
    rate = F.when(dt != 0, F.abs(F.col("yaw") - F.col("prev_yaw")) / dt)
    turns = p.groupBy("flight_id").agg(
        F.max(rate).alias("max_turn_rate"),
        F.abs(F.max_by("yaw", F.struct(*TIME_ORDER)) - F.min_by("yaw", F.struct(*TIME_ORDER)))
         .alias("total_turn_deg"))
    att = unwrapped.groupBy("flight_id").agg(F.max(F.abs("roll")).alias("max_abs_roll"),
                                             F.max(F.abs("pitch")).alias("max_abs_pitch"))
    return att.join(turns, "flight_id", "left").select(
        "flight_id", "max_turn_rate", "max_abs_roll", "max_abs_pitch", "total_turn_deg")
