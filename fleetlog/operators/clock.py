"""Sub-second UTC clock of every log record.

GNSS time in the logs has whole seconds only; the controller's tick counter
runs at a few MHz.  For every flight and second, the ticks of the second's
first row and of the next second's first row give the tick rate, and a row's
fraction of a second is its ticks since the anchor divided by that rate.

Plan shape: parsed records are already brought together by flight, so the
clock looks up each record's second, the next second and the flight's median
rate in windows over them, without another shuffle of the records.  The tables
of anchors and rates by themselves are aggregations keyed by (flight_id, unix).
"""
from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.gnss_time import CANDIDATE_FORMATS, unix_seconds_in, utc_text
from fleetlog.functions.numeric import rint6, to_long
from fleetlog.operators.ordered import previous_values, row_bucket, time_bucket
from fleetlog.sources.logs import gnss_records

MAX_FRACTION = 0.999999


def clock_records(log_lines: DataFrame, channels=None, **kw) -> DataFrame:
    """GNSS-timed records with ``unix`` (BIGINT) and ``tick`` (BIGINT or NULL)."""
    presence = tuple(kw.pop("presence", ())) + ("tick",)
    recs = gnss_records(log_lines, channels, presence=presence, **kw)
    return recs.withColumn("tick_text", F.col("tick")).withColumn("tick", to_long(F.col("tick")))


def gnss_epoch(records: DataFrame) -> DataFrame:
    """flight_id, row_idx, unix for every record of files with date and time headers."""
    return records.select("flight_id", "row_idx", "unix")


def infer_date_formats(records: DataFrame, candidates: Sequence[str] = CANDIDATE_FORMATS) -> DataFrame:
    """The date format of each flight: the candidate that parses most of its records.

    Day and month can swap places without a failing parse, so among equals the format whose earliest
    time is nearest to the stamp at the start of the file name wins, then the earlier candidate.
    """
    has_text = (F.length(F.trim("gps_date")) > 0) & (F.length(F.trim("gps_time")) > 0)
    read = records.select("flight_id", has_text.alias("has_text"), *[
        unix_seconds_in(F.col("gps_date"), F.col("gps_time"), fmt).alias(f"s{i}") for i, fmt in enumerate(candidates)])
    per_flight = read.groupBy("flight_id").agg(F.count(F.when(F.col("has_text"), 1)).alias("n_text"), *[
        f(f"s{i}").alias(f"{name}{i}") for i in range(len(candidates))
        for name, f in (("n", F.count), ("first", F.min), ("last", F.max))])
    stamp = F.regexp_extract("flight_id", r"^([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})", 1)
    started = F.unix_seconds(F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd_HH-mm-ssX")))
    best = F.array_max(F.array(*[F.struct(
        F.col(f"n{i}").alias("n"), (-F.abs(F.col(f"first{i}") - started)).alias("nearness"), F.lit(-i).alias("rank"),
        F.when(F.col(f"n{i}") > 0, F.lit(fmt)).alias("fmt"), F.col(f"first{i}").alias("first"),
        F.col(f"last{i}").alias("last")) for i, fmt in enumerate(candidates)]))
    return per_flight.select("flight_id", "n_text", best.alias("best")).select(
        "flight_id", F.col("best.fmt").alias("date_format"), "n_text", F.col("best.n").alias("n_parsed"),
        F.col("best.first").alias("first_unix"), F.col("best.last").alias("last_unix"))


def with_inferred_formats(records: DataFrame, candidates: Sequence[str] = CANDIDATE_FORMATS) -> DataFrame:
    """Records with ``unix`` read in the format found for their flight."""
    found = infer_date_formats(records, candidates).select("flight_id", "date_format")
    unix = F.coalesce(*[F.when(F.col("date_format") == fmt, unix_seconds_in(F.col("gps_date"), F.col("gps_time"), fmt))
                        for fmt in candidates])
    return records.join(found, "flight_id").withColumn("unix", unix).drop("date_format")


def second_anchors(records: DataFrame) -> DataFrame:
    """One row per flight and whole second: first/last row by position and their ticks."""
    return (records.filter(F.col("unix").isNotNull())
            .groupBy("flight_id", "unix")
            .agg(F.min("row_idx").alias("first_row"),
                 F.max("row_idx").alias("last_row"),
                 F.min_by("tick", "row_idx").alias("first_tick"),
                 F.max_by("tick", "row_idx").alias("last_tick"),
                 F.count(F.lit(1)).alias("n_rows")))


def tick_rates(anchors: DataFrame) -> DataFrame:
    """Ticks per second of every second, from the next second's anchor when
    both anchor ticks exist, else from the span within the second."""
    nxt = anchors.select("flight_id", (F.col("unix") - 1).alias("unix"),
                         F.col("first_tick").alias("next_first_tick"), F.lit(True).alias("has_next"))
    return anchors.join(nxt, ["flight_id", "unix"], "left").select("flight_id", "unix", *_rate_columns(), "first_tick")


def _rate_columns() -> list[Column]:
    """source, ticks_per_second and valid from a second's first_tick, last_tick, has_next and next_first_tick."""
    use_next = F.col("has_next").isNotNull() & F.col("first_tick").isNotNull() & F.col("next_first_tick").isNotNull()
    d = F.when(use_next, F.try_subtract("next_first_tick", "first_tick")).otherwise(
        F.try_subtract("last_tick", "first_tick"))
    valid = F.coalesce(d > 0, F.lit(False))
    return [F.when(use_next, F.lit("next_second")).otherwise(F.lit("within_second")).alias("source"),
            F.when(valid, d).alias("ticks_per_second"), valid.alias("valid")]


def median_tick_rate(rates: DataFrame) -> DataFrame:
    """Exact median of each flight's valid per-second rates (one vote per second)."""
    return (rates.filter("valid").groupBy("flight_id")
            .agg(F.median("ticks_per_second").alias("median_rate"),
                 F.count(F.lit(1)).alias("n_valid")))


def flight_clock(records: DataFrame, stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Adds rate, rate_source, fraction, fractional_seconds and t_us to records
    carrying ``unix`` and ``tick``; every record is kept.

    ``stage(df, label)`` can store the records with what was looked up for them, so that this is done once."""
    second = Window.partitionBy("flight_id", "unix").orderBy("row_idx")
    whole = second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = Window.partitionBy("flight_id").orderBy("unix").rangeBetween(1, 1)
    timed = F.col("unix").isNotNull()
    j = records.select("*", F.first("tick").over(whole).alias("first_tick"), F.last("tick").over(whole).alias("last_tick"),
                       (F.row_number().over(second) == 1).alias("_starts"))
    j = j.withColumn("_next", F.first(F.struct("first_tick")).over(following))
    j = j.withColumns({"has_next": F.when(F.col("_next").isNotNull(), True), "next_first_tick": F.col("_next.first_tick")})
    j = j.select("*", *_rate_columns())
    one_vote = F.when(timed & F.col("_starts") & F.col("valid"), F.col("ticks_per_second"))
    j = j.withColumn("median_rate", F.median(one_vote).over(Window.partitionBy("flight_id")))
    rate = F.coalesce(F.col("ticks_per_second").cast("double"), F.col("median_rate"))
    source = (F.when(F.col("first_tick").isNull(), F.lit("no_rate")).when(F.col("valid"), F.col("source"))
              .when(F.col("median_rate").isNotNull(), F.lit("median")).otherwise(F.lit("no_rate")))
    j = j.select(*records.columns, F.when(timed, F.col("first_tick")).alias("first_tick"), F.when(timed, rate).alias("rate"),
                 F.when(timed, source).alias("rate_source"))
    if stage:
        j = stage(j, "clock")
    # Ticks too far apart for BIGINT still differ as doubles.
    since = F.coalesce(F.try_subtract("tick", "first_tick").cast("double"),
                       F.col("tick").cast("double") - F.col("first_tick").cast("double"))
    raw = since / F.col("rate")
    frac = rint6(F.least(F.greatest(F.coalesce(raw, F.lit(0.0)), F.lit(0.0)), F.lit(MAX_FRACTION)))
    t_us = F.col("unix") * F.lit(1_000_000) + F.round(F.col("fraction") * F.lit(1e6)).cast("bigint")
    return (j.withColumn("fraction", frac)
            .withColumn("fractional_seconds", F.format_string("%.6f", F.col("fraction")))
            .withColumn("t_us", F.when(F.col("unix").isNotNull() & (t_us > 0), t_us)))


def elapsed_time(clock: DataFrame) -> DataFrame:
    """Seconds since the flight's first timed row (by row index) and that start as UTC text."""
    timed = clock.filter(F.col("t_us").isNotNull())
    t0 = timed.groupBy("flight_id").agg(F.min_by("t_us", "row_idx").alias("t0"))
    return (timed.join(t0, "flight_id")
            .withColumn("t_rel", (F.col("t_us") - F.col("t0")) / F.lit(1e6))
            .withColumn("start_utc", utc_text(F.col("t0"))))


def time_gaps(clock: DataFrame, min_gap_us: int = 1_000_000) -> DataFrame:
    """Consecutive timed rows (by time, then row) more than ``min_gap_us`` apart."""
    timed = clock.filter(F.col("t_us").isNotNull()).select("flight_id", "row_idx", "t_us")
    p = previous_values(timed, ["flight_id"], ["t_us", "row_idx"], ["t_us"], time_bucket("t_us"))
    return (p.filter((F.col("t_us") - F.col("prev_t_us")) > min_gap_us)
            .select("flight_id", F.col("row_idx").alias("after_row_idx"),
                    F.col("prev_t_us").alias("gap_start_us"), F.col("t_us").alias("gap_end_us"),
                    ((F.col("t_us") - F.col("prev_t_us")) / F.lit(1e6)).alias("gap_s")))


def clock_quality(clock: DataFrame) -> DataFrame:
    """Per flight: rows per rate source, rows without time, backwards steps."""
    timed = clock.filter(F.col("t_us").isNotNull()).select("flight_id", "row_idx", "t_us")
    back = (previous_values(timed, ["flight_id"], ["row_idx"], ["t_us"], row_bucket())
            .groupBy("flight_id")
            .agg(F.count(F.when(F.col("t_us") < F.col("prev_t_us"), 1)).alias("n_backwards")))
    ticked = F.col("unix").isNotNull() & F.col("tick").isNotNull()

    def n_source(s):
        return F.count(F.when(ticked & (F.col("rate_source") == s), 1))
    counts = clock.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("t_us").isNull(), 1)).alias("n_no_time"),
        n_source("next_second").alias("n_next_second"),
        n_source("within_second").alias("n_within_second"),
        n_source("median").alias("n_median"),
        F.count(F.when(ticked & (F.col("rate_source").isNull() | (F.col("rate_source") == "no_rate")), 1))
         .alias("n_no_rate"),
        F.max("has_tick").alias("has_tick"))
    return (counts.join(back, "flight_id", "left")
            .select("flight_id", "n_rows", "n_no_time", "n_next_second", "n_within_second", "n_median",
                    "n_no_rate", F.coalesce("n_backwards", F.lit(0)).cast("bigint").alias("n_backwards"),
                    "has_tick"))


# SQL statement of the gap table over a table named flight_clock, stating the
# result declaratively as an independent check of time_gaps.
TIME_GAPS_SQL = """
SELECT * FROM (
  SELECT flight_id, row_idx AS after_row_idx, lag(t_us) OVER w AS gap_start_us, t_us AS gap_end_us,
         (t_us - lag(t_us) OVER w) / 1e6 AS gap_s
  FROM flight_clock WHERE t_us IS NOT NULL
  WINDOW w AS (PARTITION BY flight_id ORDER BY t_us, row_idx))
WHERE gap_end_us - gap_start_us > 1000000
"""
