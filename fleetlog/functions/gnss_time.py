"""Whole UTC seconds from the GNSS date and time text of a log row."""
from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date/time layouts written by the known exporter versions (Spark datetime patterns).
ISO_FORMAT = "yyyy-MM-dd H:mm:ss"
COMPACT_FORMAT = "yyyyMMdd HHmmss"
SLASH_FORMAT = "yyyy/MM/dd H:mm:ss"
US_FORMAT = "M/d/yyyy H:mm:ss"
# Formats to choose from where a log's exporter is unknown; earlier ones win ties.
CANDIDATE_FORMATS = (ISO_FORMAT, COMPACT_FORMAT, SLASH_FORMAT, US_FORMAT, "d/M/yyyy H:mm:ss", "d.M.yyyy H:mm:ss")


def _parse_utc(text: Column, fmt: str) -> Column:
    # A literal zone suffix makes the parse independent of the session time zone.
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def gnss_timestamp(date: Column, time: Column) -> Column:
    """UTC timestamp of trimmed date and time text; NULL when blank or unparseable.

    A cheap pattern test picks the one layout to try, so a row costs at most
    one date parse instead of a cascade of failed attempts.
    """
    d, t = F.trim(date), F.trim(time)
    spaced = F.concat_ws(" ", d, t)
    # Only whole seconds count, so a fraction of any length is cut before parsing.
    whole = F.concat_ws(" ", d, F.regexp_replace(t, r"(:[0-9]{2})\.[0-9]+$", "$1"))
    # lpad also cuts, so longer text is left for the parser to refuse.
    compact = F.concat_ws(" ", d, F.when(F.length(t) <= 6, F.lpad(t, 6, "0")).otherwise(t))
    ts = (F.when(d.rlike(r"^[0-9]{4}-"), _parse_utc(whole, ISO_FORMAT))
          .when(d.rlike(r"^[0-9]{8}$"), _parse_utc(compact, COMPACT_FORMAT))
          .when(d.rlike(r"^[0-9]{4}/"), _parse_utc(spaced, SLASH_FORMAT))
          .when(d.rlike(r"^[0-9]{1,2}/"), _parse_utc(spaced, US_FORMAT)))
    return F.when((F.length(d) > 0) & (F.length(t) > 0), ts)


def gnss_unix_seconds(date: Column, time: Column) -> Column:
    """Seconds since 1970 UTC, fraction floored; NULL when not parseable."""
    return F.unix_seconds(gnss_timestamp(date, time))


def unix_seconds_in(date: Column, time: Column, fmt: str) -> Column:
    """Seconds since 1970 UTC of date and time text in the one format ``fmt``, else NULL.

    As in ``gnss_timestamp``, ISO times may have a fraction and compact times lack leading zeros.
    """
    d, t = F.trim(date), F.trim(time)
    if fmt == ISO_FORMAT:
        t = F.regexp_replace(t, r"(:[0-9]{2})\.[0-9]+$", "$1")
    if fmt.endswith(" HHmmss"):
        t = F.when(F.length(t) <= 6, F.lpad(t, 6, "0")).otherwise(t)
    text = F.concat_ws(" ", F.nullif(d, F.lit("")), F.nullif(t, F.lit("")))
    # Text of another shape is not worth a failing parse.
    shape = re.sub(r"([A-Za-z])\1*|.", lambda m: ("[0-9]+" if len(m[0]) == 1 else f"[0-9]{{{len(m[0])}}}")
                   if m[1] else re.escape(m[0]), fmt)
    return F.when(text.rlike(f"^{shape}$"), F.unix_seconds(_parse_utc(text, fmt)))


_US_PER_DAY = 86_400_000_000


def utc_date(t_us: Column) -> Column:
    """UTC calendar date of epoch microseconds (no time-zone lookup involved)."""
    return F.date_from_unix_date(F.floor(t_us / F.lit(_US_PER_DAY)).cast("int"))


def utc_text(t_us: Column) -> Column:
    """Epoch microseconds as UTC ``yyyy-MM-dd HH:mm:ss`` text, whatever the session time zone."""
    days = F.floor(t_us / F.lit(_US_PER_DAY))
    sod = F.floor((t_us - days * F.lit(_US_PER_DAY)) / F.lit(1_000_000)).cast("int")
    clock = F.format_string("%02d:%02d:%02d", F.floor(sod / 3600).cast("int"),
                            F.floor(sod / 60).cast("int") % 60, sod % 60)
    return F.concat_ws(" ", utc_date(t_us).cast("string"), clock)


def utc_month(t_us: Column) -> Column:
    """UTC month ``yyyy-MM`` of epoch microseconds."""
    return F.substring(utc_date(t_us).cast("string"), 1, 7)


def utc_micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp without zone read as UTC (no session-zone shift)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def utc_timestamp(ts: Column) -> Column:
    """A timestamp without zone, read as UTC, as an instant (TIMESTAMP) that no session zone shifts."""
    return F.timestamp_micros(utc_micros(ts))
