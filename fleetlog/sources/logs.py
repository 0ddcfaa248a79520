"""Raw flight-log lines parsed into per-file headers and per-record fields.

``log_lines`` holds one row per line of every exported CSV file, line 0 being
the header.  Parsing happens in two tables:

* **files**: one row per file with its header array.  Channel binding rules
  run here, once per file, never per record.
* **records**: one row per data line, ``row_idx = line_no``, with the split
  fields.  Each bound channel is ``try_element_at(fields, position)``.

The join between them is on ``file_name``: a broadcast join while the per-file
table is small, a sort-merge join otherwise.
"""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.bindings import CLOCK_CHANNELS, Rule
from fleetlog.functions.csvtext import split_csv_line, split_csv_text
from fleetlog.functions.gnss_time import gnss_unix_seconds
from fleetlog.session import materialize

#: Up to this many channels are cut out of the lines before these are shuffled; more are no smaller than the line.
FEW_CHANNELS = 24


def flight_id_of(file_name: Column) -> Column:
    """A flight is one file; its id is the file name without ``.csv``."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def once_per_line(rows: DataFrame) -> DataFrame:
    """Rows keyed by file_name and line_no in one shuffle by flight, repeated copies counted once.

    Everything but the key travels as one column, however many channels it holds.  Later steps that work on the rows
    of a flight, with its ``flight_id``, need no further shuffle.
    """
    content = F.struct(*[c for c in rows.columns if c not in ("file_name", "line_no")])
    key = ["flight_id", "file_name", "line_no"]
    return (rows.select(flight_id_of(F.col("file_name")).alias("flight_id"), "file_name", "line_no", content.alias("content"))
            .repartition("flight_id").dropDuplicates(key).select(*key, "content.*"))


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """Lines with repeated (file_name, line_no) rows counted once.

    Repeated rows are exact copies, so a hash ``distinct`` over the four raw
    columns removes them with map-side pre-aggregation.
    """
    return log_lines.select("file_name", "line_no", "line", "aircraft_serial").distinct()


def log_files(log_lines: DataFrame) -> DataFrame:
    """One row per file with a header line.

    Columns: file_name, flight_id, aircraft_serial, header_line, headers
    (array of header texts, blanks as ''), hl (lower-cased headers), n_header.
    """
    # Repeated header rows are exact copies, of which one is kept.  The text is a result of the grouping, so that
    # conditions on headers are checked once per file; on a grouping column they would be checked on every line.
    heads = (log_lines.filter(F.col("line_no") == 0)
             .groupBy("file_name", "line", "aircraft_serial").agg(F.first("line").alias("header_line"))
             .select("file_name", "header_line", "aircraft_serial"))
    headers = F.transform(split_csv_line(F.col("header_line")), lambda h: F.coalesce(h, F.lit("")))
    return (heads
            .withColumn("flight_id", flight_id_of(F.col("file_name")))
            .withColumn("headers", headers)
            .withColumn("hl", F.transform(F.col("headers"), lambda h: F.lower(h)))
            .withColumn("n_header", F.size("headers")))


def bind_positions(files: DataFrame, channels: Mapping[str, Rule], prefix: str = "p_") -> DataFrame:
    """Adds a 1-based header position column per channel (NULL when unbound)."""
    return files.select("*", *[rule(F.col("hl")).alias(prefix + name) for name, rule in channels.items()])


def log_records(log_lines: DataFrame, channels: Mapping[str, Rule] | None = None,
                keep_fields: bool = False, keep_line: bool = False,
                file_columns: tuple[str, ...] = (), presence: tuple[str, ...] = ()) -> DataFrame:
    """Data records of every file with the text of each bound channel.

    Output: flight_id, row_idx, n_fields (fields in the record), n_header,
    one STRING column per channel, plus ``fields`` / ``line`` on request and
    any per-file ``file_columns`` (for example ``aircraft_serial``).
    Records of files without a header line are dropped.
    """
    return log_records_with_filter(log_lines, dict(channels or {}), F.lit(True), keep_fields=keep_fields,
                                   keep_line=keep_line, file_columns=file_columns, presence=presence)


def record_numbers(log_lines: DataFrame) -> DataFrame:
    """flight_id, row_idx and aircraft_serial of every record of files with a header, without reading the lines' text."""
    rows = log_lines.filter(F.col("line_no") > 0).select("file_name", F.col("line_no").alias("row_idx")).distinct()
    files = log_lines.filter(F.col("line_no") == 0).select("file_name", "aircraft_serial").dropDuplicates(["file_name"])
    return rows.join(files, "file_name").select(flight_id_of(F.col("file_name")).alias("flight_id"), "row_idx", "aircraft_serial")


def gnss_records(log_lines: DataFrame, channels: Mapping[str, Rule] | None = None, **kw) -> DataFrame:
    """Records of files that have both a GPS:Date and a GPS:Time header, with
    ``unix`` (whole UTC seconds) and the raw ``tick`` text added."""
    chans = {**CLOCK_CHANNELS, **dict(channels or {})}
    files_ok = F.col("p_gps_date").isNotNull() & F.col("p_gps_time").isNotNull()
    recs = log_records_with_filter(log_lines, chans, files_ok, **kw)
    return recs.withColumn("unix", gnss_unix_seconds(F.col("gps_date"), F.col("gps_time")))


def log_records_with_filter(log_lines: DataFrame, channels: Mapping[str, Rule], file_filter: Column,
                            keep_fields: bool = False, keep_line: bool = False,
                            file_columns: tuple[str, ...] = (), presence: tuple[str, ...] = ()) -> DataFrame:
    """``log_records`` restricted to files whose bindings satisfy ``file_filter``.

    ``presence`` names channels for which a BOOLEAN ``has_<name>`` column
    tells whether the file has a header bound to it.
    """
    channels = dict(channels)
    files = file_bindings(log_lines, channels, file_filter, file_columns, presence)
    rows = log_lines.filter(F.col("line_no") > 0).select("file_name", "line_no", "line")
    whole_lines = keep_fields or keep_line or len(channels) > FEW_CHANNELS
    if whole_lines:
        rows = once_per_line(rows)
    # Blanks become NULL in the bound cells only, unless all fields are asked for.
    split = split_csv_line if keep_fields else split_csv_text
    rows = rows.join(files.select("file_name", "positions"), "file_name").withColumn("fields", split(F.col("line")))
    rows = rows.select(
        *(["flight_id"] if whole_lines else []), "file_name", "line_no", F.size("fields").alias("n_fields"),
        F.transform("positions", lambda p: F.nullif(F.try_element_at("fields", p), F.lit(""))).alias("cells"),
        *(["fields"] if keep_fields else []), *(["line"] if keep_line else []))
    if not whole_lines:
        rows = once_per_line(rows)
    return rows.join(files.drop("positions", "flight_id"), "file_name").select(
        "flight_id",
        F.col("line_no").alias("row_idx"),
        "n_fields",
        "n_header",
        *[F.col("cells")[i].alias(n) for i, n in enumerate(channels)],
        *(["fields"] if keep_fields else []),
        *(["line"] if keep_line else []),
        *file_columns,
        *[f"has_{n}" for n in presence],
    )


def file_bindings(log_lines: DataFrame, channels: Mapping[str, Rule], file_filter: Column,
                  file_columns: tuple[str, ...] = (), presence: tuple[str, ...] = ()) -> DataFrame:
    """The files that satisfy ``file_filter``, each with the header ``positions`` of ``channels`` in their order.

    Rules are evaluated once per header layout, which many files share.  The table is stored, so its true size
    is known when lines are joined with it: lines need no shuffle for that while it is small.
    """
    files = log_files(log_lines).dropDuplicates(["file_name"])
    layouts = bind_positions(files.select("header_line", "hl").dropDuplicates(["header_line"]), channels).select(
        "header_line", F.array(*[F.col(f"p_{n}") for n in channels]).cast("array<int>").alias("positions"),
        *[F.col(f"p_{n}").isNotNull().alias(f"has_{n}") for n in presence], file_filter.alias("_kept"))
    return materialize(files.join(layouts.filter("_kept"), "header_line").select(
        "file_name", "flight_id", "n_header", "positions", *file_columns, *[f"has_{n}" for n in presence]), "file_bindings")
