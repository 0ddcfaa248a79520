"""Upload catalog, file validation and raw-log bookkeeping."""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.bindings import ATTITUDE_CHANNELS, DATE, TICK, TIME, TRACK_CHANNELS, Rule, exact, first_of
from fleetlog.functions.csvtext import split_csv_line
from fleetlog.functions.gnss_time import gnss_timestamp
from fleetlog.functions.numeric import INTEGER_PATTERN, to_double
from fleetlog.sources.logs import bind_positions, distinct_lines, flight_id_of, log_files

FLIGHT_FILE_COLUMNS = ("file_name", "aircraft_serial", "site_id", "pilot_code", "exporter", "uploaded_at",
                       "size_bytes", "notes")


def clean_serial(serial):
    """Serial as typed at upload, with white space trimmed and upper-cased."""
    return F.upper(F.regexp_replace(serial, r"^\s+|\s+$", ""))


def latest_uploads(flight_files: DataFrame) -> DataFrame:
    """One current row per log file: the latest upload, first upload time,
    number of distinct upload times and a clean aircraft serial.

    The result depends only on the set of distinct upload rows, so merging
    new upload rows in any order or batch split gives the same table.
    """
    rows = flight_files.select(*FLIGHT_FILE_COLUMNS).distinct()
    latest = F.max_by(F.struct(*[c for c in FLIGHT_FILE_COLUMNS if c != "file_name"]), "uploaded_at")
    agg = rows.groupBy("file_name").agg(
        latest.alias("l"), F.min("uploaded_at").alias("first_uploaded_at"),
        F.count_distinct("uploaded_at").alias("n_uploads"))
    return agg.select(
        "file_name", clean_serial(F.col("l.aircraft_serial")).alias("serial_clean"),
        F.col("l.site_id").alias("site_id"), F.col("l.pilot_code").alias("pilot_code"),
        F.col("l.exporter").alias("exporter"), F.col("l.uploaded_at").alias("uploaded_at"),
        "first_uploaded_at", F.col("l.size_bytes").alias("size_bytes"), "n_uploads")


CATALOG_STATE_COLUMNS = ("file_name", "latest", "upload_times")


def upload_state(flight_files: DataFrame) -> DataFrame:
    """Upload rows folded to one state row per file: the latest upload row
    (struct) and the set of distinct upload times."""
    rows = flight_files.select(*FLIGHT_FILE_COLUMNS).distinct()
    latest = F.max_by(F.struct(*[c for c in FLIGHT_FILE_COLUMNS if c != "file_name"]), "uploaded_at")
    return rows.groupBy("file_name").agg(latest.alias("latest"),
                                         F.array_sort(F.collect_set("uploaded_at")).alias("upload_times"))


def merge_upload_state(stored: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """The state of each file named in ``new_rows`` after merging them into
    ``stored``: latest row by upload time, union of upload times.

    The merge is associative, commutative and idempotent (rows equal in
    file_name and uploaded_at are copies), so upload rows may arrive in any
    order and batch split, and re-sent batches change nothing.
    """
    incoming = upload_state(new_rows)
    if stored is None:
        return incoming
    touched = stored.join(incoming.select("file_name"), "file_name", "left_semi")
    both = touched.select(*CATALOG_STATE_COLUMNS).unionByName(incoming)
    return both.groupBy("file_name").agg(
        F.max_by("latest", F.col("latest.uploaded_at")).alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("upload_times")))).alias("upload_times"))


def current_uploads(state: DataFrame) -> DataFrame:
    """The published catalog of a state table (same columns as latest_uploads)."""
    return state.select(
        "file_name", clean_serial(F.col("latest.aircraft_serial")).alias("serial_clean"),
        F.col("latest.site_id").alias("site_id"), F.col("latest.pilot_code").alias("pilot_code"),
        F.col("latest.exporter").alias("exporter"), F.col("latest.uploaded_at").alias("uploaded_at"),
        F.array_min("upload_times").alias("first_uploaded_at"), F.col("latest.size_bytes").alias("size_bytes"),
        F.size("upload_times").cast("bigint").alias("n_uploads"))


def file_serials(log_lines: DataFrame) -> DataFrame:
    """The landing-folder serial of each log file."""
    return log_lines.groupBy("file_name").agg(F.min("aircraft_serial").alias("folder_serial"))


def catalog_reconciliation(log_lines: DataFrame, flight_files: DataFrame) -> DataFrame:
    """Files present in only one of the log store and the upload catalog."""
    logs = log_lines.select("file_name").distinct().withColumn("_in_logs", F.lit(True))
    cat = flight_files.groupBy("file_name").agg(F.max("uploaded_at").alias("_last"))
    j = logs.join(cat, "file_name", "full_outer")
    return (j.filter(F.col("_in_logs").isNull() | F.col("_last").isNull() & F.col("_in_logs").isNotNull())
            .select("file_name",
                    F.when(F.col("_in_logs").isNull(), F.lit("no_lines")).otherwise(F.lit("no_catalog")).alias("side"),
                    F.when(F.col("_in_logs").isNull(), F.col("_last")).alias("last_uploaded_at")))


def upload_aircraft_match(uploads: DataFrame, log_lines: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Typed serial vs registry vs landing folder, with the resolved model."""
    reg = aircraft.select(F.col("aircraft_serial").alias("_s"), F.col("model").alias("_m"))
    j = (uploads.select("file_name", "serial_clean")
         .join(file_serials(log_lines), "file_name", "left")
         .join(reg.withColumnRenamed("_s", "serial_clean").withColumnRenamed("_m", "_model_typed"),
               "serial_clean", "left")
         .join(reg.withColumnRenamed("_s", "folder_serial").withColumnRenamed("_m", "_model_folder"),
               "folder_serial", "left"))
    return j.select(
        "file_name", "serial_clean",
        F.col("_model_typed").isNotNull().alias("registered"),
        "folder_serial",
        F.coalesce(F.col("serial_clean") == F.col("folder_serial"), F.lit(False)).alias("agrees"),
        F.coalesce("_model_folder", "_model_typed").alias("model"))


def header_layouts(log_lines: DataFrame) -> DataFrame:
    """Distinct header lines with their file counts and clock-channel checks."""
    files = bind_positions(log_files(log_lines), {"d": DATE, "t": TIME, "k": TICK})
    agg = files.groupBy("header_line").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.first("headers").alias("headers"), F.first("hl").alias("hl"),
        F.first(F.col("p_d").isNotNull() & F.col("p_t").isNotNull()).alias("has_date_time"),
        F.first(F.col("p_k").isNotNull()).alias("has_tick"))
    return agg.select(
        "header_line", "n_files", F.size("headers").alias("n_columns"), "has_date_time", "has_tick",
        F.array_contains("headers", "Clock:offsetTime").alias("has_offset_time"),
        (F.size("hl") - F.size(F.array_distinct("hl"))).alias("n_duplicate_names"))


def duplicate_lines_report(log_lines: DataFrame) -> DataFrame:
    """Per file: raw rows, exact repeated rows, records, records repeating the previous record's text."""
    raw = log_lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    # Digests stand for the text, so no line travels between tasks.
    d = distinct_lines(log_lines.withColumn("line", F.unhex(F.sha2("line", 256))))
    per = d.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n_distinct"),
                                     F.count(F.when(F.col("line_no") > 0, 1)).alias("n_records"))
    recs = d.filter(F.col("line_no") > 0).select("file_name", "line_no", "line")
    prev = recs.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev"))
    rep = (recs.join(prev, ["file_name", "line_no"])
           .filter(F.col("line") == F.col("_prev"))
           .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_repeated_text")))
    return (raw.join(per, "file_name").join(rep, "file_name", "left")
            .select("file_name", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_duplicate_rows"),
                    "n_records", F.coalesce("n_repeated_text", F.lit(0)).cast("bigint").alias("n_repeated_text")))


def file_checks(log_lines: DataFrame, flight_files: DataFrame, aircraft: DataFrame,
                fix_counts: DataFrame) -> DataFrame:
    """Validation flags and status of every log file.

    ``fix_counts``: flight_id, n_fixes (rows of the clean track).
    """
    names = log_lines.groupBy("file_name").agg(F.min("aircraft_serial").alias("folder_serial"))
    files = bind_positions(log_files(log_lines), {"d": DATE, "t": TIME, "k": TICK}).select(
        "file_name", "n_header", (F.col("p_d").isNotNull() & F.col("p_t").isNotNull()).alias("_dt"),
        F.col("p_k").isNotNull().alias("_tick"))
    d = distinct_lines(log_lines)
    recs = (d.join(files.select("file_name", "n_header"), "file_name", "left")
            .groupBy("file_name").agg(
                F.count(F.when(F.col("line_no") > 0, 1)).alias("n_records"),
                F.count(F.when((F.col("line_no") > 0) &
                               (F.size(split_csv_line(F.col("line"))) < F.col("n_header")), 1)).alias("short_lines"),
                F.sum(F.octet_length("line") + 1).alias("_bytes")))
    size = latest_uploads(flight_files).select("file_name", "size_bytes")
    reg = aircraft.select(F.col("aircraft_serial").alias("folder_serial"), F.lit(True).alias("_reg"))
    j = (names.join(files, "file_name", "left").join(recs, "file_name", "left")
         .join(size, "file_name", "left").join(reg, "folder_serial", "left")
         .join(fix_counts.withColumnRenamed("flight_id", "_fid"),
               flight_id_of(F.col("file_name")) == F.col("_fid"), "left"))
    no_dt = ~F.coalesce(F.col("_dt"), F.lit(False))
    flags = {
        "no_date_time": no_dt,
        "no_tick": ~F.coalesce(F.col("_tick"), F.lit(False)),
        "no_catalog": F.col("size_bytes").isNull(),
        "unknown_aircraft": F.col("_reg").isNull(),
        "size_mismatch": F.coalesce(F.col("size_bytes") != F.col("_bytes"), F.lit(False)),
        "few_fixes": F.coalesce(F.col("n_fixes"), F.lit(0)) < 2,
    }
    short = F.coalesce(F.col("short_lines"), F.lit(0)).cast("bigint")
    any_flag = flags["no_tick"] | flags["no_catalog"] | flags["unknown_aircraft"] | flags["size_mismatch"] | \
        flags["few_fixes"] | (short > 0)
    return j.select(
        "file_name", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        flags["no_date_time"].alias("no_date_time"), flags["no_tick"].alias("no_tick"),
        short.alias("short_lines"), flags["no_catalog"].alias("no_catalog"),
        flags["unknown_aircraft"].alias("unknown_aircraft"), flags["size_mismatch"].alias("size_mismatch"),
        flags["few_fixes"].alias("few_fixes"),
        F.when(no_dt, F.lit("rejected")).when(any_flag, F.lit("warning")).otherwise(F.lit("ok")).alias("status"))


CHECK_FLAGS = ("no_date_time", "no_tick", "no_catalog", "unknown_aircraft", "size_mismatch", "few_fixes")


def rejected_with_reasons(checks: DataFrame) -> DataFrame:
    """Rejected files of a ``file_checks`` table with every flag that is set,
    comma-joined (``short_lines`` when any record is short)."""
    reasons = F.array_compact(F.array(
        *[F.when(F.col(f), F.lit(f)) for f in CHECK_FLAGS[:2]],
        F.when(F.col("short_lines") > 0, F.lit("short_lines")),
        *[F.when(F.col(f), F.lit(f)) for f in CHECK_FLAGS[2:]]))
    return (checks.filter(F.col("status") == "rejected")
            .select("file_name", "status", F.array_join(reasons, ",").alias("reasons")))


def accepted_lines(log_lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Log lines of files that passed validation (status ok or warning), the
    input that downstream jobs should read."""
    ok = checks.filter(F.col("status") != "rejected").select("file_name")
    return log_lines.join(ok, "file_name", "left_semi")


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records that cannot be timed or parsed, with comma-joined reasons.

    Expects records with n_fields, n_header, gps_date, gps_time, tick (text),
    latitude and longitude (text).
    """
    date, time = (F.nullif(F.trim(c), F.lit("")) for c in ("gps_date", "gps_time"))
    tick = F.trim(F.col("tick_text"))
    # Joined without an array function: Spark would interpret all that such a function works on, row by row.
    reasons = F.concat_ws(
        ",",
        F.when(F.col("n_fields") < F.col("n_header"), F.lit("short")),
        F.when(date.isNull() | time.isNull(), F.lit("no_time")),
        F.when(date.isNotNull() & time.isNotNull() & gnss_timestamp(date, time).isNull(), F.lit("bad_time")),
        F.when(F.col("tick_text").isNotNull() & ~tick.rlike(INTEGER_PATTERN), F.lit("bad_tick")),
        F.when(to_double(F.col("latitude")).isNull() | to_double(F.col("longitude")).isNull(), F.lit("no_fix")),
    )
    return records.withColumn("reasons", reasons).filter(F.col("reasons") != "")


def channel_bindings(log_lines: DataFrame, channels=None) -> DataFrame:
    """For every file and column of a tidy table: the bound header, its
    position and the rule.  ``channels`` are the table's own channel rules
    after the shared ten columns (default: the 65-column attitude table)."""
    from fleetlog.functions.bindings import CLOCK_CHANNELS, SHARED_TIDY
    channels = ATTITUDE_CHANNELS if channels is None else channels
    spec = {"tick": CLOCK_CHANNELS["tick"], **SHARED_TIDY, **channels}
    files = bind_positions(log_files(log_lines), spec)
    order = ["tick", "unix", "fractional_seconds", *SHARED_TIDY, *channels]
    entries = []
    for i, name in enumerate(order, start=1):
        if name in spec:
            pos = F.col(f"p_{name}")
            rule = getattr(spec[name], "text", "")
        else:
            pos = F.lit(None).cast("int")
            rule = "computed from GPS:Date, GPS:Time and the tick counter"
        entries.append(F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("column"),
                                pos.alias("col_pos"), F.try_element_at("headers", pos).alias("header"),
                                F.lit(rule).alias("rule")))
    return files.select("flight_id", "file_name", F.inline(F.array(*entries)))


#: Track channels as overrides name them.
OVERRIDE_NAMES = {name.removesuffix("_height"): name for name in TRACK_CHANNELS}


def overridden_rules(overrides: Mapping[str, Sequence[str]]) -> dict[str, Rule]:
    """The track's channel rules, with the given headers (best first) tried before the usual rule."""
    if unknown := overrides.keys() - OVERRIDE_NAMES.keys():
        raise ValueError(f"no such track channels: {sorted(unknown)}")
    return {name: first_of(exact(*overrides[key]), TRACK_CHANNELS[name]) if overrides.get(key) else TRACK_CHANNELS[name]
            for key, name in OVERRIDE_NAMES.items()}


def binding_overrides(log_lines: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """For every file and track channel: the header bound by the usual rule and by ``rules``."""
    files = bind_positions(bind_positions(log_files(log_lines), TRACK_CHANNELS, "usual_"), rules)
    entries = []
    for i, (channel, name) in enumerate(OVERRIDE_NAMES.items()):
        usual, chosen = F.col(f"usual_{name}"), F.col(f"p_{name}")
        entries.append(F.struct(F.lit(i).alias("position"), F.lit(channel).alias("channel"),
                                F.try_element_at("headers", usual).alias("usual_header"),
                                F.try_element_at("headers", chosen).alias("chosen_header"),
                                (~usual.eqNullSafe(chosen)).alias("overridden")))
    return files.select("flight_id", "file_name", F.inline(F.array(*entries)))


# SQL statements of the same catalog tables, over tables registered under
# their names.  They state each result declaratively and serve as an
# independent check of the DataFrame plans above.

LATEST_UPLOADS_SQL = r"""
WITH d AS (
  SELECT DISTINCT file_name, aircraft_serial, site_id, pilot_code, exporter, uploaded_at, size_bytes, notes
  FROM flight_files),
agg AS (
  SELECT file_name, min(uploaded_at) AS first_uploaded_at, count(DISTINCT uploaded_at) AS n_uploads
  FROM d GROUP BY file_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC) AS rn FROM d)
SELECT r.file_name,
       upper(regexp_replace(r.aircraft_serial, '^\s+|\s+$', '', 'g')) AS serial_clean,
       r.site_id, r.pilot_code, r.exporter, r.uploaded_at, a.first_uploaded_at, r.size_bytes, a.n_uploads
FROM ranked r JOIN agg a USING (file_name)
WHERE r.rn = 1
"""

CATALOG_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT file_name FROM log_lines),
c AS (SELECT file_name, max(uploaded_at) AS last_uploaded_at FROM flight_files GROUP BY file_name)
SELECT coalesce(l.file_name, c.file_name) AS file_name,
       CASE WHEN l.file_name IS NULL THEN 'no_lines' ELSE 'no_catalog' END AS side,
       CASE WHEN l.file_name IS NULL THEN c.last_uploaded_at END AS last_uploaded_at
FROM l FULL OUTER JOIN c ON l.file_name = c.file_name
WHERE l.file_name IS NULL OR c.file_name IS NULL
"""

DUPLICATE_LINES_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM log_lines),
raw AS (SELECT file_name, count(*) AS n_rows, count(*) - count(DISTINCT line_no) AS n_duplicate_rows
        FROM log_lines GROUP BY file_name),
rec AS (SELECT file_name, count(*) FILTER (WHERE line_no > 0) AS n_records FROM d GROUP BY file_name),
rep AS (SELECT a.file_name, count(*) AS n_repeated_text
        FROM d a JOIN d b ON a.file_name = b.file_name AND b.line_no = a.line_no - 1
        WHERE b.line_no > 0 AND a.line = b.line
        GROUP BY a.file_name)
SELECT raw.file_name, raw.n_rows, raw.n_duplicate_rows, rec.n_records,
       coalesce(rep.n_repeated_text, 0) AS n_repeated_text
FROM raw JOIN rec USING (file_name) LEFT JOIN rep USING (file_name)
"""

UPLOAD_AIRCRAFT_MATCH_SQL = """
WITH lu AS (""" + LATEST_UPLOADS_SQL + """),
fs AS (SELECT file_name, min(aircraft_serial) AS folder_serial FROM log_lines GROUP BY file_name)
SELECT lu.file_name, lu.serial_clean,
       typed.model IS NOT NULL AS registered,
       fs.folder_serial,
       coalesce(lu.serial_clean = fs.folder_serial, false) AS agrees,
       coalesce(folder.model, typed.model) AS model
FROM lu
LEFT JOIN fs USING (file_name)
LEFT JOIN aircraft typed ON typed.aircraft_serial = lu.serial_clean
LEFT JOIN aircraft folder ON folder.aircraft_serial = fs.folder_serial
"""
