"""Streams over arriving log lines and uploads.

Every micro-batch does two idempotent steps inside ``foreachBatch``:

1. store its raw rows as one batch of a raw store (exact repeats are removed
   later by the same dedupe the batch operators apply), then
2. recompute the result of the flights that it touched from all their stored
   rows with the batch operators, replacing what was stored for them.

Because a flight's result is always recomputed from all of its stored rows,
arrival order, batch split and late rows do not change the final table.  Other
flights are not read again, so the work follows the rows that arrive.  The
stream's checkpoint keeps source offsets; replaying a batch after a restart
replaces the same rows and flights, so nothing is lost or doubled.
"""
from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlog.functions import bindings as B
from fleetlog.operators import catalog, clock, fleet, motion, reports, track
from fleetlog.session import materialize
from fleetlog.streaming import store

LOG_LINE_COLUMNS = ("file_name", "line_no", "line", "aircraft_serial")


def _touched(spark: SparkSession, *paths: str, batch_id: int) -> DataFrame:
    """Files (file_name, flight_id) with rows in a stored batch."""
    names = reduce(DataFrame.union, [spark.read.parquet(f"{p}/files/batch={batch_id}") for p in paths]).distinct()
    return materialize(names.withColumn("flight_id", store.flight_of(F.col("file_name"))), "touched_files")


def start_jamming_bands_stream(lines: DataFrame, state_root: str, n_buckets: int = store.DEFAULT_BUCKETS,
                               available_now: bool = True) -> StreamingQuery:
    """Keeps ``<state_root>/bands`` equal to the jamming bands of all rows so far."""
    raw_lines = state_root + "/raw_lines"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store.add_arrivals(batch.select(*LOG_LINE_COLUMNS), raw_lines, batch_id)
        files = _touched(spark, raw_lines, batch_id=batch_id)
        raw = store.arrived_rows(spark, raw_lines, files.select("file_name"))
        recs = materialize(clock.clock_records(raw, B.RFI_CHANNELS), "stream_records")
        rfi = materialize(reports.rfi_report(clock.flight_clock(recs)), "stream_rfi")
        store.upsert_flights(spark, state_root + "/bands", reports.jamming_bands(rfi), files, n_buckets)

    w = lines.writeStream.foreachBatch(run).option("checkpointLocation", state_root + "/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def summary_for(raw_lines: DataFrame, uploads_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """flight_summary over stored raw lines and upload rows."""
    from fleetlog.sources.logs import record_numbers
    ck = clock.flight_clock(materialize(clock.clock_records(raw_lines, B.TRACK_CHANNELS), "records"))
    tr = materialize(track.flight_track(ck), "track")
    dist = motion.flight_distance(track.local_track(tr))
    sites_of = fleet.flight_sites(catalog.latest_uploads(uploads_rows), sites)
    return fleet.flight_summary(record_numbers(raw_lines), ck, tr, dist, sites_of)


def start_flight_summary_stream(lines: DataFrame, uploads: DataFrame, sites: DataFrame, state_root: str,
                                n_buckets: int = store.DEFAULT_BUCKETS,
                                available_now: bool = True) -> StreamingQuery:
    """Keeps ``<state_root>/summary`` equal to flight_summary of all lines and uploads so far.

    Both sources are merged into one stream, so one micro-batch function owns
    the output table and no two writers race on a bucket.
    """
    cols = list(catalog.FLIGHT_FILE_COLUMNS)
    u = uploads.select(F.lit("upload").alias("kind"), *[F.col(c) for c in cols],
                       F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"))
    l_ = lines.select(F.lit("line").alias("kind"), "file_name", "aircraft_serial",
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        [("site_id", "bigint"), ("pilot_code", "string"), ("exporter", "string"),
                         ("uploaded_at", "timestamp_ntz"), ("size_bytes", "bigint"), ("notes", "string")]],
                      "line_no", "line")
    both = l_.unionByName(u.select(*l_.columns))
    raw_lines, raw_uploads, out = (state_root + "/raw_lines", state_root + "/raw_uploads", state_root + "/summary")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store.add_arrivals(batch.filter(F.col("kind") == "line").select(*LOG_LINE_COLUMNS), raw_lines, batch_id)
        store.add_arrivals(batch.filter(F.col("kind") == "upload").select(*cols), raw_uploads, batch_id)
        files = _touched(spark, raw_lines, raw_uploads, batch_id=batch_id)
        names = files.select("file_name")
        result = summary_for(store.arrived_rows(spark, raw_lines, names), store.arrived_rows(spark, raw_uploads, names), sites)
        store.upsert_flights(spark, out, result, files, n_buckets)

    w = both.writeStream.foreachBatch(run).option("checkpointLocation", state_root + "/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def clock_rows(lines: DataFrame) -> DataFrame:
    """flight_clock columns for the given raw lines."""
    ck = clock.flight_clock(materialize(clock.clock_records(lines), "records"))
    return ck.select("flight_id", "row_idx", "unix", "fractional_seconds", "t_us")


def start_ingest_stream(uploads: DataFrame, read_lines: Callable[[], DataFrame], state_root: str,
                        n_buckets: int = store.DEFAULT_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Each arriving upload triggers (re)processing of that file's lines into
    ``<state_root>/clock``; rejected files are listed in ``<state_root>/quarantine``.

    ``read_lines`` opens the table of log lines.  Every batch opens it anew, so that files which landed after the
    stream began are seen.  A file whose lines come later than its upload waits in ``<state_root>/waiting`` and is
    tried again with every batch.  All three tables hold a file's latest state only, so a repeated batch adds nothing.
    """
    table, quarantine, waiting = (f"{state_root}/{name}" for name in ("clock", "quarantine", "waiting"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("file_name").distinct()
        if store.table_exists(spark, waiting):
            files = files.union(store.stored_flights(spark, waiting).select("file_name")).distinct()
        files = materialize(files.withColumn("flight_id", store.flight_of(F.col("file_name"))), "ingest_files")
        lines = read_lines().join(files.select("file_name"), "file_name", "left_semi")
        absent = files.join(lines.select("file_name").distinct(), "file_name", "left_anti")
        store.upsert_flights(spark, waiting, absent, files, n_buckets)
        store.upsert_flights(spark, table, clock_rows(quarantine_rejected(lines, files, quarantine, n_buckets)), files, n_buckets)

    w = uploads.writeStream.foreachBatch(run).option("checkpointLocation", state_root + "/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def quarantine_rejected(lines: DataFrame, files: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """Lists the rejected ones of ``files`` (flight_id) at ``path`` and returns the lines of the others.

    What was listed for these files before is replaced, so a file that was mended leaves the list.
    """
    rejected = materialize(catalog_rejections(lines).withColumn("flight_id", store.flight_of(F.col("file_name"))), "rejected_files")
    store.upsert_flights(lines.sparkSession, path, rejected, files, n_buckets)
    return lines.join(rejected.select("file_name"), "file_name", "left_anti")


def catalog_rejections(lines: DataFrame) -> DataFrame:
    """Files that cannot be timed at all (no GPS:Date or GPS:Time header)."""
    from fleetlog.plans.jobs import rejected_files
    return rejected_files(lines).select("file_name", "reason")


def ingest_incremental(spark: SparkSession, log_lines: DataFrame, flight_files: DataFrame, state_root: str,
                       n_buckets: int = store.DEFAULT_BUCKETS) -> DataFrame:
    """One run of the repeated ingest job; returns the stored table afterwards.

    A file is (re)processed when its name, latest upload and number of lines
    are not yet in the ledger, so lines that arrive late are taken in.  The ledger is appended only after the table write,
    so a run stopped midway is simply redone; upserts replace a file's rows.
    """
    ledger_path, table, quarantine = state_root + "/ledger", state_root + "/clock", state_root + "/quarantine"
    latest = flight_files.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))
    arrived = log_lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("n_lines"))
    files = arrived.join(latest, "file_name", "left")
    ledger = store.read_buckets(spark, ledger_path)
    todo = files
    if ledger is not None:
        done = ledger.select("file_name", "uploaded_at", "n_lines")
        todo = files.join(done, (files.file_name == done.file_name) &
                          files.uploaded_at.eqNullSafe(done.uploaded_at) & (files.n_lines == done.n_lines), "left_anti")
    todo = materialize(todo, "ingest_todo")
    if todo.limit(1).count() == 0:
        return store.stored_flights(spark, table) if store.table_exists(spark, table) else None
    lines = log_lines.join(todo.select("file_name"), "file_name", "left_semi")
    flights = todo.select(store.flight_of(F.col("file_name")).alias("flight_id"), "uploaded_at")
    rows = clock_rows(quarantine_rejected(lines, flights, quarantine, n_buckets)).join(flights, "flight_id", "left")
    store.upsert_flights(spark, table, rows, flights, n_buckets)
    store.append_rows(todo.withColumn(store.BUCKET, store.bucket_of(store.flight_of(F.col("file_name")), n_buckets)),
                      ledger_path)
    return store.stored_flights(spark, table)
