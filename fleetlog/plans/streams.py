"""Streaming and incremental queries over a fleet store folder.

Each call starts from fresh state in its own folder under the shared work
folder, runs the stream until every available input is processed, and
returns the resulting table.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.gnss_time import utc_timestamp
from fleetlog.session import work_dir
from fleetlog.sources.tables import read_table, table_path
from fleetlog.streaming import jobs as S
from fleetlog.streaming import store
from fleetlog.streaming.store import BUCKET


#: Stored bytes that one batch takes.  Every batch has a fixed cost, so small part files share one.
BYTES_PER_BATCH = 1 << 30


def table_stream(spark: SparkSession, root: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A table of the fleet store read as a file stream, in batches of whole part files."""
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    r = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _state(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"fleetlog-streams/{name}-{uuid.uuid4().hex[:8]}")


def stream_jamming_bands(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, "jamming_bands")
    S.start_jamming_bands_stream(table_stream(spark, root, "log_lines"), state).awaitTermination()
    return store.stored_flights(spark, state + "/bands").drop(BUCKET)


def stream_flight_summary(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, "flight_summary")
    q = S.start_flight_summary_stream(table_stream(spark, root, "log_lines"),
                                      table_stream(spark, root, "flight_files"),
                                      read_table(spark, root, "sites"), state)
    q.awaitTermination()
    return store.stored_flights(spark, state + "/summary").drop(BUCKET)


def ingest_logs_stream(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, "ingest_stream")
    q = S.start_ingest_stream(table_stream(spark, root, "flight_files"), lambda: read_table(spark, root, "log_lines"), state)
    q.awaitTermination()
    return store.stored_flights(spark, state + "/clock").drop(BUCKET)


def ingest_logs_incremental(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, "ingest_incremental")
    lines, files = read_table(spark, root, "log_lines"), read_table(spark, root, "flight_files")
    S.ingest_incremental(spark, lines, files, state)
    # A second run finds nothing new and leaves the table unchanged.
    out = S.ingest_incremental(spark, lines, files, state)
    return out.drop(BUCKET).select("flight_id", "row_idx", "unix", "fractional_seconds", "t_us",
                                   utc_timestamp(F.col("uploaded_at")).alias("uploaded_at"))
