"""Checks on the shared test tables (folder from TEST_DATA_DIR)."""
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlog.plans import queries as Q
from fleetlog.plans import streams as ST
from tests.bruteforce_clock import clock_of_file


def _root(data_dir, name):
    return os.path.join(data_dir, name) if name != "odd" else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_flight_clock_matches_bruteforce(spark, data_dir, sf):
    root = _root(data_dir, sf)
    t = pq.read_table(os.path.join(root, "log_lines.parquet")).to_pylist()
    files: dict = {}
    for r in t:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    expected = {}
    for name, lines in files.items():
        if 0 not in lines:
            continue
        fid = name[:-4] if name.endswith(".csv") else name
        for ln, v in clock_of_file(lines).items():
            expected[(fid, ln)] = v
    got = {(r["flight_id"], r["row_idx"]): (r["unix"], r["fractional_seconds"], r["t_us"])
           for r in Q.flight_clock(spark, root).collect()}
    assert len(got) == len(expected)
    bad = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert not bad, bad[:5]


def test_stream_bands_any_split(spark, data_dir, tmp_path):
    root = _root(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(root, "log_lines.parquet"))
    folder = tmp_path / "store"
    # Rows arrive in a scrambled order, spread over several files.
    (lines.withColumn("_k", F.xxhash64("file_name", "line_no") % 5).orderBy(F.rand(11))
     .repartition(5, "_k").drop("_k").write.parquet(str(folder / "log_lines.parquet")))
    for t in ("flight_files", "sites", "aircraft", "airframe_points"):
        spark.read.parquet(os.path.join(root, f"{t}.parquet")).write.parquet(str(folder / f"{t}.parquet"))
    got = ST.stream_jamming_bands(spark, str(folder))
    want = Q.jamming_bands(spark, root)
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_streams_in_many_batches_equal_the_whole_tables(spark, data_dir, tmp_path, monkeypatch):
    root = _root(data_dir, "odd")
    monkeypatch.setattr(ST.table_stream, "__defaults__", (1,))  # each part file is a batch
    for t in ("log_lines", "flight_files"):
        spark.read.parquet(os.path.join(root, f"{t}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{t}.parquet"))
    spark.read.parquet(os.path.join(root, "sites.parquet")).write.parquet(str(tmp_path / "sites.parquet"))
    for got, want in ((ST.stream_jamming_bands(spark, str(tmp_path)), Q.jamming_bands(spark, root)),
                      (ST.stream_flight_summary(spark, str(tmp_path)).drop("horiz_m"), Q.flight_summary(spark, root).drop("horiz_m"))):
        assert got.select(*want.columns).exceptAll(want).count() == 0
        assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_incremental_ingest_in_two_runs(spark, data_dir, tmp_path):
    from fleetlog.streaming.jobs import ingest_incremental
    root = _root(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(root, "log_lines.parquet"))
    files = spark.read.parquet(os.path.join(root, "flight_files.parquet"))
    state = str(tmp_path / "state")
    part = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    ingest_incremental(spark, lines.filter(part), files, state)
    ingest_incremental(spark, lines, files, state)
    out = ingest_incremental(spark, lines, files, state).drop("bucket")
    want = Q.flight_clock(spark, root).select("flight_id", "row_idx", "unix", "fractional_seconds", "t_us")
    g = out.select(*want.columns)
    assert g.exceptAll(want).count() == 0 and want.exceptAll(g).count() == 0
