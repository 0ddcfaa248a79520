"""Spark session settings for fleet jobs.

Adaptive query execution is on: it coalesces small shuffle partitions,
splits skewed join partitions, and turns a shuffle join into a broadcast
join only after measuring the smaller side at run time.  Cluster jobs pass
their own master and sizes; the defaults here suit one machine.
"""
from __future__ import annotations

import itertools
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    # Broadcast only what size checks prove small: the planner's estimate
    # (Spark's default 10 MB limit) for the fixed registries, and run-time
    # statistics for everything else, where adaptive execution turns a join
    # into a broadcast join after measuring the smaller side.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "fleetlog",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Creates (or returns) a session with the fleet defaults applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent (a local run) is a fresh folder made and
    registered, so lineage cuts still work in tests.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="fleetlog-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for job state and outputs."""
    return os.path.join(checkpoint_dir(spark), name)


_RUN_ID = uuid.uuid4().hex[:12]
_counter = itertools.count()


def _stored_tables(spark: SparkSession) -> str:
    return work_dir(spark, f"fleetlog-{_RUN_ID}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a Parquet table under this run's folder in the shared
    checkpoint folder and returns it read back.

    This cuts the lineage between pipeline stages: later stages plan and
    recompute from the stored table instead of the whole upstream plan, and
    a lost executor only costs the current stage.  Most columns are numbers
    as text, which Zstandard packs far better than Parquet's usual codec.
    """
    spark = df.sparkSession
    path = os.path.join(_stored_tables(spark), f"{next(_counter):04d}-{label}")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def remove_stored_tables(spark: SparkSession) -> None:
    """Removes all tables that ``materialize`` stored in this run, once their results are no longer read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(_stored_tables(spark))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
