"""Dealing a corpus into shards of near-equal size while equal texts stay together.

Longest-processing-time scheduling: the groups that must stay together, largest first, each go to the
shard with the least so far, which a heap names.  Only groups above a small fraction of a shard are
scheduled alone; there can be no more than ``shards * units_per_shard`` of those whatever the corpus.
The smaller groups are first bundled by hash into that many units, so the schedule has a fixed bound
while its balance is set by the smallest units.
"""
from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.numbering import number_rows
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

SHARDS = 24
#: Scheduled units per shard: a shard's size is off by about one part in this many.
UNITS_PER_SHARD = 1000


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit: largest unit first, always to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def deal_groups(rows: DataFrame, id_col: str, group_col: str, size_col: str, shards: int = SHARDS,
                units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """Adds ``shard`` and ``slot`` (the row's place in its shard, from 0 without gaps) to stored ``rows``.

    Rows with equal ``group_col`` get the same shard; a null group is a group too.  Sizes must be
    non-negative; null counts as 0.  An empty table gives an empty table.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    rows = rows.withColumn("_group", F.xxhash64(group, F.col(group_col).isNull()))
    groups = rows.groupBy("_group").agg(F.sum(F.coalesce(F.col(size_col), F.lit(0))).alias("_size"))
    units = shards * units_per_shard
    total = groups.agg(F.sum("_size")).first()[0] or 0
    # Fewer than `units` groups can exceed the total's share of one unit, so they fit the driver.
    large = {r[0]: r[1] for r in groups.where(F.col("_size") * units > total).collect()}
    unit = F.pmod(F.col("_group"), F.lit(units))
    spark = rows.sparkSession
    alone = spark.createDataFrame([(g,) for g in large], "_group long").withColumn("_alone", F.lit(True))
    small = {r[0]: r[1] for r in groups.join(F.broadcast(alone), "_group", "left_anti")
             .groupBy(unit.alias("unit")).agg(F.sum("_size")).collect()}
    bundles = {("bundle", k): v for k, v in small.items()} | {("group", k): v for k, v in large.items()}
    placed = schedule(bundles, shards)
    of_group = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "group"],
                                     "_group long, _own int")
    of_bundle = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "bundle"],
                                      "_unit long, _bundled int")
    dealt = (rows.withColumn("_unit", unit).join(F.broadcast(of_group), "_group", "left")
             .join(F.broadcast(of_bundle), "_unit", "left")
             .withColumn("shard", F.coalesce("_own", "_bundled"))
             .drop("_group", "_unit", "_own", "_bundled"))
    return number_rows(dealt, ["shard"], [id_col], "slot")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard and slot of every document: sizes near equal, equal texts in one shard.

    A document's size is its UTF-8 length plus 8 bytes for its id.  A null text counts as empty, also
    for its group.  Repeated rows are placed one by one, in the same shard.  Other columns are ignored.
    Returns the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("text_sha256")), "sharding-sizes")
    return deal_groups(rows, id_col, "text_sha256", "size", shards).drop("text_sha256")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes the documents as Parquet, one folder ``shard=N`` per shard, in slot order within each file."""
    (docs.join(placed.select(id_col, "shard", "slot"), id_col)
     .repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
