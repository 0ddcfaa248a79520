"""Connected components of a graph held in a table."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.session import materialize


def _rank(column: str) -> Column:
    """A random but fixed order of ids, so that no chain of ids takes one round per link."""
    return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every end of the ``links`` (a, b).

    Ids may be of any type with an order, also structs.  Every round merges each node into the first of its
    neighbours and keeps the links between merged nodes, so that the graph shrinks by a constant factor each time.
    Rounds are stored, so a lost executor costs one round only.
    """
    links, names = materialize(links.where("a <> b").select("a", "b").distinct(), "component-links"), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = materialize(both.groupBy("a").agg(F.min(_rank("b")).alias("near"))
                             .select(F.col("a").alias("node"), F.least(_rank("a"), "near")["id"].alias("into")), "component-round")
        if names is None:
            names = merged.select(F.col("node").alias("id"), F.col("into").alias("node"))
        else:
            names = names.join(merged, "node", "left").select("id", F.coalesce("into", "node").alias("node"))
        links = materialize(
            links.join(merged.toDF("a", "into_a"), "a").join(merged.toDF("b", "into_b"), "b").where("into_a <> into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "component-links")
        if links.isEmpty():
            names = materialize(names, "component-names")
            return names.join(names.groupBy("node").agg(F.min("id").alias("component")), "node").select("id", "component")
