"""Positions of rows within groups of any size, and results of several passes over the same rows."""
from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task sorts at most, on average.
ROWS_PER_BLOCK = 200_000


def number_rows(rows: DataFrame, keys: list[str], order: list[str], position: str,
                rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``position``: 0, 1, 2, ... among the rows with equal ``keys``.

    Rows are dealt by a hash of ``order`` into blocks, numbered within (keys, block), and moved up by
    the rows of the blocks before.  ``rows`` is read three times, so pass a stored table; ``keys`` must
    not be null.  Rows equal in ``order`` get different positions in no fixed order.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*keys, "_block").agg(F.count("*").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(offsets, [*keys, "_block"])
            .withColumn(position, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_block", "_before", "_within"))


def merge_passes(passes: Sequence[DataFrame], keys: list[str], merged: Mapping[str, Column], copies_at_once: int = 1 << 16) -> DataFrame:
    """One row for each row of a pass, with ``keys`` and the ``merged`` values of all passes.

    Every pass has a row for each of the same inputs.  Inputs equal in ``keys``, which may be null, must have equal
    results: they are merged once and then repeated, so their number does not matter.
    """
    if len(passes) == 1:
        return passes[0].select(*keys, *merged)
    values = [F.first(c).alias(c) for c in merged]
    each = reduce(DataFrame.unionAll, [p.select(*keys, *merged, F.lit(i).alias("_pass")) for i, p in enumerate(passes)])
    once = each.groupBy(*keys, "_pass").agg(*values, F.count("*").alias("_copies"))
    whole = once.groupBy(*keys).agg(*(c.alias(name) for name, c in merged.items()), F.max("_copies").alias("_copies"))
    size = F.lit(copies_at_once).cast("long")
    part = whole.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / size))))
    here = F.least(F.col("_copies") - F.col("_part") * size, size).cast("int")
    return part.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), here))).select(*keys, *merged)
