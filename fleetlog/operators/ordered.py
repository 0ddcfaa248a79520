"""Ordered scans within a group that do not put a whole group in one task.

A plain ``Window.partitionBy('flight_id').orderBy(...)`` sorts a flight in a
single task; one very long flight would then be one straggler.  These helpers
split each group into buckets that are monotone in the order (for example
``row_idx div 65536`` or ``t_us div 3600 s``), run the window per
(group, bucket), and carry values across bucket borders through a small
per-bucket summary table (one row per bucket), joined back on
(group, bucket).  The result equals the single-window result exactly.
"""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROW_BUCKET = 1 << 16            # rows per bucket when ordering by row index
TIME_BUCKET_US = 3_600_000_000  # microseconds per bucket when ordering by time

_B = "_bucket"


def row_bucket(col: str = "row_idx", size: int = ROW_BUCKET) -> Column:
    return F.floor(F.col(col) / F.lit(size))


def time_bucket(col: str = "t_us", size_us: int = TIME_BUCKET_US) -> Column:
    return F.floor(F.col(col) / F.lit(size_us))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    bucket: Column, ignore_nulls: bool = False, reverse: bool = False,
                    prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each ``c``: its value on the nearest earlier row
    (later row when ``reverse``) of the same group in ``order``.

    With ``ignore_nulls`` the nearest such row where ``c`` is not NULL is used.
    ``bucket`` must be non-decreasing along ``order`` within a group.
    Rows with NULL order values must be filtered out beforehand.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    b = df.withColumn(_B, bucket)
    ords = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, _B).orderBy(*ords)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ostruct = _order_struct(order)
    pick = F.min_by if reverse else F.max_by

    # Last value of each bucket (or last non-null value).
    summary_aggs = []
    for c in cols:
        target = F.when(F.col(c).isNotNull(), ostruct) if ignore_nulls else ostruct
        summary_aggs.append(pick(F.col(c), target).alias(f"_last_{c}"))
    summary = b.groupBy(*keys, _B).agg(*summary_aggs)
    ws = Window.partitionBy(*keys).orderBy(F.col(_B).desc() if reverse else F.col(_B).asc())
    carried = summary.select(
        *keys, _B,
        *[(F.last(f"_last_{c}", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1))
           if ignore_nulls else F.lag(f"_last_{c}").over(ws)).alias(f"_carry_{c}") for c in cols])

    first_in_bucket = F.lag(F.lit(1)).over(w).isNull()
    inner = []
    for c in cols:
        if ignore_nulls:
            inner.append(F.last(c, ignorenulls=True).over(before).alias(f"_in_{c}"))
        else:
            inner.append(F.lag(c).over(w).alias(f"_in_{c}"))
    scanned = b.select("*", first_in_bucket.alias("_first"), *inner)
    joined = scanned.join(carried, [*keys, _B], "left")
    outs = []
    for c in cols:
        if ignore_nulls:
            v = F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}"))
        else:
            v = F.when(F.col("_first"), F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}"))
        outs.append(v.alias(prefix + c))
    helper = {_B, "_first", *[f"_in_{c}" for c in cols], *[f"_carry_{c}" for c in cols]}
    return joined.select(*[F.col(c) for c in joined.columns if c not in helper], *outs)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 bucket: Column, prefix: str = "cum_") -> DataFrame:
    """Adds ``prefix + c``: the sum of ``c`` over this row and all earlier rows
    of the group in ``order`` (NULLs count as 0)."""
    keys, order, cols = list(keys), list(order), list(cols)
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = b.groupBy(*keys, _B).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_tot_{c}") for c in cols])
    ws = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _B, *[F.coalesce(F.sum(f"_tot_{c}").over(ws), F.lit(0)).alias(f"_off_{c}")
                                         for c in cols])
    scanned = b.select("*", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(f"_in_{c}") for c in cols])
    joined = scanned.join(offsets, [*keys, _B], "left")
    helper = {_B, *[f"_in_{c}" for c in cols], *[f"_off_{c}" for c in cols]}
    return joined.select(*[F.col(c) for c in joined.columns if c not in helper],
                         *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(prefix + c) for c in cols])


def find_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], kind: str, bucket: Column, first: Mapping[str, Column],
              last: Mapping[str, Column], most: Mapping[str, Column] | None = None,
              total: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per run, that is per maximal stretch of neighbouring rows with equal ``kind``.

    Columns: ``keys``, ``kind``, ``run`` (its number in the group among the runs with a kind, from 1) and what the
    mappings name: values of the run's first and last row, maxima, and sums.  Stretches without a kind (NULL)
    separate runs and have rows of their own.

    Rows are shuffled and sorted once: each bucket is summed up by its runs, and only runs that meet at a
    bucket's border are joined.
    """
    keys, most, total = list(keys), dict(most or {}), dict(total or {})
    rows = df.select(*keys, *order, kind, bucket.alias(_B), *[c.alias(n) for part in (first, last, most, total) for n, c in part.items()])

    def changes(w: WindowSpec) -> Column:
        return F.when(F.row_number().over(w) > 1, (~F.col(kind).eqNullSafe(F.lag(kind).over(w))).cast("long")).otherwise(1)

    def ends(at: str) -> list[Column]:
        return [*(F.min_by(c, at).alias(c) for c in first), *(F.max_by(c, at).alias(c) for c in last), *(F.max(c).alias(c) for c in most)]

    own = Window.partitionBy(*keys, _B).orderBy(*order)
    rows = rows.select("*", changes(own).alias("_new"), F.row_number().over(own).alias("_n"))
    rows = rows.withColumn("_run", F.sum("_new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(*keys, _B, "_run").agg(F.first(kind).alias(kind), *ends("_n"), *(F.sum(c).alias(c) for c in total))
    along = Window.partitionBy(*keys).orderBy(_B, "_run")
    parts = parts.select("*", changes(along).alias("_new"), F.row_number().over(along).alias("_n"))
    parts = parts.withColumn("_whole", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy(*keys, "_whole").agg(F.first(kind).alias(kind), *ends("_n"), *(F.sum(c).alias(c) for c in total))
    number = F.when(F.col(kind).isNotNull(), F.count(kind).over(Window.partitionBy(*keys).orderBy("_whole")))
    return runs.select(*keys, kind, number.alias("run"), *first, *last, *most, *total)
