"""Ground tracks as simplified lines for mapping tools."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.geo import enu
from fleetlog.session import materialize

#: Points between two kept ones that a single task simplifies; longer stretches are first split by all tasks together.
POINTS_AT_ONCE = 500_000

_POINT = ["t_us", "row_idx", "e", "n"]


def farthest(e: np.ndarray, n: np.ndarray, a: int, b: int) -> tuple[int, float]:
    """The point between ``a`` and ``b`` that is farthest from the segment joining them, and how far, in metres."""
    de, dn = e[b] - e[a], n[b] - n[a]
    x, y = e[a + 1 : b] - e[a], n[a + 1 : b] - n[a]
    length = de * de + dn * dn
    along = np.clip((x * de + y * dn) / length, 0, 1) if length > 0 else np.zeros(len(x))
    off = np.hypot(x - along * de, y - along * dn)
    k = int(off.argmax())
    return a + 1 + k, float(off[k])


def needed_points(e: np.ndarray, n: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Which points stay so that no other lies farther than ``tolerance_m`` from the line; the ends always do."""
    kept = np.zeros(len(e), bool)
    kept[[0, -1]] = True
    open_stretches = [(0, len(e) - 1)]
    while open_stretches:
        a, b = open_stretches.pop()
        if b - a > 1:
            k, off = farthest(e, n, a, b)
            if off > tolerance_m:
                kept[k] = True
                open_stretches += [(a, k), (k, b)]
    return kept


def _split_longest(inner: DataFrame, tolerance_m: float, points_at_once: int) -> tuple[DataFrame, DataFrame]:
    """Splits stretches of too many points at their farthest one.  Returns what is left between kept points, and these."""
    x, y = F.col("e") - F.col("a.e"), F.col("n") - F.col("a.n")
    de, dn = F.col("b.e") - F.col("a.e"), F.col("b.n") - F.col("a.n")
    length = de * de + dn * dn
    along = F.when(length > 0, F.least(F.greatest((x * de + y * dn) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    off = F.hypot(x - along * de, y - along * dn)
    first = F.struct(off.alias("off"), (-F.col("t_us")).alias("t"), (-F.col("row_idx")).alias("r"))
    tops = inner.groupBy("flight_id", "a", "b").agg(F.count(F.lit(1)).alias("size"), F.max_by(F.struct(*_POINT), first).alias("k"), F.max(off).alias("off"))
    long = materialize(tops.where(F.col("size") > points_at_once), "long_stretches")
    bent = long.where(F.col("off") > tolerance_m)
    at, k = F.struct("t_us", "row_idx"), F.struct("k.t_us", "k.row_idx")
    rest = inner.join(long.select("flight_id", "a", "b", "k", "off"), ["flight_id", "a", "b"], "left")
    rest = rest.where(F.col("k").isNull() | ((F.col("off") > tolerance_m) & (at != k)))
    sides = [F.when(F.col("k").isNotNull() & side, F.col("k")).otherwise(F.col(end)).alias(end) for end, side in (("a", at > k), ("b", at < k))]
    return rest.select("flight_id", *_POINT, *sides), bent.select("flight_id", "k.t_us", "k.row_idx")


def track_lines(fixes: DataFrame, tolerance_m: float, points_at_once: int = POINTS_AT_ONCE) -> DataFrame:
    """The fixes that draw each flight's ground track to within ``tolerance_m``, numbered by ``seq`` from 1.

    Between two kept fixes the one farthest from the straight segment is kept too, until none is too far.  A flight is
    simplified in one task unless it has a stretch of more than ``points_at_once`` fixes.
    """
    at = F.struct("t_us", "row_idx")
    origin = fixes.groupBy("flight_id").agg(F.min_by(F.struct("lat", "lon"), at).alias("o"), F.min(at).alias("_first"), F.max(at).alias("_last"))
    zero = F.lit(0.0)
    e, n, _ = enu(F.col("lat"), F.col("lon"), zero, F.col("o.lat"), F.col("o.lon"), zero)
    points = materialize(fixes.join(origin.where("_first <> _last"), "flight_id").select(
        "flight_id", "t_us", "row_idx", e.alias("e"), n.alias("n"), (at == F.col("_first")).alias("starts"), (at == F.col("_last")).alias("ends")), "line_points")
    ends = points.groupBy("flight_id").agg(*[F.max(F.when(F.col(c), F.struct(*_POINT))).alias(name) for c, name in (("starts", "a"), ("ends", "b"))])
    kept = [points.where("starts OR ends").select("flight_id", "t_us", "row_idx")]
    inner = points.where("NOT starts AND NOT ends").select("flight_id", *_POINT).join(ends, "flight_id")
    while not inner.groupBy("flight_id", "a", "b").count().where(F.col("count") > points_at_once).isEmpty():
        inner, found = _split_longest(inner, tolerance_m, points_at_once)
        inner = materialize(inner, "line_stretches")
        kept.append(found)

    def simplify(stretch: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values(["t_us", "row_idx"])
        e, n = (np.concatenate((stretch[f"a_{c}"][:1], stretch[c], stretch[f"b_{c}"][:1])) for c in "en")
        return stretch.loc[needed_points(e, n, tolerance_m)[1:-1], ["flight_id", "t_us", "row_idx"]]

    flat = inner.select("flight_id", *_POINT, F.col("a.row_idx").alias("a"), *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in "ab" for c in "en"])
    kept.append(flat.groupBy("flight_id", "a").applyInPandas(simplify, "flight_id string, t_us long, row_idx long"))
    every = kept[0]
    for more in kept[1:]:
        every = every.unionAll(more)
    seq = F.row_number().over(Window.partitionBy("flight_id").orderBy("t_us", "row_idx")).cast("long")
    return fixes.join(every.select("flight_id", "row_idx"), ["flight_id", "row_idx"]).select(
        "flight_id", seq.alias("seq"), "row_idx", "t_us", "lat", "lon", "alt_msl")


def write_geojson(lines: DataFrame, path: str) -> None:
    """Writes one GeoJSON feature per flight and text line, longitude before latitude."""
    ordered = F.array_sort(F.collect_list(F.struct("seq", F.array("lon", "lat").alias("place"))))
    flights = lines.groupBy("flight_id").agg(ordered["place"].alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct("flight_id").alias("properties"),
                       F.struct(F.lit("LineString").alias("type"), "coordinates").alias("geometry"))
    flights.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(path)
