"""Maps of what all flights met, on a grid of latitude and longitude."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.operators.components import connected_components
from fleetlog.session import materialize


def grid_cell(k: float) -> list[Column]:
    """lat_cell and lon_cell of a position, ``k`` cells per degree."""
    return [F.floor(F.col(c) * F.lit(float(k))).alias(f"{c}_cell") for c in ("lat", "lon")]


def jamming_zones(jammed: DataFrame, k: float) -> DataFrame:
    """Zones of cells that touch at a side or corner, each with at least one of the ``jammed`` samples.

    ``jammed``: flight_id, t_us, lat, lon.  A zone is named by its southernmost cell, the westernmost of several.
    Samples are summed up by cell and flight first.  Neighbouring cells of one latitude form a strip, so only
    strips take part in the search for connected zones.
    """
    cell = ["lat_cell", "lon_cell"]
    parts = materialize(jammed.select("flight_id", "t_us", "lat", "lon", *grid_cell(k)).groupBy(*cell, "flight_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t_us").alias("first_us"), F.max("t_us").alias("last_us"),
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")), "jammed_cells")
    row = Window.partitionBy("lat_cell").orderBy("lon_cell")
    island = F.col("lon_cell") - F.row_number().over(row)
    strips = parts.select(*cell).distinct().withColumn("_island", island)
    west_end = F.min("lon_cell").over(Window.partitionBy("lat_cell", "_island"))
    strips = materialize(strips.select(*cell, F.struct("lat_cell", west_end.alias("lon_cell")).alias("strip")), "jammed_strips")
    above = strips.select((F.col("lat_cell") + 1).alias("lat_cell"), F.explode(F.array(*[F.col("lon_cell") + d for d in (-1, 0, 1)])).alias("lon_cell"),
                          F.col("strip").alias("a"))
    zones = connected_components(above.join(strips.withColumnRenamed("strip", "b"), cell).select("a", "b"))
    named = strips.join(zones.withColumnRenamed("id", "strip"), "strip", "left").select(*cell, F.coalesce("component", "strip").alias("zone"))
    return parts.join(named, cell).groupBy("zone").agg(
        F.count_distinct(*cell).alias("n_cells"), F.sum("n").alias("n_samples"), F.count_distinct("flight_id").alias("n_flights"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.min("south").alias("south"), F.max("north").alias("north"),
        F.min("west").alias("west"), F.max("east").alias("east")).select("zone.*", "*").drop("zone")


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, steps: int = 1024) -> DataFrame:
    """``keys`` and the exact median of ``value``, also where one group holds a large part of all rows.

    Rows are counted in steps of 1 / ``steps``; only those in the steps that hold the middle rows are then ordered.
    ``rows`` is read twice, so pass a stored table without null values.
    """
    keys = list(keys)
    stepped = rows.select(*keys, F.col(value).alias("_v"), F.floor(F.col(value) * steps).alias("_step"))
    group = Window.partitionBy(*keys)

    def holding_middle(counts: DataFrame, by: str, before: Column, total: Column) -> DataFrame:
        """The counted places that hold the lower or upper middle row, with the rows ``_before`` them."""
        passed = F.sum("_n").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
        ranked = counts.select("*", total.alias("_total"), passed.alias("_passed")).withColumn("_to", F.col("_passed") + before)
        low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
        return ranked.withColumn("_from", F.col("_to") - F.col("_n")).where((F.col("_from") < high) & (F.col("_to") >= low))

    counts = stepped.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
    middle = holding_middle(counts, "_step", F.lit(0), F.sum("_n").over(group))
    near = middle.select(*keys, "_step", F.col("_total").alias("_all"), F.min("_from").over(group).alias("_skipped"))
    values = stepped.join(near, [*keys, "_step"]).groupBy(*keys, "_v", "_all", "_skipped").agg(F.count(F.lit(1)).alias("_n"))
    return holding_middle(values, "_v", F.col("_skipped"), F.col("_all")).groupBy(*keys).agg(
        ((F.min("_v") + F.max("_v")) / 2).alias(value))


def magnetic_map(fixes: DataFrame, offsets: DataFrame, k: float) -> DataFrame:
    """Strength of the magnetic field by cell, relative to the median of each flight.

    ``fixes``: flight_id, aircraft_serial, lat, lon, alt_agl and the field's axes as numbers; ``offsets``: offset_x and
    offset_y by aircraft.  Flights differ in the gain of their compass, which the median takes out.
    """
    cell = ["lat_cell", "lon_cell"]
    x, y = (F.col(f"mag_{a}") - F.coalesce(f"offset_{a}", F.lit(0.0)) for a in "xy")
    field = F.sqrt(x * x + y * y + F.col("mag_z") * F.col("mag_z"))
    read = materialize(fixes.join(offsets.select("aircraft_serial", "offset_x", "offset_y"), "aircraft_serial", "left")
                       .select("flight_id", "alt_agl", *grid_cell(k), field.alias("field")).where("field IS NOT NULL"), "magnetic_field")
    usual = read.groupBy("flight_id").agg(F.median("field").alias("usual")).where("usual > 0")
    rows = materialize(read.join(usual, "flight_id").select(*cell, "flight_id", "alt_agl", (F.col("field") / F.col("usual")).alias("strength")),
                       "magnetic_strength")
    cells = rows.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_distinct("flight_id").alias("n_flights"), F.min("strength").alias("min_strength"),
        F.max("strength").alias("max_strength"), F.min("alt_agl").alias("min_agl"))
    return cells.join(exact_medians(rows, cell, "strength"), cell).select(
        *cell, "n_samples", "n_flights", "strength", "min_strength", "max_strength", "min_agl")
