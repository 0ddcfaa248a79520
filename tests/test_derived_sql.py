"""Fleet and report tables against SQL statements over their own inputs.

The inputs (flight_summary, rfi_report, flight_clock) are computed by the
library; DuckDB then evaluates each statement over them, so the test checks
the plans built on top of those inputs independently.
"""
import math
import os

import duckdb
import pytest

from fleetlog.operators import clock, fleet, reports
from fleetlog.plans import queries as q
from fleetlog.sources.tables import table_path

FLEET = {
    "aircraft_daily_usage": fleet.AIRCRAFT_DAILY_USAGE_SQL,
    "rolling_flight_hours": fleet.ROLLING_FLIGHT_HOURS_SQL,
    "flight_hours_rollup": fleet.FLIGHT_HOURS_ROLLUP_SQL,
    "longest_flights_per_aircraft": fleet.LONGEST_FLIGHTS_SQL,
    "latest_flights_per_aircraft": fleet.LATEST_FLIGHTS_SQL,
    "overlapping_flights": fleet.OVERLAPPING_FLIGHTS_SQL,
}
REPORTS = {
    "jamming_bands": reports.JAMMING_BANDS_SQL,
    "channel_availability": reports.CHANNEL_AVAILABILITY_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _compare(spark, con, root, cases):
    for name, sql in cases.items():
        df = getattr(q, name)(spark, root)
        got = _rows(df.collect())
        want = _rows(con.sql(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
        assert got == want, name


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_fleet_tables_match_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW aircraft AS SELECT * FROM read_parquet('{table_path(root, 'aircraft')}')")
    con.register("flight_summary", q.flight_summary(spark, root).toPandas())
    _compare(spark, con, root, FLEET)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_report_tables_match_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.register("rfi_report", q.rfi_report(spark, root).toPandas())
    con.register("flight_clock", q.flight_clock(spark, root).toPandas())
    _compare(spark, con, root, {**REPORTS, "time_gaps": clock.TIME_GAPS_SQL})
