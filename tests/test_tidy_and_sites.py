"""The magnetometer table, spliced time columns and positions about launch sites, on made-up logs."""
import pytest

from fleetlog.operators import track


def test_positions_about_launch_sites(spark):
    radius = 6378137.0  # of the equator, where a quarter turn east is one radius east and one down
    fixes = [("here", 1, 0.0, 0.0, 100.0), ("here", 2, 0.0, 90.0, 0.0), ("here", 3, 0.0, 0.0, None), ("unknown", 1, 0.0, 0.0, 0.0),
             ("none", 1, 0.0, 0.0, 0.0), ("unlisted", 1, 0.0, 0.0, 0.0)]
    track_rows = spark.createDataFrame(fixes, "flight_id string, row_idx long, lat double, lon double, alt_msl double")
    flights = spark.createDataFrame([("here", 1), ("unknown", 99), ("none", None)], "flight_id string, site_id long")
    sites = spark.createDataFrame([(1, 0.0, 0.0, 40.0, 500.0)], "site_id long, lat0 double, lon0 double, h0 double, radius_m double")
    got = {r.row_idx: r for r in track.site_enu_positions(track_rows, flights, sites).collect()}
    assert {r.flight_id for r in got.values()} == {"here"}
    for row, (e, n, u, horiz, outside) in {1: (0, 0, 60, 0, False), 2: (radius, 0, -radius - 40, radius, True), 3: (0, 0, -40, 0, False)}.items():
        r = got[row]
        assert (r.e, r.n, r.u, r.horiz_m) == pytest.approx((e, n, u, horiz), abs=1e-6) and r.outside == outside
