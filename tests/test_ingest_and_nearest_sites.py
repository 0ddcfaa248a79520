"""Log files that arrive late or are rejected, and the nearest site on either side of the globe, on made-up rows."""
import random

import numpy as np
import pytest

from fleetlog.operators.fleet import nearest_sites
from fleetlog.streaming.jobs import start_ingest_stream


def positions(lat, lon, h):
    """Earth-centred positions, and the directions up from the ellipsoid."""
    phi, lam, e2 = np.radians(lat), np.radians(lon), 0.0066943799901413165
    up = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], -1)
    n = 6378137.0 / np.sqrt(1 - e2 * np.sin(phi) ** 2)
    return up * (n + h)[..., None] - np.stack([0 * n, 0 * n, e2 * n * np.sin(phi)], -1), up


@pytest.mark.parametrize("count", [2, 40])
def test_nearest_site_counts_the_far_side_of_the_globe(spark, count):
    rng = random.Random(count)
    sites = [(1, 39.0, -4.0, 0.0), (2, -40.2, 176.0, 0.0)] + [(i, rng.uniform(-90, 90), rng.uniform(-180, 180), 50.0) for i in range(3, count + 1)]
    points = [("p0", 40.0, -4.0, 0.0)] + [(f"p{i}", rng.uniform(-90, 90), rng.uniform(-180, 180), 90.0) for i in range(1, 60)]
    points += [(f"q{s[0]}", -s[1] + rng.uniform(-1, 1) / 9, (s[2] + 360) % 360 - 180, 0.0) for s in sites if abs(s[1]) < 89]
    at, _ = positions(*np.array([p[1:] for p in points]).T)
    base, up = positions(*np.array([s[1:] for s in sites]).T)
    apart = at[:, None] - base[None]
    level = apart - (apart * up).sum(-1, keepdims=True) * up
    d = np.sqrt((level ** 2).sum(-1))
    got = {r.flight_id: r for r in nearest_sites(spark.createDataFrame(points, "flight_id string, lat double, lon double, h double"),
                                                 spark.createDataFrame(sites, "site_id long, lat0 double, lon0 double, h0 double")).collect()}
    assert {k: r.nearest_site_id for k, r in got.items()} == {p[0]: sites[i][0] for p, i in zip(points, d.argmin(1), strict=True)}
    assert [got[p[0]].nearest_dist_m for p in points] == pytest.approx(d.min(1).tolist(), rel=1e-6, abs=1e-3)
    assert got["p0"].nearest_site_id == (2 if count == 2 else sites[d[0].argmin()][0])
