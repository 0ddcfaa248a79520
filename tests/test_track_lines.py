"""Simplified ground tracks against a plain recursive version, on made-up flights."""
import json
import math
import random

import pytest

from fleetlog.operators import lines


def simplified(points, tolerance):
    """``points``: (x, y) in metres."""
    (ax, ay), (bx, by) = points[0], points[-1]
    length = (bx - ax) ** 2 + (by - ay) ** 2

    def off(p):
        t = min(1, max(0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length)) if length else 0
        return math.hypot(p[0] - ax - t * (bx - ax), p[1] - ay - t * (by - ay))

    inner = range(1, len(points) - 1)
    k = max(inner, key=lambda i: off(points[i]), default=0)
    if not k or off(points[k]) <= tolerance:
        return [0, len(points) - 1]
    return simplified(points[: k + 1], tolerance)[:-1] + [k + i for i in simplified(points[k:], tolerance)]


@pytest.mark.parametrize("at_once", [1000, 6])
def test_track_lines(spark, tmp_path, at_once):
    rng, metre = random.Random(6), 180 / math.pi / 6378137
    flights = {"short": [(0.0, 0.0)], "two": [(0.0, 0.0), (9.0, 9.0)], "still": [(0.0, 0.0)] * 5, "loop": [(0.0, 0.0), (40.0, 0.3), (40.0, 40.0), (0.0, 0.0)]}
    x = y = 0.0
    flights["long"] = [(0.0, 0.0)]
    for _ in range(300):
        x, y = x + rng.uniform(-2, 4), y + rng.uniform(-2, 2)
        flights["long"].append((x, y))
    # Near the equator a degree of longitude is as long as one on a sphere; latitudes are shorter by the flattening.
    north = metre / (1 - 0.0066943799901413165)
    rows = [(f, 1000 - i, i * 100, y * north, 7 + x * metre, float(i)) for f, points in flights.items() for i, (x, y) in enumerate(points)]
    fixes = spark.createDataFrame(rows, "flight_id string, row_idx long, t_us long, lat double, lon double, alt_msl double")
    found = lines.track_lines(fixes, 1.0, at_once)
    got = sorted((r.flight_id, r.seq, int(r.alt_msl)) for r in found.collect())
    assert got == sorted((f, s, i) for f, p in flights.items() if len(p) > 1 for s, i in enumerate(simplified(p, 1.0), 1))
    lines.write_geojson(found, str(tmp_path / "lines"))
    features = {f["properties"]["flight_id"]: f["geometry"] for f in (json.loads(r.value) for r in spark.read.text(str(tmp_path / "lines")).collect())}
    assert features.keys() == flights.keys() - {"short"}
    assert features["two"] == {"type": "LineString", "coordinates": [[7.0, 0.0], [7 + 9 * metre, 9 * north]]}
