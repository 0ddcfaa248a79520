"""Maps and the logbook against plain Python, on made-up samples."""
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetlog.operators import logbook, maps


def test_jamming_zones(spark):
    rng = random.Random(4)
    rows = [(rng.choice("fgh"), rng.randrange(10**6), rng.uniform(-2, 2), rng.uniform(-2, 2)) for _ in range(420)]
    rows += [("f", 5, 50 + i / 10, 50 + i / 10) for i in range(40)] + [("g", 7, 53.85, 53.95), ("h", 1, 10.0, 179.99), ("h", 2, 10.0, -180.0)]
    cells = defaultdict(list)
    for r in rows:
        cells[math.floor(r[2] * 10), math.floor(r[3] * 10)].append(r)
    expected, left = {}, set(cells)
    while left:
        zone, edge = set(), [min(left)]
        while edge:
            a, b = edge.pop()
            if (a, b) in left:
                left.remove((a, b))
                zone.add((a, b))
                edge += [(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        held = [r for c in zone for r in cells[c]]
        f, t, lat, lon = zip(*held, strict=True)
        expected[min(zone)] = (len(zone), len(held), len(set(f)), min(t), max(t), min(lat), max(lat), min(lon), max(lon))
    samples = spark.createDataFrame(rows, "flight_id string, t_us long, lat double, lon double")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in maps.jamming_zones(samples, 10).collect()} == expected
    assert maps.jamming_zones(samples.limit(0), 10).count() == 0


def test_exact_medians_of_any_spread(spark):
    rng = random.Random(5)
    draws = {"even": lambda: rng.gauss(0, 9), "ties": lambda: float(rng.randrange(3)), "near": lambda: 1 + rng.random() / 1e6, "wide": lambda: 10 ** rng.uniform(-9, 9)}
    rows = [(f"{name}{n}", draw()) for name, draw in draws.items() for n in (1, 2, 5, 200, 201) for _ in range(n)]
    expected = {k: np.median([v for key, v in rows if key == k]) for k, _ in rows}
    got = maps.exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v")
    assert dict(map(tuple, got.collect())) == expected


def test_magnetic_map(spark):
    rows = [("f", "A", 0.00005, 0.0, 2.0, 13.0, 4.0, 0.0), ("f", "A", 0.00005, 0.0, 3.0, 10.0, 10.0, 0.0), ("f", "A", 0.00015, 0.0, 1.0, 10.0, 0.0, 5.0),
            ("g", "B", 0.00005, 0.0, 9.0, 0.0, 0.0, 7.0), ("g", "B", 0.00005, 0.0, 9.0, None, 0.0, 7.0), ("still", "B", 5.0, 5.0, 9.0, 0.0, 0.0, 0.0)]
    fixes = spark.createDataFrame(rows, "flight_id string, aircraft_serial string, lat double, lon double, alt_agl double, mag_x double, mag_y double, mag_z double")
    offsets = spark.createDataFrame([("A", 10.0, 0.0), ("B", None, None)], "aircraft_serial string, offset_x double, offset_y double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in maps.magnetic_map(fixes, offsets, 10_000).collect()}
    # Flight f reads 5, 10 and 5 after correction, flight g 7.
    assert got == {(0, 0): (3, 2, 1.0, 1.0, 2.0, 2.0), (1, 0): (1, 1, 1.0, 1.0, 1.0, 1.0)}


def test_legs_end_at_long_stops_only(spark):
    second = 1_000_000
    speeds = {"f": [(0, "0"), (1, "900"), (5, None), (6, "0"), (8, "10"), (20, "10"), (21, "0"), (31, "5"), (33, "0"), (7300, "8"), (7301, "8")],
              "gap": [(0, "3"), (500, "3")], "grounded": [(0, "0"), (1, "0")]}
    heights = {"high": [(0, "0.5"), (1, "1.5"), (2, "x"), (3, "40"), (4, "1")]}
    rows = [(f, i, s * second, v, "50") for f, part in speeds.items() for i, (s, v) in enumerate(part)]
    rows += [(f, i, s * second, None, v) for f, part in heights.items() for i, (s, v) in enumerate(part)] + [("f", 99, None, "5", "50")]
    others = ", ".join(f"motor_speed_{m} string" for m in ("lfront", "lback", "rback"))
    samples = spark.createDataFrame([(*r[:4], *([None] * 3), r[4], "S") for r in rows],
                                    f"flight_id string, row_idx long, t_us long, motor_speed_rfront string, {others}, relative_height string, aircraft_serial string")
    fixes = spark.createDataFrame([("f", i, s * second, 1.0 + i, 2.0) for i, s in enumerate((0, 1, 20, 21, 7300, 7301, 7302))], "flight_id string, row_idx long, t_us long, lat double, lon double")
    uploads = spark.createDataFrame([("f.csv", " PL-1 ", 7)], "file_name string, pilot_code string, site_id long")
    got = {(r.flight_id, r.leg_id): (r.takeoff_us // second, r.landing_us // second, r.air_s, r.pilot_code, r.site_id, r.takeoff_lat, r.landing_lat)
           for r in logbook.aircraft_logbook(samples, fixes, uploads, 10).collect()}
    assert got == {("f", 1): (1, 20, 19, "PL-1", 7, 2, 3), ("f", 2): (31, 31, 0, "PL-1", 7, None, None), ("f", 3): (7300, 7301, 1, "PL-1", 7, 5, 6),
                   ("gap", 1): (0, 500, 500, None, None, None, None), ("high", 1): (1, 3, 2, None, None, None, None)}
    assert all(v[2] == pytest.approx(v[1] - v[0]) for v in got.values())
