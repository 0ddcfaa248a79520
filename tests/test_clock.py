from fleetlog.operators import clock as C
from tests.conftest import make_log_lines

D = "2025-12-09"
# Made-up clock rows: (date, time, tick) in file order.
CASE_A = [
    ("", "", "100"), ("", "", "200"),
    (D, "17:30:39", "1000"), (D, "17:30:39", "1250"), (D, "17:30:39", ""), (D, "17:30:39", "1750"),
    (D, "17:30:40", "2000"), (D, "17:30:40", "2200"), (D, "17:30:40", "2600"),
    (D, "17:30:42", "4000"), (D, "17:30:42", "4200"), (D, "17:30:42", "x"),
    (D, "17:30:43", ""), (D, "17:30:43", "5500"),
    (D, "17:30:44", "6000"), (D, "17:30:44", "6400"),
    (D, "17:30:45", "10"), (D, "17:30:45", "5"), (D, "17:30:45", "810"),
]
EXPECTED_A = ["0.000000"] * 2 + ["0.000000", "0.250000", "0.000000", "0.750000",
                                 "0.000000", "0.333333", "0.999999",
                                 "0.000000", "0.250000", "0.000000",
                                 "0.000000", "0.000000",
                                 "0.000000", "0.500000",
                                 "0.000000", "0.000000", "0.999999"]


def _clock(spark, files):
    ll = make_log_lines(spark, files)
    return C.flight_clock(C.clock_records(ll))


def test_case_a_fractions(spark):
    lines = ["Clock:Tick#,GPS:Date,GPS:Time"] + [",".join([t, d, tm]) for d, tm, t in CASE_A]
    out = _clock(spark, {"f1.csv": lines}).orderBy("row_idx").collect()
    assert [r["fractional_seconds"] for r in out] == EXPECTED_A
    assert out[0]["unix"] is None and out[0]["t_us"] is None
    assert out[2]["unix"] == 1765301439
    assert out[3]["t_us"] == 1765301439_250000
    src = {r["unix"]: r["rate_source"] for r in out if r["unix"]}
    assert src[1765301439] == "next_second"
    assert src[1765301440] == "within_second"
    assert src[1765301442] == "median"
    assert src[1765301443] == "no_rate"
    assert src[1765301444] == "median"


def test_case_a_rates_and_median(spark):
    lines = ["Clock:Tick#,GPS:Date,GPS:Time"] + [",".join([t, d, tm]) for d, tm, t in CASE_A]
    recs = C.clock_records(make_log_lines(spark, {"f1.csv": lines}))
    rates = C.tick_rates(C.second_anchors(recs))
    med = C.median_tick_rate(rates).first()
    assert med["median_rate"] == 800.0 and med["n_valid"] == 3
    r44 = rates.filter("unix = 1765301444").first()
    assert r44["source"] == "next_second" and not r44["valid"]


def test_no_tick_column_and_half_even(spark):
    no_tick = ["GPS:Date,GPS:Time", f"{D},17:30:39", f"{D},17:30:39"]
    out = _clock(spark, {"a.csv": no_tick}).collect()
    assert {r["fractional_seconds"] for r in out} == {"0.000000"}
    one = ["Tick#,GPS:Date,GPS:Time", f"0,{D},17:30:39", f"1,{D},17:30:39", f"128,{D},17:30:40"]
    out = _clock(spark, {"b.csv": one}).orderBy("row_idx").collect()
    assert out[1]["fractional_seconds"] == "0.007812"


def test_formats_and_timezone_independence(spark):
    lines = ["GPS:Date,GPS:Time", "3/14/2026,7:30:39", "20260314,73039", "2026/03/14,7:30:39",
             "2026-03-14,07:30:39.9", "2026-3-14,7:30:39", "bad,7:30:39"]
    out = _clock(spark, {"c.csv": lines}).orderBy("row_idx").collect()
    assert [r["unix"] for r in out] == [1773473439] * 4 + [None, None]


def test_elapsed_and_gaps(spark):
    lines = ["GPS:Date,GPS:Time", f"{D},17:30:41", f"{D},17:30:39", f"{D},17:30:45"]
    ck = _clock(spark, {"g.csv": lines})
    el = C.elapsed_time(ck).orderBy("row_idx").collect()
    assert [r["t_rel"] for r in el] == [0.0, -2.0, 4.0]
    assert el[0]["start_utc"] == "2025-12-09 17:30:41"
    gaps = C.time_gaps(ck).orderBy("after_row_idx").collect()
    assert [(g["after_row_idx"], g["gap_s"]) for g in gaps] == [(1, 2.0), (3, 4.0)]
    q = C.clock_quality(ck).first()
    assert q["n_backwards"] == 1 and q["n_rows"] == 3 and not q["has_tick"]


def test_duplicate_rows_count_once(spark):
    lines = ["Clock:Tick,GPS:Date,GPS:Time", f"1000,{D},17:30:39", f"1500,{D},17:30:39"]
    ll = make_log_lines(spark, {"d.csv": lines})
    ll = ll.union(ll.filter("line_no = 1"))
    out = C.flight_clock(C.clock_records(ll)).orderBy("row_idx").collect()
    assert len(out) == 2


def test_tick_drift_fit_matches_exact_least_squares(spark):
    import math
    from fractions import Fraction

    from fleetlog.operators.fleet import tick_drift_fit
    base, rate = 1_773_000_000, 4_500_123
    pts = [(base + i, 10_000_000 + rate * i + (i * i * 7919) % 90_001) for i in range(40)]
    pts += [(base + 40 + i, 5_000 + rate * i + (i * 104729) % 50_021) for i in range(30)]  # counter reset
    rows = [("F1", u, t) for u, t in pts] + [("F1", base + 70, None)]  # a second without a first tick
    rows += [("F2", base, 123), ("F2", base + 1, 5)]  # reset right away: two one-second segments
    anchors = spark.createDataFrame(rows, "flight_id string, unix bigint, first_tick bigint")
    got = {(r.flight_id, r.segment): r for r in tick_drift_fit(anchors).collect()}
    assert set(got) == {("F1", 0), ("F1", 1)}
    for seg, sel in ((0, pts[:40]), (1, pts[40:])):
        n = len(sel)
        mx, my = Fraction(sum(u for u, _ in sel), n), Fraction(sum(t for _, t in sel), n)
        sxx = sum((u - mx) ** 2 for u, _ in sel)
        sxy = sum((u - mx) * (t - my) for u, t in sel)
        slope = sxy / sxx
        sse = sum((t - my - slope * (u - mx)) ** 2 for u, t in sel)
        r = got[("F1", seg)]
        assert r.n_seconds == n
        assert math.isclose(r.slope, float(slope), rel_tol=1e-12)
        assert math.isclose(r.intercept, float(my - slope * mx), rel_tol=1e-12)
        assert math.isclose(r.rmse, math.sqrt(float(sse / n)), rel_tol=1e-9)


def test_records_are_shuffled_once_for_their_clock(spark):
    rows = [("f.csv", 0, "GPS:Date,GPS:Time,Clock:Tick#", "A")]
    rows += [("f.csv", k, f"20240101,{120000 + k // 2},{k * 500}", "A") for k in range(1, 9)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, aircraft_serial string")
    plan = C.flight_clock(C.clock_records(lines))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
