from fleetlog.operators import reports as R


def _rfi(spark, states, jamind=1.0):
    rows = [("f", i, float(i), s if s is None else float(s), jamind) for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, "flight_id string, row_idx bigint, t_rel double, gps_hw_jamming_state double, "
                                     "gps_hw_jamind double")
    for c in ("gps_num_sv", "gps_hw_noiseperms", "gps_hw_agccnt", "battery_v", "battery_a"):
        df = df.withColumn(c, df["gps_hw_jamind"] * 0)
    return df


def test_jamming_bands(spark):
    bands = R.jamming_bands(_rfi(spark, [0, 1, 1, None, 1, 2, 3, 1.5])).orderBy("band_id").collect()
    assert [(b["band_id"], b["level"], b["start_s"], b["end_s"], b["n_samples"]) for b in bands] == [
        (1, 1, 1.0, 2.0, 2), (2, 1, 4.0, 4.0, 1), (3, 2, 5.0, 6.0, 2)]
    assert R.jamming_bands(_rfi(spark, [0, 1, 1], jamind=None)).count() == 0
    avail = {r["channel"]: r["present"] for r in R.channel_availability(_rfi(spark, [1], jamind=None)).collect()}
    assert avail["gps_hw_jamind"] is False and avail["gps_hw_jamming_state"] is True


def test_battery_scaling_and_motor_rows(spark):
    from fleetlog.functions.bindings import MOTORS
    cols = {f"motor_{k}_{m.lower()}": "5" for k in ("current", "pwm", "speed") for m in MOTORS}
    cols["motor_current_lback"] = None
    row = {"flight_id": "f", "row_idx": 1, "t_us": 10, "battery_voltage": "15400", "battery_current": "-8200",
           **{k: "1" for k in ("gps_num_sv", "gps_hw_noiseperms", "gps_hw_agccnt", "gps_hw_jamind",
                               "gps_hw_jamming_state")}, **cols}
    schema = ", ".join(f"{k} {'bigint' if k in ('row_idx', 't_us') else 'string'}" for k in row)
    df = spark.createDataFrame([tuple(row.values())], schema)
    r = R.rfi_report(df).first()
    assert (r["battery_v"], r["battery_a"]) == (15.4, -8.2)
    m = R.motor_report(df).collect()
    assert len(m) == 4 and sum(1 for x in m if x["current"] is None) == 1


def test_rejected_files_and_accepted_lines(spark):
    from fleetlog.operators import catalog
    checks = spark.createDataFrame(
        [("a.csv", True, True, 0, False, False, False, True, "rejected"),
         ("b.csv", False, True, 2, False, False, False, False, "warning"),
         ("c.csv", False, False, 0, False, False, False, False, "ok")],
        "file_name string, no_date_time boolean, no_tick boolean, short_lines bigint, no_catalog boolean, "
        "unknown_aircraft boolean, size_mismatch boolean, few_fixes boolean, status string")
    rej = [tuple(r) for r in catalog.rejected_with_reasons(checks).collect()]
    assert rej == [("a.csv", "rejected", "no_date_time,no_tick,few_fixes")]
    lines = spark.createDataFrame([(f, 0, "h", "S") for f in ("a.csv", "b.csv", "c.csv", "b.csv")],
                                  "file_name string, line_no bigint, line string, aircraft_serial string")
    kept = sorted(r[0] for r in catalog.accepted_lines(lines, checks).collect())
    assert kept == ["b.csv", "b.csv", "c.csv"]
