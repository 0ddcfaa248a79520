"""Folders of exported CSV files read as numbered lines, and tracks loaded from extracted tables."""
import pytest

from fleetlog.operators import clock, track
from fleetlog.plans import queries
from fleetlog.sources.logs import log_records
from tests.conftest import make_log_lines

# Made-up lines with everything that a CSV reader could trip over.
LINES = ["GPS:Date,GPS:Time", 'a,"open quote', "", "  spaced  ", 'ü"",\t漢', "carriage\r", "", "007,NA"] * 40


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_extracted_times(spark):
    rows = [("1", "0.25"), ("1", None), (None, "0.5"), ("0", "0.000000"), ("x", "1")]
    got = track.extracted_times(spark.createDataFrame(rows, "unix string, fractional_seconds string")).collect()
    assert [r.t_us for r in got] == [1_250_000, 1_000_000, None, None, None]


def date_formats(spark, flights):
    files = {name + ".csv": ["GPS:Date,GPS:Time", *rows] for name, rows in flights.items()}
    recs = clock.clock_records(make_log_lines(spark, files))
    return recs, {r.flight_id: tuple(r)[1:] for r in clock.infer_date_formats(recs).collect()}


def test_date_formats_follow_most_records_then_the_file_name(spark):
    day = 86_400
    march5, may3 = 20517 * day, 20576 * day  # 2026-03-05 and 2026-05-03 since 1970
    recs, got = date_formats(spark, {
        "2026-05-03_01-00-00_A": ["3/5/2026,0:00:01", " ,0:00:02"],
        "2026-03-04_23-00-00_B": ["3/5/2026,0:00:01", "3/5/2026,0:00:00"],
        "no stamp": ["3/5/2026,0:00:01"],
        "2026-13-45_00-00-00_bad stamp": ["3/5/2026,0:00:01"],
        "most": ["3/5/2026,0:00:01", "13/5/2026,0:00:01", "14/5/2026,0:00:01"],
        "dots": ["5.3.2026,7:00:00"],
        "compact": ["20260305,73039", "20260305,1730391"],
        "none": ["soon,later", ","],
    })
    assert got["2026-05-03_01-00-00_A"] == ("d/M/yyyy H:mm:ss", 1, 1, may3 + 1, may3 + 1)
    assert got["2026-03-04_23-00-00_B"] == ("M/d/yyyy H:mm:ss", 2, 2, march5, march5 + 1)
    assert got["no stamp"][0] == got["2026-13-45_00-00-00_bad stamp"][0] == "M/d/yyyy H:mm:ss"
    assert got["most"] == ("d/M/yyyy H:mm:ss", 3, 3, may3 + 1, may3 + 11 * day + 1)
    assert got["dots"] == ("d.M.yyyy H:mm:ss", 1, 1, march5 + 7 * 3600, march5 + 7 * 3600)
    assert got["compact"] == ("yyyyMMdd HHmmss", 2, 1, march5 + 27_039, march5 + 27_039)
    assert got["none"] == (None, 1, 0, None, None)
    found = {(r.flight_id, r.row_idx): r.unix for r in clock.with_inferred_formats(recs).collect()}
    assert found["most", 1] == may3 + 1 and found["none", 1] is None and len(found) == recs.count()


def test_records_without_date_headers_have_no_format(spark):
    assert date_formats(spark, {"f": []})[1] == {}
    assert log_records(make_log_lines(spark, {"f.csv": ["a,b"]})).count() == 0
