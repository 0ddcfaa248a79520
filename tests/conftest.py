import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlog-test-ckpt-")
    s = (SparkSession.builder.master("local[4]").appName("fleetlog-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "America/Los_Angeles")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


def make_log_lines(spark, files, serial="TESTSERIAL0001"):
    """log_lines rows from {file_name: [header, record, ...]} (line 0 is the header)."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((name, i, line, serial))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, aircraft_serial string")
