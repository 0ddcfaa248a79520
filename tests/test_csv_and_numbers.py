from pyspark.sql import functions as F

from fleetlog.functions.csvtext import join_csv_line, split_csv_line
from fleetlog.functions.numeric import to_double, to_long


def test_split_keeps_text_and_quotes(spark):
    df = spark.createDataFrame([('"q""r",007, x ,NA,"a,b",,',), ("a,b",), ("",)], "line string")
    out = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    assert out[0] == ['q"r', "007", " x ", "NA", "a,b", None, None]
    assert out[1] == ["a", "b"]
    assert out[2] == [None]


def test_join_round_trip(spark):
    cells = ['q"r', "007", " x ", "NA", "a,b", None]
    df = spark.createDataFrame([(cells,)], "c array<string>")
    line = df.select(join_csv_line(F.col("c")).alias("l")).first()["l"]
    assert line == '"q""r",007, x ,NA,"a,b",'
    back = spark.createDataFrame([(line,)], "l string").select(split_csv_line(F.col("l"))).first()[0]
    assert back == cells


def test_numbers(spark):
    vals = ["NA", "nan", "x", "-", " 12", "1e309", "inf", "1d", "", None, "-3.5e2", "7", "1.", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(to_double(F.col("c"))).collect()]
    assert got == [None, None, None, None, 12.0, None, None, None, None, None, -350.0, 7.0, None, None]
    ints = [r[0] for r in df.select(to_long(F.col("c"))).collect()]
    assert ints[4] == 12 and ints[11] == 7 and ints[10] is None


def test_quoted_line_with_leading_and_trailing_blanks(spark):
    df = spark.createDataFrame([(',"x,y",,"",z,',)], "line string")
    assert df.select(split_csv_line(F.col("line"))).first()[0] == [None, "x,y", None, None, "z", None]
