from pyspark.sql import functions as F

from citespark.functions.columns import blank_to_null, clean_text, half_up_ratio, last_path_segment, trimmed, unix_day


def test_half_up_ratio_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 40), (3, 40), (5, 0), (0, 3), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", 2)).collect()]
    assert got == [0.13, 0.03, 0.08, None, 0.0, 0.67]


def test_percentage_scale(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", 1, scale=100)).collect()]
    assert got == [33.3, 66.7, 12.5]


def test_blank_handling(spark):
    df = spark.createDataFrame([(" x ",), ("\t",), ("",), (None,), ("a\tb",)], "s string")
    rows = df.select(blank_to_null("s"), trimmed("s")).collect()
    assert [tuple(r) for r in rows] == [(" x ", "x"), (None, None), (None, None), (None, None), ("a\tb", "a\tb")]


def test_clean_text_removes_byte_order_mark(spark):
    # Made-up lookup cells carrying the byte-order mark a spreadsheet export leaves behind.
    df = spark.createDataFrame([("\ufeff5101-5919 ",), (" \ufeff ",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["5101-5919", None]


def test_last_path_segment_and_utc_day(spark):
    df = spark.createDataFrame([("https://ids.example.org/F400",)], "s string")
    assert df.select(last_path_segment("s")).first()[0] == "F400"
    ts = spark.sql("SELECT timestamp_micros(86400000000 * 3 - 1) AS t")
    assert str(ts.select(unix_day("t")).first()[0]) == "1970-01-03"
    assert ts.select(F.col("t")).count() == 1
