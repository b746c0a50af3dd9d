import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.functions import (
    counter, duration_seconds, duration_supported, format_instant, handle_key,
    parse_instant, strip_whitespace, utc_week_start,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,seconds", [
    ("PT5M12S", 312), ("PT1H", 3600), ("P1DT2H3M4S", 93784), ("P1W", 604800),
    ("P0D", 0), ("PT1.9S", 1), ("PT0S", 0), ("P2W3DT4H", 2 * 604800 + 3 * 86400 + 4 * 3600),
])
def test_duration_seconds(spark, text, seconds):
    assert _one(spark, duration_seconds, text) == seconds


@pytest.mark.parametrize("text", [None, ""])
def test_absent_duration_is_zero(spark, text):
    assert _one(spark, duration_seconds, text) == 0


@pytest.mark.parametrize("text", ["junk", "P1M", "P1Y", "-PT5S", "P", "PT", "PT1,5S", "PT5S\n", "PT99999999999999999999S"])
def test_unsupported_duration_fails_or_is_flagged(spark, text):
    assert _one(spark, duration_supported, text) is False
    assert _one(spark, lambda c: duration_seconds(c, strict=False), text) is None
    with pytest.raises(PySparkException):
        _one(spark, duration_seconds, text)


def test_counter(spark):
    assert _one(spark, counter, "5000000000") == 5000000000
    assert _one(spark, counter, None) == 0
    with pytest.raises(PySparkException):
        _one(spark, counter, "12a")


@pytest.mark.parametrize("text,expected", [
    ("2024-02-20T16:56:34Z", "2024-02-20T16:56:34.000000"),
    ("2018-01-30T23:41:30.000Z", "2018-01-30T23:41:30.000000"),
    ("2018-01-30T23:41:30.5+05:30", "2018-01-30T18:11:30.500000"),
])
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(parse_instant("v"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("r")
    ).first()["r"]
    assert got == expected


def test_parse_instant_fails_on_junk(spark):
    with pytest.raises(PySparkException):
        _one(spark, parse_instant, "yesterday")
    assert _one(spark, parse_instant, None) is None


def test_whitespace_and_handles(spark):
    assert _one(spark, strip_whitespace, "\t UCabc  ") == "UCabc"
    assert _one(spark, strip_whitespace, " \t ") == ""
    assert _one(spark, handle_key, " @TvDeRana ") == "tvderana"
    assert _one(spark, handle_key, "@@x") == "@x"


def test_format_and_week(spark):
    df = spark.createDataFrame([("2024-06-30T01:00:04.999Z",)], "v string").select(
        parse_instant("v").alias("t")
    )
    row = df.select(format_instant("t").alias("f"), utc_week_start("t").alias("w")).first()
    assert row["f"] == "2024-06-30T01:00:04Z"
    assert str(row["w"]) == "2024-06-24"


@pytest.mark.parametrize("text", ["2024", "2024-05-01", "10:20", "2024-05-01T10:20:00", "2024-05-01T10:20:00Z\n"])
def test_an_instant_needs_date_time_and_zone(spark, text):
    with pytest.raises(PySparkException):
        _one(spark, parse_instant, text)
