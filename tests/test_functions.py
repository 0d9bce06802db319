"""Hand-worked cases for the scalar functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.numbers import duration_seconds
from viewpulse.functions.text import clean_text, title_length, word_count
from viewpulse.functions.timefmt import channel_age_days, days_since_published, parse_utc

TEXT_CASES = [
    ("Hello, World! | Ep.2", "hello world   ep2", 17, 3),
    ("Hip Hop|R&B|lo-fi", "hip hop rb lofi", 15, 4),
    ("Café São", "caf so", 6, 2),
    ("東京　Vlog", "　vlog", 5, 1),
    ("https://en.wikipedia.org/wiki/Music", "httpsenwikipediaorgwikimusic", 28, 1),
    ("a\nb", "a\nb", 3, 2),
    ("!!!", "", 0, 0),
    (None, "", 0, 0),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in TEXT_CASES], "s string")
    c = clean_text(F.col("s"))
    got = df.select(c.alias("c"), title_length(c).alias("n"), word_count(c).alias("w")).collect()
    assert [(r.c, r.n, r.w) for r in got] == [c[1:] for c in TEXT_CASES]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(c[0],) for c in TEXT_CASES], "s string")
    once = df.select(clean_text(F.col("s")).alias("c"))
    twice = once.select(clean_text(F.col("c")).alias("c"))
    assert once.collect() == twice.collect()


DURATIONS = [
    ("PT1H2M3S", 3723), ("PT90M", 5400), ("PT1M1M", 120), ("PT1.5S", 5), ("253", 253), ("253.9", 253),
    ("-5.9", -5), ("1e3", 1000), ("PT", 0), ("P0D", 0), ("P1DT2H", 0), ("pt5m", 0), ("1d", 0), ("nan", 0),
    ("inf", 0), ("", 0), (None, 0), ("1e30", 0), ("PT99999999999999999999S", 0),
]


def test_duration_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "d string, want long")
    got = df.select("want", duration_seconds(F.col("d")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_parse_utc_forms(spark):
    cases = [
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10)),
        ("2024-01-01T10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("2024-01-01 10:00:00+05:30", dt.datetime(2024, 1, 1, 4, 30)),
        ("junk", None), ("2024-02-30", None), ("10:00:00", None), ("2023/11/02", None), ("", None),
        (" 2024-01-01", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r.t for r in df.select(parse_utc(F.col("s")).alias("t")).collect()]
    assert got == [c[1] for c in cases]


@pytest.mark.parametrize(
    "start,end,floored,clamped",
    [
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00", 0, 0),
        ("2024-01-02 01:00:00", "2024-01-01 23:00:00", -1, 0),
        ("2024-01-01 00:00:00", "2024-01-03 00:00:00", 2, 2),
    ],
)
def test_day_arithmetic(spark, start, end, floored, clamped):
    df = spark.createDataFrame([(start, end)], "a string, b string").select(
        parse_utc(F.col("a")).alias("a"), parse_utc(F.col("b")).alias("b")
    )
    r = df.select(
        channel_age_days(F.col("b"), F.col("a")).alias("f"), days_since_published(F.col("b"), F.col("a")).alias("c")
    ).first()
    assert (r.f, r.c) == (floored, clamped)
