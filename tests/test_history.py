"""Early features, quantiles, published tables and inputs, worked out by hand on made-up rows."""

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from viewpulse.functions.numbers import is_counter_text
from viewpulse.operators.snapshots import valid_snapshots
from viewpulse.sources.legacy import read_legacy_csv
from viewpulse.sources.schemas import  STATISTICS_SCHEMA, VIDEO_SCHEMA
from viewpulse.sources.tables import read_features, write_features


def _videos(spark, *rows):
    return spark.createDataFrame([tuple({**dict.fromkeys(VIDEO_SCHEMA.fieldNames()), **r}.values()) for r in rows], VIDEO_SCHEMA)


@pytest.fixture()
def history(spark):
    videos = _videos(
        spark,
        {"video_id": "a", "published_at": "2024-01-01T00:00:00Z", "title": " Two  words ", "tags": "x|y", "duration": "PT1M1S"},
        {"video_id": "b", "published_at": "2024-01-01T00:00:00Z"},
        {"video_id": "junk", "published_at": "junk"},
    )
    stats = spark.createDataFrame([
        ("a", "2024-01-01T06:00:00", 60, 1, 0), ("a", "2024-01-01T06:00:00", 66, 1, 0), ("a", "2024-01-01T08:00:00", 86, 2, None),
        ("a", "2024-01-03T00:00:00", 500, 9, 4), ("b", "2024-01-05T00:00:00", None, None, None), ("junk", "2024-01-05", 9, 9, 9),
    ], STATISTICS_SCHEMA)
    return videos, stats


def test_publishing_twice_leaves_the_newest(spark, workdir):
    for n in (3, 2):
        write_features(spark.range(n), workdir)
    assert read_features(spark, workdir).count() == 2
    with pytest.raises(PySparkException):
        spark.read.parquet(workdir)


def test_inputs_that_used_to_pass(spark, workdir):
    texts = spark.createDataFrame([("123\n",), ("123",)], "t string")
    assert [r[0] for r in texts.select(is_counter_text(F.col("t"))).collect()] == [False, True]
    for name, text in (("a.csv", "video_id,fetch_date\nv1,2024-01-01\n"), ("b.csv", "fetch_date,video_id\n2024-01-02,v2\n")):
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as file:
            file.write(text)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_legacy_csv(spark, workdir).collect()
