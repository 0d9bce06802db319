"""Stored tables: insert-only appends, retry-safe snapshot appends, legacy CSV reading."""

import os
from viewpulse.sources.legacy import read_legacy_master
from viewpulse.sources.schemas import STATISTICS_SCHEMA, VIDEO_SCHEMA
from viewpulse.sources.tables import append_statistics, append_videos, existing_video_ids, scan_statistics, scan_videos


def _video(vid, title):
    row = {c: None for c in VIDEO_SCHEMA.fieldNames()}
    row.update(video_id=vid, title=title)
    return tuple(row[c] for c in VIDEO_SCHEMA.fieldNames())


def test_existing_ids_of_missing_table_is_empty(spark, workdir):
    assert existing_video_ids(spark, os.path.join(workdir, "none")).count() == 0


def test_append_videos_is_insert_only(spark, workdir):
    first = spark.createDataFrame([_video("a", "one"), _video(None, "no id")], VIDEO_SCHEMA)
    r1 = append_videos(spark, first, workdir)
    assert (r1["added"], r1["rejected_null_id"]) == (1, 1)
    second = spark.createDataFrame([_video("a", "changed"), _video("b", "two"), _video("b", "two again")], VIDEO_SCHEMA)
    assert append_videos(spark, second, workdir)["added"] == 1
    assert append_videos(spark, second, workdir)["added"] == 0
    got = {r.video_id: r.title for r in scan_videos(spark, workdir).collect()}
    assert got["a"] == "one" and len(got) == 2


def test_append_statistics_skips_stored_pairs_only(spark, workdir):
    rows = [("a", "2024-01-01T00:00:00.000000", 1, 0, 0), ("a", "2024-01-01T00:00:00.000000", 1, 0, 0),
            ("b", None, 5, None, None)]
    batch = spark.createDataFrame(rows, STATISTICS_SCHEMA)
    assert append_statistics(spark, batch, workdir)["added"] == 3
    assert append_statistics(spark, batch, workdir)["added"] == 0
    assert scan_statistics(spark, workdir).count() == 3
