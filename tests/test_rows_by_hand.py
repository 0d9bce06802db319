"""Whole rows of the feature table, corpus, video details and legacy import, worked out by hand on made-up values."""

import json
from datetime import datetime
from viewpulse.operators import flatten as fl
from viewpulse.operators import idsets as ids
from viewpulse.operators.enrich import enrich_with_channels
from viewpulse.plans import features, jobs
from viewpulse.sources.schemas import LEGACY_MASTER_COLUMNS, RESPONSE_SCHEMAS, STATISTICS_SCHEMA, VIDEO_SCHEMA
from viewpulse.sources.tables import NAMES, read_corpus, scan_statistics, scan_videos, table_path

VIDEO = {
    "video_id": "a", "published_at": "2024-07-01T12:00:00Z", "channel_id": "c", "title": "Hello, World! | Ep.2", "description": "A\nB!",
    "channel_title": "The Channel!", "subscriber_count": None, "channel_published_at": "2023-07-01", "channel_country": "US",
    "channel_video_count": None, "channel_keywords": "One-two", "channel_topic_categories": "X|Y", "avg_comment_sentiment": None,
    "comment_sentiment_std": 0.5, "avg_top_comment_replies": None, "thumbnail_url": "http://u", "tags": "Hip Hop|R&B", "category_id": "10",
    "topic_categories": None, "license": "youtube", "live_broadcast_content": "none", "default_language": "en", "default_audio_language": None,
    "is_embeddable": True, "made_for_kids": False, "favorite_count": None, "duration": "PT1M5S", "definition": "hd", "caption": "false",
    "licensed_content": True, "added_at": "2024-07-02T00:00:00.000000",
}


def stored_tables(spark, root, statistics):
    other = dict.fromkeys(VIDEO) | {"video_id": "b", "published_at": "2024-07-01", "title": None, "tags": None}
    unseen = other | {"video_id": "c"}
    videos = spark.createDataFrame([tuple(v.values()) for v in (VIDEO, other, unseen)], VIDEO_SCHEMA)
    videos.write.parquet(table_path(root, NAMES.videos))
    spark.createDataFrame(statistics, STATISTICS_SCHEMA).write.parquet(table_path(root, NAMES.statistics))


def test_published_feature_table_and_corpus(spark, workdir):
    rows = [("a", "2024-07-02T11:59:59", 100, 5, None), ("a", "2024-07-04T12:00:00", 300, 9, 2), ("b", "2024-07-01", 100, None, None), ("c", "never", 9, 9, 9)]
    stored_tables(spark, workdir, rows)
    found = features.feature_job(spark, workdir, f"{workdir}/features", view="hand_features")
    times = {"published_at": datetime(2024, 7, 1, 12), "channel_published_at": datetime(2023, 7, 1)}
    cleaned = {"title": "hello world   ep2", "description": "a\nb", "tags": "hip hop rb", "channel_keywords": "onetwo", "topic_categories": ""}
    filled = {"avg_comment_sentiment": 0.0, "avg_top_comment_replies": 0.0, "favorite_count": 0, "channel_video_count": 0}
    whole = {"duration_seconds": 65, "channel_age_days": 366, "title_length": 17, "tag_count": 3, "peak_view_count": 300, "will_trend": 1, "days_to_peak": 3, "performance_bucket": "Standard"}
    first = {"fetch_timestamp": datetime(2024, 7, 2, 11, 59, 59), "view_count": 100, "like_count": 5, "comment_count": None, "days_since_published": 0, "views_per_day": 100.0}
    second = {"fetch_timestamp": datetime(2024, 7, 4, 12), "view_count": 300, "like_count": 9, "comment_count": 2, "days_since_published": 3, "views_per_day": 75.0}
    got = [r.asDict() for r in found.where("video_id = 'a'").orderBy("fetch_timestamp").collect()]
    assert got == [VIDEO | times | cleaned | filled | whole | snapshot for snapshot in (first, second)]
    assert [(r.video_id, r.will_trend, r.title) for r in found.where("video_id != 'a'").collect()] == [("b", 0, "")]

    lines = features.corpus_job(spark, workdir, f"{workdir}/corpus", view="hand_corpus")
    assert sorted(map(tuple, lines.collect())) == [("a", "hello world   ep2 hip hop rb"), ("b", " ")]
    assert sorted(r.line for r in read_corpus(spark, f"{workdir}/corpus").collect()) == [" ", "hello world   ep2 hip hop rb"]

    # the views go on to the newest build
    spark.createDataFrame([("c", "2024-07-03", 1, 1, 1)], STATISTICS_SCHEMA).write.mode("append").parquet(table_path(workdir, NAMES.statistics))
    assert spark.table("hand_features").count() == 3 and spark.table("hand_corpus").count() == 2
    features.feature_job(spark, workdir, f"{workdir}/features", view="hand_features")
    features.corpus_job(spark, workdir, f"{workdir}/corpus", view="hand_corpus")
    assert spark.table("hand_features").count() == 4 and spark.table("hand_corpus").count() == 3
    spark.sql("DROP VIEW hand_features")
    spark.sql("DROP VIEW hand_corpus")


def landed(spark, workdir, kind, items):
    path = f"{workdir}/{kind}.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps({"cycle_id": 1, "request_key": "k", "fetched_at": "2024-07-01T00:00:00.000000Z", "landed_at": "2024-07-01T00:00:00Z", "items": items}))
    return spark.read.schema(RESPONSE_SCHEMAS[kind]).json(path)


def test_video_items_with_and_without_optional_fields(spark, workdir):
    needed = {
        "id": "a", "status": {"license": "youtube", "embeddable": True}, "statistics": {},
        "snippet": {"publishedAt": "p", "channelId": "c", "title": "t", "description": "d", "channelTitle": "ct", "thumbnails": {}, "categoryId": "10", "liveBroadcastContent": "none"},
        "contentDetails": {"duration": "PT1M", "definition": "hd", "caption": "false", "licensedContent": False},
    }
    full = json.loads(json.dumps(needed)) | {"id": "b", "topicDetails": {"topicCategories": ["m", "n"]}}
    full["snippet"] |= {"thumbnails": {"high": {"url": "u"}}, "tags": ["x", "y z"], "defaultLanguage": "en", "defaultAudioLanguage": "fr"}
    full["status"]["madeForKids"] = True
    full["statistics"]["favoriteCount"] = "7"
    found = {r.video_id: r.asDict() for r in fl.flatten_videos(landed(spark, workdir, "videos", [needed, full])).collect()}
    plain = {
        "video_id": "a", "published_at": "p", "channel_id": "c", "title": "t", "description": "d", "channel_title": "ct", "thumbnail_url": None, "tags": "",
        "category_id": "10", "topic_categories": "", "license": "youtube", "live_broadcast_content": "none", "default_language": None, "default_audio_language": None,
        "is_embeddable": True, "made_for_kids": False, "favorite_count": 0, "duration": "PT1M", "definition": "hd", "caption": "false", "licensed_content": False,
    }
    given = {"video_id": "b", "thumbnail_url": "u", "tags": "x|y z", "topic_categories": "m|n", "default_language": "en", "default_audio_language": "fr", "made_for_kids": True, "favorite_count": 7}
    assert found == {"a": plain, "b": plain | given}


def test_legacy_rows_as_stored(spark, workdir):
    lines = [
        (1, "a", "2023-11-02", "c", "One", "Ch", "12.9", "x|y", "10.0", "253.9"), (2, "a", "2023-11-09", "c", "One (re-upload)", "Ch", "1", "", "10", "1"),
        (3, "b", None, None, "Two", None, "NA", None, None, ""), (4, None, None, None, "no id", None, None, None, None, None),
    ]
    columns = ", ".join(f"{c} string" for c in LEGACY_MASTER_COLUMNS)
    master = spark.createDataFrame(lines, f"line_no long, {columns}")
    days = [(1, "a", "2023-11-03", "10", "1e1", "NA"), (2, "a", "2023-11-03", "10", "1e1", "NA"), (3, "z", None, "123.0", "", None)]
    daily = spark.createDataFrame(days, "line_no long, video_id string, fetch_date string, view_count string, like_count string, comment_count string")
    counts = dict(jobs.import_legacy(spark, workdir, master, daily, "now").collect())
    assert counts == {"master_lines": 4, "unique_videos": 2, "videos_added": 2, "videos_skipped": 0, "daily_lines": 3, "snapshots_added": 3}
    fixed = {
        "description": "", "channel_published_at": None, "channel_country": None, "channel_video_count": 0, "channel_keywords": "", "channel_topic_categories": "",
        "avg_comment_sentiment": 0.0, "comment_sentiment_std": 0.0, "avg_top_comment_replies": 0.0, "thumbnail_url": "", "topic_categories": "", "license": "youtube",
        "live_broadcast_content": "none", "default_language": None, "default_audio_language": None, "is_embeddable": True, "made_for_kids": False, "favorite_count": 0,
        "definition": "hd", "caption": "false", "licensed_content": False, "added_at": "now",
    }
    first = {"video_id": "a", "published_at": "2023-11-02", "channel_id": "c", "title": "One", "channel_title": "Ch", "subscriber_count": 12, "tags": "x|y", "category_id": "10.0", "duration": "253.9"}
    second = dict.fromkeys(first) | {"video_id": "b", "title": "Two", "duration": ""}
    assert [r.asDict() for r in scan_videos(spark, workdir).orderBy("video_id").collect()] == [first | fixed, second | fixed]
    assert sorted(map(tuple, scan_statistics(spark, workdir).collect()), key=str) == [("a", "2023-11-03", 10, 10, None)] * 2 + [("z", None, 123, None, None)]
    assert dict(jobs.import_legacy(spark, workdir, master, daily, "later").collect())["snapshots_added"] == 0


def test_charts_keep_polled_regions_and_fifty_entries(spark):
    rows = [(region, rank) for region in ("US", "DE", "us") for rank in range(1, 61)]
    items = spark.createDataFrame(rows, "region string, rank int")
    assert {r.region for r in ids.regional_charts(items).collect()} == {"US"}
    assert sorted(r.rank for r in ids.top_trending(items).collect()) == list(range(1, 51))


def test_only_tracked_ids_and_known_channels(spark):
    rows = spark.createDataFrame([("a", "c1"), ("a", "c1"), ("b", "c2"), ("x", None)], "video_id string, channel_id string")
    tracked = spark.createDataFrame([("a",), ("b",), ("unseen",)], "video_id string")
    assert sorted(r.video_id for r in ids.restrict_to_ids(rows, tracked).collect()) == ["a", "a", "b"]
    assert sorted(r.channel_id for r in ids.distinct_channel_ids(rows).collect()) == ["c1", "c2"]
    known = spark.createDataFrame([("c1", 5, 6, "2020", "US", "k", "t")], "channel_id string, subscriber_count long, video_count long, published_at string, country string, keywords string, topic_categories string")
    found = {tuple(r) for r in enrich_with_channels(rows, known).collect()}
    assert found == {("a", "c1", 5, "2020", "US", 6, "k", "t"), ("b", "c2", 0, None, None, 0, None, None), ("x", None, 0, None, None, 0, None, None)}


def test_top_comments_are_the_first_twenty(spark, workdir):
    from viewpulse.plans.ingest import top_comments

    threads = [{"id": f"t{i}", "snippet": {"topLevelComment": {"snippet": {"textOriginal": "made up"}}}} for i in range(21)]
    landed(spark, workdir, "comments", threads).write.parquet(table_path(workdir, NAMES.comment_responses))
    assert sorted(r.thread_id for r in top_comments(spark, workdir).collect()) == sorted(f"t{i}" for i in range(20))
