"""Ingest scenarios on small landed responses built here (all values are made up)."""

import json
import os
import shutil

import pytest

from viewpulse.plans import jobs
from viewpulse.sources.schemas import LEXICON_SCHEMA, RESPONSE_SCHEMAS, STATISTICS_SCHEMA, VIDEO_SCHEMA
from viewpulse.sources.tables import NAMES, scan_statistics, scan_videos, table_path

TABLE = {"charts": NAMES.charts, "videos": NAMES.video_responses, "channels": NAMES.channel_responses,
         "comments": NAMES.comment_responses, "counters": NAMES.counter_responses}


def _video_item(vid):
    return {
        "id": vid,
        "snippet": {"publishedAt": "2024-06-30T00:00:00Z", "channelId": "ch1", "title": f"Video {vid}",
                    "description": "d", "channelTitle": "Channel", "thumbnails": {"high": {"url": "u"}},
                    "categoryId": "10", "liveBroadcastContent": "none"},
        "contentDetails": {"duration": "PT1M", "definition": "hd", "caption": "false", "licensedContent": True},
        "status": {"license": "youtube", "embeddable": True},
        "statistics": {"viewCount": "1"},
    }


def _resp(cycle, key, items=None, error=None, at="2024-07-01T00:00:00.000000Z"):
    return {"cycle_id": cycle, "request_key": key, "fetched_at": at, "landed_at": "2024-07-01T00:10:00Z",
            "error": error, "items": items}


def _land(spark, root, kind, responses):
    path = os.path.join(root, f"{kind}.jsonl")
    with open(path, "a", encoding="utf-8") as f:
        for r in responses:
            f.write(json.dumps(r) + "\n")
    return path


@pytest.fixture()
def scenario(spark, workdir):
    landing = os.path.join(workdir, "landing")
    root = os.path.join(workdir, "tables")
    os.makedirs(landing)
    stored = {c: None for c in VIDEO_SCHEMA.fieldNames()}
    stored.update(video_id="a", title="stored a", published_at="2024-06-01T00:00:00Z")
    spark.createDataFrame([tuple(stored.values())], VIDEO_SCHEMA).write.parquet(table_path(root, NAMES.videos))
    spark.createDataFrame([], STATISTICS_SCHEMA).write.parquet(table_path(root, NAMES.statistics))
    spark.createDataFrame([("good", 1.9)], LEXICON_SCHEMA).write.parquet(table_path(landing, NAMES.lexicon))
    c2 = "2024-07-02T00:00:00.000000Z"
    raw = {
        "charts": [_resp(1, "US", [{"id": "a"}, {"id": "b"}]), _resp(1, "GB", [{"id": "b"}, {"id": "c"}]),
                   _resp(1, "JP", None, "quota"), _resp(2, "US", [{"id": "d"}], at=c2)],
        "videos": [_resp(1, "b", [_video_item("b")]), _resp(1, "c", None, "backend"),
                   _resp(2, "d", [_video_item("d")], at=c2)],
        "channels": [_resp(1, "ch1", [{"id": "ch1", "snippet": {"country": "US"}, "statistics": {"videoCount": "3"}}]),
                     _resp(2, "ch1", None, "backend", at=c2)],
        "comments": [_resp(1, "b", [{"id": "t1", "snippet": {"topLevelComment": {"snippet": {"textOriginal": "good"}},
                                                              "totalReplyCount": 2}}])],
        "counters": [_resp(1, "a,b,c", [{"id": v, "statistics": {"viewCount": "10"}} for v in "abc"]),
                     _resp(2, "a,b,d", [{"id": v, "statistics": {"viewCount": "20"}} for v in "abd"], at=c2)],
    }
    for kind, responses in raw.items():
        path = _land(spark, workdir, kind, responses)
        spark.read.schema(RESPONSE_SCHEMAS[kind]).json(path).write.parquet(table_path(landing, TABLE[kind]))
    return root, landing


def test_cycle_stores_new_videos_and_snapshots_all_tracked(spark, scenario):
    root, landing = scenario
    m = dict(jobs.ingest_cycle(spark, root, landing, 1).collect())
    assert (m["existing"], m["trending"], m["new"], m["saved"], m["tracked"], m["snapshots"]) == (1, 3, 2, 1, 3, 3)
    assert (m["region_US"], m["region_GB"], m["region_JP"]) == (2, 2, 0)
    videos = {r.video_id: r for r in scan_videos(spark, root).collect()}
    assert set(videos) == {"a", "b"} and videos["a"].title == "stored a"
    assert videos["b"].channel_country == "US" and videos["b"].channel_video_count == 3
    assert videos["b"].subscriber_count == 0 and videos["b"].avg_top_comment_replies == 2.0
    snaps = sorted(r.video_id for r in scan_statistics(spark, root).collect())
    assert snaps == ["a", "b", "c"]

    again = dict(jobs.ingest_cycle(spark, root, landing, 1).collect())
    assert (again["saved"], again["snapshots"]) == (0, 0)
    assert scan_statistics(spark, root).count() == 3


def test_failed_channel_request_fails_before_writing(spark, scenario):
    root, landing = scenario
    with pytest.raises(jobs.CycleFailed):
        jobs.ingest_cycle(spark, root, landing, 2)
    assert scan_videos(spark, root).count() == 1
    assert scan_statistics(spark, root).count() == 0


def test_replay_skips_failed_cycle_and_resumes(spark, scenario):
    root, landing = scenario
    added = {r.video_id: r.cycle_id for r in jobs.replay_all_cycles(spark, root, landing).collect()}
    assert added == {"b": 1}
    assert sorted(r.video_id for r in jobs.replay_all_cycles(spark, root, landing).collect()) == ["b"]
    assert scan_statistics(spark, root).count() == 3


def _add(spark, landing, kind, responses):
    lines = spark.createDataFrame([(json.dumps(r),) for r in responses], "value string").coalesce(1)
    parsed = lines.selectExpr(f"from_json(value, '{RESPONSE_SCHEMAS[kind].simpleString()}') r").select("r.*")
    parsed.write.mode("append").parquet(table_path(landing, TABLE[kind]))


@pytest.fixture()
def longer(spark, scenario):
    """The scenario with more cycles: some videos land their details late, some are polled before they are known."""
    root, landing = scenario
    for cycle in range(3, 6):
        at = f"2024-07-{cycle:02d}T00:00:00.000000Z"
        listed, polled = "cde"[: cycle - 2], "abcde"
        more = {
            "charts": [_resp(cycle, "US", [{"id": v} for v in listed], at=at)],
            "videos": [_resp(cycle, v, [_video_item(v)] if cycle > 3 else None, None if cycle > 3 else "backend", at) for v in listed],
            "channels": [_resp(cycle, "ch1", [{"id": "ch1", "snippet": {"country": "US"}, "statistics": {"videoCount": str(cycle)}}], at=at)],
            "counters": [_resp(cycle, "all", [{"id": v, "statistics": {"viewCount": str(cycle)}} for v in polled], at=at)],
        }
        for kind, responses in more.items():
            _add(spark, landing, kind, responses)
    return root, landing


def _tables(spark, root):
    ledger = spark.read.parquet(table_path(root, "video_cycles")).select("video_id", "cycle_id")
    return [sorted(map(str, t.collect())) for t in (scan_videos(spark, root), scan_statistics(spark, root), ledger)]


def test_replay_equals_cycles_one_after_another_in_few_jobs(spark, longer, workdir, monkeypatch):
    root, landing = longer
    roots = [os.path.join(workdir, x) for x in ("single", "stopped")]
    for other in roots:
        shutil.copytree(root, other)
    spark.sparkContext.setJobGroup("replay", "all cycles at once")
    jobs.replay_all_cycles(spark, root, landing)
    spark.sparkContext.setJobGroup("single", "one cycle after another")
    for cycle in range(1, 6):
        try:
            jobs.ingest_cycle(spark, roots[0], landing, cycle)
        except jobs.CycleFailed:
            assert cycle == 2
    spark.sparkContext.setJobGroup("other", "")
    expected = _tables(spark, roots[0])
    assert _tables(spark, root) == expected and len(expected[0]) == 5
    together, single = (len(spark.sparkContext.statusTracker().getJobIdsForGroup(g)) for g in ("replay", "single"))
    assert 0 < together < single

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(jobs, "append_statistics", stop)
        jobs.replay_all_cycles(spark, roots[1], landing, at_once=3)
    jobs.replay_all_cycles(spark, roots[1], landing, at_once=3)
    assert _tables(spark, roots[1]) == expected


def test_channels_of_all_cycles_are_merged_in_few_jobs(spark, workdir):
    def item(n):
        return [{"id": "ch1", "snippet": {"country": "US"}, "statistics": {"videoCount": str(n)}}]

    root, landing = (os.path.join(workdir, x) for x in ("tables", "landing"))
    at = "2024-07-{:02d}T00:00:00.000000Z".format
    _add(spark, landing, "channels", [_resp(c, "ch1", item(c), at=at(c)) for c in range(9, 1, -1)])
    spark.sparkContext.setJobGroup("channels", "eight cycles")
    found = jobs.upsert_channel_dimension(spark, root, landing)
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("channels")) < 8
    assert [(r.video_count, r.first_seen.day, r.last_seen.day, r.cycles) for r in found.collect()] == [(9, 2, 9, 8)]

    _add(spark, landing, "channels", [_resp(1, "ch1", item(1), at=at(1))])  # an older response lands late
    found = jobs.upsert_channel_dimension(spark, root, landing)
    assert [(r.video_count, r.first_seen.day, r.last_seen.day, r.cycles) for r in found.collect()] == [(9, 1, 9, 9)]
