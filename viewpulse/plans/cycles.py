"""What many ingest cycles add to the stored tables, each seeing what the earlier ones stored.

For every video the cycles count in time order: it is stored by the first cycle that lists it and
has its details, and a snapshot by the first cycle that brings it while the video is tracked. Both
can be stated for all cycles at once, so each table takes a fixed number of joins, however many
cycles there are, and the order of landing cannot matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import iso_micros_text
from viewpulse.operators import enrich as en
from viewpulse.operators import flatten as fl
from viewpulse.operators import sentiment as se
from viewpulse.plans.common import Tables
from viewpulse.plans.ingest import comment_summary
from viewpulse.session import stored
from viewpulse.sources.schemas import VIDEO_COLUMNS


def unfailed_cycles(cycles: DataFrame, responses: dict[str, DataFrame]) -> DataFrame:
    """The cycles (cycle_id, turn) without a failed channel or counters request; turns sort in time order."""
    failed = responses["channels"].select("cycle_id", "error").unionByName(responses["counters"].select("cycle_id", "error"))
    return cycles.join(failed.where("error is not null").select("cycle_id").distinct(), "cycle_id", "left_anti")


def video_additions(trending: DataFrame, video_responses: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """One row (video_id, cycle_id, turn) per new video: the first cycle that lists it and has its details."""
    detailed = fl.well_formed(video_responses, "videos").select("cycle_id", F.col("item.id").alias("video_id")).distinct()
    found = trending.join(detailed, ["cycle_id", "video_id"]).join(stored_ids, "video_id", "left_anti")
    return found.groupBy("video_id").agg(F.min("turn").alias("turn")).select("video_id", "turn.cycle_id", "turn")


def added_videos(t: Tables, additions: DataFrame, responses: dict[str, DataFrame]) -> DataFrame:
    """The additions as 31-column video rows, from the responses of the cycle that adds each."""
    videos = fl.flatten_videos(responses["videos"], additions.select("cycle_id", "video_id"))
    videos = videos.join(additions.select("video_id", "cycle_id", iso_micros_text(F.col("turn.first_fetch")).alias("added_at")), "video_id")
    own = additions.select("cycle_id", F.col("video_id").alias("request_key"))
    comments = responses["comments"].join(own, ["cycle_id", "request_key"], "left_semi")
    channels = fl.flatten_channels(responses["channels"], by_cycle=True)
    rows = en.enrich_with_channels(videos, channels, ["cycle_id", "channel_id"])
    return en.enrich_with_comments(rows, comment_summary(t, comments, se.score_sentiment)).select(*VIDEO_COLUMNS)


def tracked_snapshots(counters: DataFrame, cycles: DataFrame, trending: DataFrame, additions: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Counters of videos that were stored or trending in their cycle; of cycles that repeat a fetch, the first has it."""
    rows = fl.flatten_counters(counters, keep_origin=True).drop("request_key", "fetched_at", "position").join(cycles, "cycle_id")
    before = additions.select("video_id", F.col("turn").alias("since"))
    listed = trending.select("cycle_id", "video_id", F.lit(True).alias("listed"))
    known = stored_ids.select("video_id", F.lit(True).alias("known"))
    rows = rows.join(before, "video_id", "left").join(listed, ["cycle_id", "video_id"], "left").join(known, "video_id", "left")
    rows = stored(rows.where("listed or known or since < turn").drop("since", "listed", "known"), "tracked-counters")
    first = rows.groupBy("video_id", "fetch_timestamp").agg(F.min("turn").alias("first"))
    same = rows["video_id"].eqNullSafe(first["video_id"]) & rows["fetch_timestamp"].eqNullSafe(first["fetch_timestamp"])
    return rows.join(first, same & (rows["turn"] == first["first"]), "left_semi").drop("cycle_id", "turn")


def rejected_items(responses: dict[str, DataFrame], cycles: DataFrame) -> DataFrame:
    """Malformed items of the given cycles with their reasons."""
    return reduce(DataFrame.unionByName, [fl.rejects(responses[k].join(cycles, "cycle_id", "left_semi"), k) for k in fl.RULES])
