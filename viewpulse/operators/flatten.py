"""Flatten landed responses into table rows, and set malformed items aside.

Each flatten takes raw landed responses: failed requests are dropped and a
response landed twice counts once. Items lacking a required field, or holding
a counter that is not a 64-bit integer, go to rejects() instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.numbers import counter_or_zero, is_counter_text
from viewpulse.functions.text import join_list
from viewpulse.functions.timefmt import iso_micros_text, parse_utc
from viewpulse.sources.responses import explode_items, successful
from viewpulse.sources.schemas import VIDEO_OWN_COLUMNS

# Fields a video item must hold (null means malformed), by path under the item.
VIDEO_REQUIRED = [
    "id", "snippet", "snippet.publishedAt", "snippet.channelId", "snippet.title",
    "snippet.description", "snippet.channelTitle", "snippet.thumbnails", "snippet.categoryId",
    "snippet.liveBroadcastContent", "status", "status.license", "status.embeddable", "statistics",
    "contentDetails", "contentDetails.duration", "contentDetails.definition",
    "contentDetails.caption", "contentDetails.licensedContent",
]
CHANNEL_REQUIRED = ["id", "snippet", "statistics"]
CHANNEL_COUNTERS = ["statistics.subscriberCount", "statistics.videoCount"]
COUNTER_REQUIRED = ["id", "statistics"]
COUNTER_COUNTERS = ["statistics.viewCount", "statistics.likeCount", "statistics.commentCount"]


def _field(path: str) -> Column:
    return F.col("item." + path)


def _problems(required: list[str], counters: list[str]) -> Column:
    """Text naming every problem of an item, or null for a well-formed one."""
    checks = [F.when(_field(p).isNull(), F.lit(f"missing {p}")) for p in required]
    checks += [
        F.when(_field(p).isNotNull() & ~is_counter_text(_field(p)), F.lit(f"non-numeric {p}"))
        for p in counters
    ]
    joined = F.concat_ws("; ", *checks)
    return F.when(joined != "", joined)


RULES = {
    "videos": (VIDEO_REQUIRED, []),
    "channels": (CHANNEL_REQUIRED, CHANNEL_COUNTERS),
    "counters": (COUNTER_REQUIRED, COUNTER_COUNTERS),
}


def checked_items(responses: DataFrame, kind: str) -> DataFrame:
    """Items of successful distinct responses, each with `problem` (null when well-formed)."""
    required, counters = RULES[kind]
    return explode_items(successful(responses)).withColumn("problem", _problems(required, counters))


def rejects(responses: DataFrame, kind: str) -> DataFrame:
    """Malformed items of one kind with their reason."""
    return checked_items(responses, kind).where(F.col("problem").isNotNull()).select(
        F.lit(kind).alias("kind"), "cycle_id", "request_key", "fetched_at", "position",
        F.col("item.id").alias("item_id"), F.col("problem").alias("reason"),
    )


def _is_well_formed(required: list[str], counters: list[str]) -> Column:
    ok = F.lit(True)
    for p in required:
        ok = ok & _field(p).isNotNull()
    for p in counters:
        ok = ok & (_field(p).isNull() | is_counter_text(_field(p)))
    return ok


def well_formed(responses: DataFrame, kind: str) -> DataFrame:
    """Items of successful distinct responses that hold every required field."""
    required, counters = RULES[kind]
    items = explode_items(successful(responses))
    # The flag is computed once and filtered on, which keeps the plan's
    # derived constraints small.
    flagged = items.withColumn("_ok", _is_well_formed(required, counters))
    return flagged.where(F.col("_ok")).drop("_ok")


def _newest_per(rows: DataFrame, *key: str) -> DataFrame:
    """One row per key: the row of the latest fetched response, then the higher position.

    A key recurs only in the few responses that returned it, so each window
    partition is small.
    """
    w = Window.partitionBy(*key).orderBy(F.col("_fetched").desc_nulls_last(), F.col("position").desc())
    ranked = rows.withColumn("_fetched", parse_utc(F.col("fetched_at"))).withColumn("_n", F.row_number().over(w))
    return ranked.where(F.col("_n") == 1)


def flatten_videos(responses: DataFrame, only_ids: DataFrame | None = None) -> DataFrame:
    """Video-details items as the 21 own columns of the video table, one row per id.

    only_ids restricts the items to those ids before they are assembled; with a column cycle_id,
    to the items of that cycle.
    """
    i = "item."
    items = well_formed(responses, "videos")
    if only_ids is not None:
        items = items.withColumn("video_id", F.col("item.id")).join(only_ids, only_ids.columns, "left_semi")
    flat = items.select(
        "fetched_at",
        "position",
        F.col(i + "id").alias("video_id"),
        F.col(i + "snippet.publishedAt").alias("published_at"),
        F.col(i + "snippet.channelId").alias("channel_id"),
        F.col(i + "snippet.title").alias("title"),
        F.col(i + "snippet.description").alias("description"),
        F.col(i + "snippet.channelTitle").alias("channel_title"),
        F.col(i + "snippet.thumbnails.high.url").alias("thumbnail_url"),
        join_list(F.col(i + "snippet.tags")).alias("tags"),
        F.col(i + "snippet.categoryId").alias("category_id"),
        join_list(F.col(i + "topicDetails.topicCategories")).alias("topic_categories"),
        F.col(i + "status.license").alias("license"),
        F.col(i + "snippet.liveBroadcastContent").alias("live_broadcast_content"),
        F.col(i + "snippet.defaultLanguage").alias("default_language"),
        F.col(i + "snippet.defaultAudioLanguage").alias("default_audio_language"),
        F.col(i + "status.embeddable").alias("is_embeddable"),
        F.coalesce(F.col(i + "status.madeForKids"), F.lit(False)).alias("made_for_kids"),
        counter_or_zero(F.col(i + "statistics.favoriteCount")).alias("favorite_count"),
        F.col(i + "contentDetails.duration").alias("duration"),
        F.col(i + "contentDetails.definition").alias("definition"),
        F.col(i + "contentDetails.caption").alias("caption"),
        F.col(i + "contentDetails.licensedContent").alias("licensed_content"),
    )
    return _newest_per(flat, "video_id").select(*VIDEO_OWN_COLUMNS)


def channel_rows(responses: DataFrame, *extra: str) -> DataFrame:
    """Well-formed channel items as attribute rows, one per item, with fetch time and position."""
    i = "item."
    return well_formed(responses, "channels").select(
        F.col(i + "id").alias("channel_id"),
        counter_or_zero(F.col(i + "statistics.subscriberCount")).alias("subscriber_count"),
        counter_or_zero(F.col(i + "statistics.videoCount")).alias("video_count"),
        F.col(i + "snippet.publishedAt").alias("published_at"),
        F.col(i + "snippet.country").alias("country"),
        F.coalesce(F.col(i + "brandingSettings.channel.keywords"), F.lit("")).alias("keywords"),
        join_list(F.col(i + "topicDetails.topicCategories")).alias("topic_categories"),
        "cycle_id",
        "fetched_at",
        parse_utc(F.col("fetched_at")).alias("fetched_ts"),
        "position",
        *extra,
    )


CHANNEL_ATTRS = ["channel_id", "subscriber_count", "video_count", "published_at", "country", "keywords",
                 "topic_categories"]


def flatten_channels(responses: DataFrame, by_cycle: bool = False) -> DataFrame:
    """One attribute row per channel; the latest fetched item wins, then the higher position.

    by_cycle gives a row for each cycle that returned the channel.
    """
    cycle = ["cycle_id"] if by_cycle else []
    return _newest_per(channel_rows(responses), *cycle, "channel_id").select(*cycle, *CHANNEL_ATTRS)


def flatten_counters(responses: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Counters items as snapshot rows stamped with their response's UTC fetch time.

    keep_origin adds the response's key and the item's position in it.
    """
    i = "item."
    origin = ["cycle_id", "request_key", "fetched_at", "position"] if keep_origin else []
    return well_formed(responses, "counters").select(
        F.col(i + "id").alias("video_id"),
        iso_micros_text(parse_utc(F.col("fetched_at"))).alias("fetch_timestamp"),
        counter_or_zero(F.col(i + "statistics.viewCount")).alias("view_count"),
        counter_or_zero(F.col(i + "statistics.likeCount")).alias("like_count"),
        counter_or_zero(F.col(i + "statistics.commentCount")).alias("comment_count"),
        *origin,
    )


def latest_comment_responses(responses: DataFrame) -> DataFrame:
    """Per video (request key), its latest fetched successful comment response."""
    ok = successful(responses)
    w = Window.partitionBy("request_key").orderBy(
        parse_utc(F.col("fetched_at")).desc_nulls_last(), F.col("cycle_id").desc()
    )
    return ok.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def comment_threads(responses: DataFrame) -> DataFrame:
    """Thread items of the given comment responses, one row each, with the malformed flag."""
    i = "item."
    top = F.col(i + "snippet.topLevelComment")
    return explode_items(responses).select(
        F.col("request_key").alias("video_id"),
        "position",
        F.col(i + "id").alias("thread_id"),
        top["snippet"]["textOriginal"].alias("text"),
        F.coalesce(F.col(i + "snippet.totalReplyCount"), F.lit(0)).cast("long").alias("reply_count"),
        top.isNull().alias("malformed"),
    )


def flatten_comments(responses: DataFrame) -> DataFrame:
    """Top-level comments of each video's latest successful response."""
    return comment_threads(latest_comment_responses(responses))


def chart_items(responses: DataFrame, *extra: str) -> DataFrame:
    """Chart pages as ranked entries: cycle, region, fetch time, 1-based rank and id."""
    return explode_items(successful(responses)).select(
        "cycle_id",
        F.col("request_key").alias("region"),
        parse_utc(F.col("fetched_at")).alias("fetched_at"),
        F.col("position").alias("rank"),
        F.col("item.id").alias("video_id"),
        *extra,
    )
