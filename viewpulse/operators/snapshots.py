"""Snapshot history: parsing, the video/snapshot join and per-video history reports.

The snapshot table has a hot key (one video can hold a large share of all
rows), so per-video work is written as aggregations, which Spark combines
map-side before the shuffle, rather than as windows over a whole video. Where
an order inside a video is needed (view_deltas), rows are first split into
(video, day) groups whose size is bounded by the polling rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.functions.timefmt import (
    channel_age_days,
    days_since_published,
    hours_between,
    parse_utc,
)
from viewpulse.sources.schemas import STATISTICS_COLUMNS, VIDEO_COLUMNS

COUNTS = ["view_count", "like_count", "comment_count"]


def join_snapshots(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner join of videos and snapshots on the exact id; values unchanged.

    Videos without snapshots and orphan snapshots drop out; repeated snapshot
    rows stay repeated. AQE splits the hot video's partition or broadcasts the
    video side when its runtime size allows.
    """
    return videos.select(*VIDEO_COLUMNS).join(stats.select(*STATISTICS_COLUMNS), "video_id", "inner")


def parsed_snapshots(stats: DataFrame) -> DataFrame:
    """Snapshots with a non-null id whose fetch text parses, fetch time as UTC timestamp."""
    return stats.select(
        "video_id", parse_utc(F.col("fetch_timestamp")).alias("fetch_timestamp"), *COUNTS
    ).where(F.col("video_id").isNotNull() & F.col("fetch_timestamp").isNotNull())


def parsed_videos(videos: DataFrame) -> DataFrame:
    """Stored videos whose publication text parses, with both times as UTC timestamps."""
    return videos.select(
        "video_id",
        parse_utc(F.col("published_at")).alias("published_at"),
        parse_utc(F.col("channel_published_at")).alias("channel_published_at"),
    ).where(F.col("published_at").isNotNull())


def valid_snapshots(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Joined rows whose publication and fetch times both parse; repeats kept."""
    rows = parsed_snapshots(stats).join(parsed_videos(videos), "video_id", "inner")
    return rows.select(
        "video_id", "published_at", "fetch_timestamp", "channel_published_at", *COUNTS
    )


def video_ages(valid: DataFrame) -> DataFrame:
    """Whole days since publication, channel age at publication and lifetime views per day."""
    days = days_since_published(F.col("fetch_timestamp"), F.col("published_at"))
    return valid.select(
        "video_id",
        "fetch_timestamp",
        "view_count",
        days.alias("days_since_published"),
        channel_age_days(F.col("published_at"), F.col("channel_published_at")).alias("channel_age_days"),
        (F.col("view_count") / (days + 1)).cast("double").alias("views_per_day"),
    )


def row_order(prefix: str = "") -> Column:
    """Order of rows within a video: fetch time, then the three counts, nulls first.

    Struct comparison puts nulls first, which is the order wanted here.
    """
    return F.struct(*(F.col(prefix + c) for c in ["fetch_timestamp", *COUNTS]))


def snapshot_duplicates(stats: DataFrame) -> DataFrame:
    """Rows stored more than once (equal in all five columns, nulls equal), with the copies."""
    return (
        stats.groupBy(*STATISTICS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_counters(stats: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The last parsed snapshot of every id in the history, and whether the id is stored."""
    last = parsed_snapshots(stats).groupBy("video_id").agg(
        F.max_by(F.struct(*["fetch_timestamp", *COUNTS]), row_order()).alias("r")
    )
    stored = stored_ids.select("video_id", F.lit(True).alias("stored"))
    return last.join(stored, "video_id", "left").select(
        "video_id", "r.fetch_timestamp", "r.view_count", "r.like_count", "r.comment_count",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
    )


def daily_last_snapshot(valid: DataFrame) -> DataFrame:
    """Each video's last valid snapshot of every UTC day."""
    return (
        valid.withColumn("day", F.to_date("fetch_timestamp"))
        .groupBy("video_id", "day")
        .agg(F.max_by(F.struct(*["fetch_timestamp", *COUNTS]), row_order()).alias("r"))
        .select("video_id", "day", "r.fetch_timestamp", "r.view_count", "r.like_count", "r.comment_count")
    )


def views_at_age(valid: DataFrame, ages=(1, 7, 30)) -> DataFrame:
    """Views as of N days after publication: the last snapshot at or before the cutoff."""
    aggs = []
    for n in ages:
        cutoff = F.col("published_at") + F.expr(f"INTERVAL {int(n) * 24} HOURS")
        within = F.col("fetch_timestamp") <= cutoff
        aggs.append(
            F.max_by(
                F.when(within, F.struct("fetch_timestamp", "view_count")), F.when(within, row_order())
            ).alias(f"a{n}")
        )
    per_video = valid.groupBy("video_id").agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(int(n)).alias("age_days"), F.col(f"a{n}").alias("r")) for n in ages])
    )
    return per_video.select("video_id", stacked.alias("x")).select(
        "video_id", "x.age_days", "x.r.fetch_timestamp", "x.r.view_count"
    )


def view_deltas(valid: DataFrame) -> DataFrame:
    """Change in views from the previous distinct snapshot of the same video.

    Rows are grouped per (video, UTC day): the previous row is found inside the
    day with a window, and for a day's first row it is the last row of the
    video's previous day with rows, taken from a per-day summary. No task ever
    holds more than one day of one video.
    """
    rows = valid.select("video_id", "fetch_timestamp", *COUNTS).distinct()
    rows = rows.withColumn("day", F.to_date("fetch_timestamp"))
    in_day = Window.partitionBy("video_id", "day").orderBy(
        *(F.col(c).asc_nulls_first() for c in ["fetch_timestamp", *COUNTS])
    )
    rows = rows.select(
        "*",
        F.lag("fetch_timestamp").over(in_day).alias("prev_fetch_in_day"),
        F.lag("view_count").over(in_day).alias("prev_views_in_day"),
        F.row_number().over(in_day).alias("nth"),
    )
    days = rows.groupBy("video_id", "day").agg(
        F.max_by(F.struct("fetch_timestamp", "view_count"), row_order()).alias("last")
    )
    # One row per (video, day with rows): bounded by the days a video spans.
    by_day = Window.partitionBy("video_id").orderBy("day")
    prev_day = days.select(
        "video_id", "day", F.lag("last").over(by_day).alias("prev_last")
    )
    firsts = rows.where(F.col("nth") == 1).join(prev_day, ["video_id", "day"], "left").select(
        "video_id", "fetch_timestamp", *COUNTS,
        F.col("prev_last.fetch_timestamp").alias("prev_fetch"),
        F.col("prev_last.view_count").alias("prev_views"),
    )
    rest = rows.where(F.col("nth") > 1).select(
        "video_id", "fetch_timestamp", *COUNTS,
        F.col("prev_fetch_in_day").alias("prev_fetch"),
        F.col("prev_views_in_day").alias("prev_views"),
    )
    out = firsts.unionByName(rest)
    return out.select(
        "video_id",
        "fetch_timestamp",
        "view_count",
        "prev_fetch",
        "prev_views",
        (F.col("view_count") - F.col("prev_views")).alias("view_delta"),
        hours_between(F.col("fetch_timestamp"), F.col("prev_fetch")).alias("hours"),
    )


def counter_regressions(deltas: DataFrame) -> DataFrame:
    """Snapshots whose view count fell below the previous snapshot's."""
    return deltas.where(F.col("view_delta") < 0).select(
        "video_id", "fetch_timestamp", "prev_views", "view_count",
        (F.col("prev_views") - F.col("view_count")).alias("drop"),
    )


def per_video_history(stats: DataFrame) -> DataFrame:
    """Per id in the history: rows, parsed rows, first/last parsed fetch and max views.

    Aggregated before any join, so the hot video is reduced map-side.
    """
    ts = parse_utc(F.col("fetch_timestamp"))
    return stats.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(ts).alias("parsed_rows"),
        F.min(ts).alias("first_fetch"),
        F.max(ts).alias("last_fetch"),
        F.max("view_count").alias("max_views"),
    )


def orphan_snapshots(stats: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Snapshot ids with no stored video, with their rows, fetch range and max views."""
    return per_video_history(stats).join(stored_ids, "video_id", "left_anti").select(
        "video_id", "rows", "first_fetch", "last_fetch", "max_views"
    )


def videos_without_snapshots(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Stored videos absent from the valid history, with the reason and their raw rows."""
    hist = per_video_history(stats)
    v = videos.select("video_id", parse_utc(F.col("published_at")).alias("pub"))
    j = v.join(hist, "video_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    reason = (
        F.when(rows == 0, F.lit("no snapshots"))
        .when(F.col("pub").isNull(), F.lit("bad published_at"))
        .when(F.col("parsed_rows") == 0, F.lit("bad fetch_timestamp"))
    )
    return (
        j.where(F.col("video_id").isNotNull())
        .select("video_id", reason.alias("reason"), rows.alias("snapshot_rows"))
        .where(F.col("reason").isNotNull())
    )
