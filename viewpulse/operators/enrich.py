"""Channel attributes and comment summaries attached to flattened videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["avg_comment_sentiment", "comment_sentiment_std", "avg_top_comment_replies"]


def enrich_with_channels(videos: DataFrame, channels: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Six channel attributes per video; an unknown channel gives zero counts and null text.

    key has the columns that videos and channels share, by default channel_id.
    """
    key = key or ["channel_id"]
    ch = channels.select(
        *key,
        F.col("subscriber_count").alias("_subs"),
        F.col("video_count").alias("_vids"),
        F.col("published_at").alias("channel_published_at"),
        F.col("country").alias("channel_country"),
        F.col("keywords").alias("channel_keywords"),
        F.col("topic_categories").alias("channel_topic_categories"),
    )
    j = videos.join(ch, key, "left")
    return j.select(
        *[c for c in videos.columns],
        F.coalesce(F.col("_subs"), F.lit(0).cast("long")).alias("subscriber_count"),
        "channel_published_at",
        "channel_country",
        F.coalesce(F.col("_vids"), F.lit(0).cast("long")).alias("channel_video_count"),
        "channel_keywords",
        "channel_topic_categories",
    )


def enrich_with_comments(videos: DataFrame, summary: DataFrame) -> DataFrame:
    """The three comment figures per video, 0.0 when it has no usable comments."""
    j = videos.join(summary.select("video_id", *SUMMARY_COLUMNS), "video_id", "left")
    return j.fillna(0.0, subset=SUMMARY_COLUMNS)
