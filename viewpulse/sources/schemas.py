"""Declared schemas of every table and landed response the library reads or writes.

Every source is read with one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, T = StringType(), LongType(), DoubleType(), BooleanType(), TimestampType()

# The stored video table: one row per video, insert-only.
VIDEO_SCHEMA = _struct(
    ("video_id", S),
    ("published_at", S),
    ("channel_id", S),
    ("title", S),
    ("description", S),
    ("channel_title", S),
    ("subscriber_count", L),
    ("channel_published_at", S),
    ("channel_country", S),
    ("channel_video_count", L),
    ("channel_keywords", S),
    ("channel_topic_categories", S),
    ("avg_comment_sentiment", D),
    ("comment_sentiment_std", D),
    ("avg_top_comment_replies", D),
    ("thumbnail_url", S),
    ("tags", S),
    ("category_id", S),
    ("topic_categories", S),
    ("license", S),
    ("live_broadcast_content", S),
    ("default_language", S),
    ("default_audio_language", S),
    ("is_embeddable", B),
    ("made_for_kids", B),
    ("favorite_count", L),
    ("duration", S),
    ("definition", S),
    ("caption", S),
    ("licensed_content", B),
    ("added_at", S),
)
VIDEO_COLUMNS = VIDEO_SCHEMA.fieldNames()

# The stored snapshot history: cumulative counters per video per poll, append-only.
STATISTICS_SCHEMA = _struct(
    ("video_id", S),
    ("fetch_timestamp", S),
    ("view_count", L),
    ("like_count", L),
    ("comment_count", L),
)
STATISTICS_COLUMNS = STATISTICS_SCHEMA.fieldNames()

# Columns a video-details item yields by itself (the rest come from channels,
# comments and the ingest time).
VIDEO_OWN_COLUMNS = [
    "video_id", "published_at", "channel_id", "title", "description", "channel_title",
    "thumbnail_url", "tags", "category_id", "topic_categories", "license",
    "live_broadcast_content", "default_language", "default_audio_language",
    "is_embeddable", "made_for_kids", "favorite_count", "duration", "definition",
    "caption", "licensed_content",
]

CHANNEL_COLUMNS = [
    "channel_id", "subscriber_count", "video_count", "published_at", "country",
    "keywords", "topic_categories",
]

# The ten derived columns of the feature table, after the 31 video and 4 snapshot columns.
FEATURE_DERIVED = _struct(
    ("duration_seconds", L),
    ("days_since_published", L),
    ("channel_age_days", L),
    ("views_per_day", D),
    ("title_length", L),
    ("tag_count", L),
    ("peak_view_count", L),
    ("will_trend", L),
    ("days_to_peak", L),
    ("performance_bucket", S),
)
FEATURE_COLUMNS = VIDEO_COLUMNS + STATISTICS_COLUMNS[1:] + FEATURE_DERIVED.fieldNames()

# Order of the performance buckets, lowest first.
BUCKET_ORDER = ["Standard", "Popular", "High-Performing", "Viral"]


def _envelope(item: StructType) -> StructType:
    """Landed response: one row per API response, items nested as returned."""
    return _struct(
        ("cycle_id", L),
        ("request_key", S),
        ("fetched_at", S),
        ("landed_at", T),
        ("error", S),
        ("items", ArrayType(item, True)),
    )


CHART_ITEM = _struct(("id", S))

VIDEO_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(
        ("publishedAt", S),
        ("channelId", S),
        ("title", S),
        ("description", S),
        ("channelTitle", S),
        ("thumbnails", _struct(("high", _struct(("url", S))))),
        ("tags", ArrayType(S, True)),
        ("categoryId", S),
        ("liveBroadcastContent", S),
        ("defaultLanguage", S),
        ("defaultAudioLanguage", S),
    )),
    ("contentDetails", _struct(("duration", S), ("definition", S), ("caption", S), ("licensedContent", B))),
    ("status", _struct(("license", S), ("embeddable", B), ("madeForKids", B))),
    # Counters inside API items are strings.
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("favoriteCount", S), ("commentCount", S))),
    ("topicDetails", _struct(("topicCategories", ArrayType(S, True)))),
)

CHANNEL_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("publishedAt", S), ("country", S))),
    ("statistics", _struct(
        ("subscriberCount", S), ("videoCount", S), ("viewCount", S), ("hiddenSubscriberCount", B),
    )),
    ("brandingSettings", _struct(("channel", _struct(("keywords", S))))),
    ("topicDetails", _struct(("topicCategories", ArrayType(S, True)))),
)

COMMENT_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(
        ("topLevelComment", _struct(("snippet", _struct(
            ("textOriginal", S), ("authorDisplayName", S), ("likeCount", L),
        )))),
        ("totalReplyCount", L),
    )),
)

COUNTER_ITEM = _struct(
    ("id", S),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S), ("favoriteCount", S))),
)

RESPONSE_SCHEMAS = {
    "charts": _envelope(CHART_ITEM),
    "videos": _envelope(VIDEO_ITEM),
    "channels": _envelope(CHANNEL_ITEM),
    "comments": _envelope(COMMENT_ITEM),
    "counters": _envelope(COUNTER_ITEM),
}

# Legacy extracts, every field read as text and bound by header name.
LEGACY_MASTER_COLUMNS = [
    "video_id", "video_published_at", "channel_id", "title", "channel_title",
    "subscriber_count", "tags", "category_id", "duration_seconds",
]
LEGACY_DAILY_COLUMNS = ["video_id", "fetch_date", "view_count", "like_count", "comment_count"]

LEXICON_SCHEMA = _struct(("token", S), ("valence", D))

# Rows set aside during ingest, with the reason.
REJECT_SCHEMA = _struct(
    ("kind", S),
    ("cycle_id", L),
    ("request_key", S),
    ("fetched_at", S),
    ("position", IntegerType()),
    ("item_id", S),
    ("reason", S),
)
