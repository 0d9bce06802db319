"""Ingest-side plans over a table root: charts, id sets, payload flattening,
enrichment, sentiment and chart reports.

Cycle-scoped plans take `cycle`; when it is None they use next_cycle(): the
first landed cycle fetched after the stored history ends (the cycle an ingest
run would apply next), or the latest cycle when every cycle is older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import iso_micros_text, parse_utc
from viewpulse.operators import charts as ch
from viewpulse.operators import enrich as en
from viewpulse.operators import flatten as fl
from viewpulse.operators import idsets as ids
from viewpulse.operators import sentiment as se
from viewpulse.operators.snapshots import parsed_snapshots, parsed_videos
from viewpulse.plans.common import Tables
from viewpulse.sources.responses import of_cycle, successful
from viewpulse.sources.schemas import VIDEO_COLUMNS

KINDS = ("charts", "videos", "channels", "comments", "counters")


def cycle_order(t: Tables) -> DataFrame:
    """Every landed cycle with its earliest fetch time, over all response kinds."""
    parts = [t.responses(k).select("cycle_id", parse_utc(F.col("fetched_at")).alias("ts")) for k in KINDS]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return allr.groupBy("cycle_id").agg(F.min("ts").alias("first_fetch"))


def next_cycle(t: Tables) -> int:
    """The first cycle fetched after the latest stored snapshot, else the latest cycle."""
    last = parsed_snapshots(t.statistics()).agg(F.max("fetch_timestamp").alias("last"))
    order = cycle_order(t).crossJoin(last)
    row = order.agg(
        F.min_by("cycle_id", F.struct(F.when(F.col("first_fetch") > F.col("last"), F.lit(0)).otherwise(F.lit(1)),
                                      F.col("first_fetch"), F.col("cycle_id"))).alias("after"),
        F.max_by("cycle_id", F.struct("first_fetch", "cycle_id")).alias("latest"),
        F.count_if(F.col("first_fetch") > F.col("last")).alias("n_after"),
    ).first()
    if row is None or row["latest"] is None:
        raise ValueError("no landed cycles")
    return int(row["after"] if row["n_after"] else row["latest"])


def cycle_as_of(t: Tables, cycle: int) -> str:
    """Ingest time of a cycle: its earliest fetch time as ISO text."""
    row = cycle_order(t).where(F.col("cycle_id") == cycle).select(iso_micros_text(F.col("first_fetch"))).first()
    return row[0]


def _cycle(t: Tables, cycle):
    return next_cycle(t) if cycle is None else cycle


def chart_items(spark: SparkSession, root: str) -> DataFrame:
    return fl.chart_items(Tables(spark, root).responses("charts"))


def regional_charts(spark: SparkSession, root: str, regions=ids.DEFAULT_REGIONS) -> DataFrame:
    return ids.regional_charts(chart_items(spark, root), regions)


def top_trending(spark: SparkSession, root: str, k: int = ids.TOP_K, regions=ids.DEFAULT_REGIONS) -> DataFrame:
    return ids.top_trending(chart_items(spark, root), k, regions)


def trending_ids(spark: SparkSession, root: str, cycle=None) -> DataFrame:
    t = Tables(spark, root)
    return ids.trending_ids(fl.chart_items(t.responses("charts")), _cycle(t, cycle))


def new_video_ids(spark: SparkSession, root: str, cycle=None) -> DataFrame:
    t = Tables(spark, root)
    return ids.new_video_ids(ids.trending_ids(fl.chart_items(t.responses("charts")), _cycle(t, cycle)), t.stored_ids())


def tracked_video_ids(spark: SparkSession, root: str, cycle=None) -> DataFrame:
    t = Tables(spark, root)
    trending = ids.trending_ids(fl.chart_items(t.responses("charts")), _cycle(t, cycle))
    return ids.tracked_video_ids(t.stored_ids(), trending)


def distinct_channel_ids(spark: SparkSession, root: str, cycle=None) -> DataFrame:
    t = Tables(spark, root)
    c = _cycle(t, cycle)
    new = ids.new_video_ids(ids.trending_ids(fl.chart_items(t.responses("charts")), c), t.stored_ids())
    videos = fl.flatten_videos(of_cycle(t.responses("videos"), c), new)
    return ids.distinct_channel_ids(videos)


def restrict_counters_to_tracked(spark: SparkSession, root: str, cycle=None) -> DataFrame:
    t = Tables(spark, root)
    c = _cycle(t, cycle)
    trending = ids.trending_ids(fl.chart_items(t.responses("charts")), c)
    tracked = ids.tracked_video_ids(t.stored_ids(), trending)
    return ids.restrict_to_ids(fl.flatten_counters(of_cycle(t.responses("counters"), c)), tracked)


def flatten_videos(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_videos(Tables(spark, root).responses("videos"))


def flatten_channels(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_channels(Tables(spark, root).responses("channels"))


def flatten_counters(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_counters(Tables(spark, root).responses("counters"))


def flatten_comments(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_comments(Tables(spark, root).responses("comments"))


def top_comments(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return flatten_comments(spark, root).where(F.col("position") <= k)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed video, channel and counters items of every landed cycle, with the reason."""
    t = Tables(spark, root)
    out = fl.rejects(t.responses("videos"), "videos")
    for kind in ("channels", "counters"):
        out = out.unionByName(fl.rejects(t.responses(kind), kind))
    return out


def enrich_with_channels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    v = fl.flatten_videos(t.responses("videos")).select("video_id", "channel_id")
    return en.enrich_with_channels(v, fl.flatten_channels(t.responses("channels")))


def comment_summary(t: Tables, comment_responses: DataFrame, scorer=se.lexicon_scores, k: int = 20) -> DataFrame:
    threads = fl.flatten_comments(comment_responses).where(F.col("position") <= k)
    usable = threads.where(~F.col("malformed"))
    return se.summarize_comments(threads, scorer(usable, t.lexicon()), k)


def enrich_with_comments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    v = fl.flatten_videos(t.responses("videos")).select("video_id")
    return en.enrich_with_comments(v, comment_summary(t, t.responses("comments")))


def lexicon_scores(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    top = fl.flatten_comments(t.responses("comments")).where((F.col("position") <= k) & ~F.col("malformed"))
    return se.lexicon_scores(top, t.lexicon())


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based compound sentiment of every comment of every video's latest response."""
    t = Tables(spark, root)
    threads = fl.flatten_comments(t.responses("comments")).where(~F.col("malformed"))
    return se.score_sentiment(threads, t.lexicon())


def summarize_comments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return comment_summary(t, t.responses("comments"))


def video_details(
    t: Tables, cycle: int, as_of: str, scorer=se.score_sentiment, only_ids: DataFrame | None = None,
    responses: dict | None = None,
) -> DataFrame:
    """31-column video rows of one cycle's well-formed video items, with channel and comment columns.

    With only_ids, video items and comment responses are restricted to those
    ids first, so only the videos to be stored are enriched and scored.
    `responses` may hold the cycle's responses by kind, already read.
    """
    resp = responses or {k: of_cycle(t.responses(k), cycle) for k in ("videos", "channels", "comments")}
    videos = fl.flatten_videos(resp["videos"], only_ids)
    comments = resp["comments"]
    if only_ids is not None:
        comments = comments.join(only_ids.withColumnRenamed("video_id", "request_key"), "request_key", "left_semi")
    channels = fl.flatten_channels(resp["channels"])
    summary = comment_summary(t, comments, scorer)
    rows = en.enrich_with_comments(en.enrich_with_channels(videos, channels), summary)
    return rows.withColumn("added_at", F.lit(as_of)).select(*VIDEO_COLUMNS)


def build_video_details(spark: SparkSession, root: str, cycle=None, as_of: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    c = _cycle(t, cycle)
    return video_details(t, c, as_of if as_of is not None else cycle_as_of(t, c))


def chart_residency(spark: SparkSession, root: str) -> DataFrame:
    return ch.chart_residency(top_trending(spark, root))


def multi_region_trending(spark: SparkSession, root: str) -> DataFrame:
    return ch.multi_region_trending(top_trending(spark, root))


def chart_spread(spark: SparkSession, root: str) -> DataFrame:
    return ch.chart_spread(top_trending(spark, root))


def time_to_first_chart(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ch.time_to_first_chart(ids.top_trending(fl.chart_items(t.responses("charts"))), parsed_videos(t.videos()))


def approx_distinct_trending(spark: SparkSession, root: str) -> DataFrame:
    return ch.approx_distinct_trending(top_trending(spark, root))


def unpolled_stored_videos(spark: SparkSession, root: str) -> DataFrame:
    """Stored videos no successful counters response ever returned, with their last parsed snapshot."""
    t = Tables(spark, root)
    items = successful(t.responses("counters")).select(F.explode("items").alias("item"))
    returned = items.select(F.col("item.id").alias("video_id")).where(F.col("video_id").isNotNull()).distinct()
    last = parsed_snapshots(t.statistics()).groupBy("video_id").agg(F.max("fetch_timestamp").alias("last_snapshot"))
    return t.stored_ids().join(returned, "video_id", "left_anti").join(last, "video_id", "left")


def channel_dimension(channel_responses: DataFrame) -> DataFrame:
    """Newest attributes per channel with first and last sighting and the cycles it appeared in."""
    rows = fl.channel_rows(channel_responses)
    newest = F.struct("fetched_ts", "position")
    return rows.groupBy("channel_id").agg(
        F.max_by(F.struct(*fl.CHANNEL_ATTRS[1:]), newest).alias("v"),
        F.min("fetched_ts").alias("first_seen"),
        F.max("fetched_ts").alias("last_seen"),
        F.count_distinct("cycle_id").alias("cycles"),
    ).select("channel_id", "v.*", "first_seen", "last_seen", "cycles")
