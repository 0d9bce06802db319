"""Charting videos by place and time: subtotals, and distinct counts over any span of days.

Distinct counts don't add up over days, so each region and day keeps a sketch of its videos.
Sketches merge, also with copies of themselves: a day may be summarised again, or in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.chart_runs import known_entries

#: A sketch has 2^14 buckets: a relative error of 0.8 percent (one standard deviation), in 16 KB at most.
SKETCH_BITS = 14


def trend_report(top: DataFrame, categories: DataFrame) -> DataFrame:
    """Charting videos, entries and best rank by region, category and week, with every subtotal.

    categories has (video_id, category_id). The flags all_* tell which columns a row sums over; those
    are null, as is the category of a video that has none.
    """
    week = F.date_trunc("week", "fetched_at").cast("date").alias("week_start")
    known = categories.groupBy("video_id").agg(F.min("category_id").alias("category_id"))
    # a popular video's entries are summed up before anything is counted by several columns
    entries = known_entries(top).groupBy("region", "video_id", week).agg(F.count("*").alias("entries"), F.min("rank").alias("best_rank"))
    summed = lambda c: F.grouping(c) == 1
    return entries.join(known, "video_id", "left").cube("region", "category_id", "week_start").agg(
        summed("region").alias("all_regions"),
        summed("category_id").alias("all_categories"),
        summed("week_start").alias("all_weeks"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("entries").alias("entries"),
        F.min("best_rank").alias("best_rank"),
    )


def daily_sketches(top: DataFrame) -> DataFrame:
    """Per region and UTC date: a sketch of the videos on its chart pages."""
    day = F.to_date("fetched_at").alias("day")
    return known_entries(top).groupBy("region", day).agg(F.hll_sketch_agg("video_id", SKETCH_BITS).alias("videos"))


def distinct_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Per region: the estimated number of distinct videos from one date to another, both included."""
    within = sketches.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = within.groupBy("region").agg(F.hll_union_agg("videos").alias("videos"))
    return merged.select("region", F.hll_sketch_estimate("videos").cast("double").alias("estimated_videos"))


def rolling_distinct(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Per region and date: the estimated number of distinct videos on it and the days - 1 dates before.

    Covers every date from a region's first to its last, also those without pages.
    """
    merged = lambda rows: rows.groupBy("region", "day").agg(F.hll_union_agg("videos").alias("videos"))
    span = sketches.groupBy("region").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("region", F.explode(F.sequence("first", "last")).alias("day"))
    reach = F.sequence("day", F.date_add("day", days - 1))
    spans = merged(merged(sketches).select("region", "videos", F.explode(reach).alias("day")))
    estimate = F.coalesce(F.hll_sketch_estimate("videos"), F.lit(0)).cast("double")
    return calendar.join(spans, ["region", "day"], "left").select("region", "day", estimate.alias("estimated_videos"))
