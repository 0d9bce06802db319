"""Unbroken stays on a chart, and what follows from them: survival and time shared by regions.

A region has one chart page for each poll, so numbering a region's pages, or one video's
pages in a region, is bounded by the number of polls, however popular a video is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import MICROS_PER_HOUR, hours_between

MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def known_entries(top: DataFrame) -> DataFrame:
    """Chart entries that name a video and whose fetch time is known."""
    return top.where(F.col("video_id").isNotNull() & F.col("fetched_at").isNotNull())


def chart_runs(top: DataFrame, missed: int = 0) -> DataFrame:
    """One row per unbroken stay of a video on a region's chart.

    A run goes on while at most `missed` of the region's pages in a row lack the video, and is
    ongoing if no more than that follow its last page. Failed and empty pages are no pages.
    """
    listed = known_entries(top)
    region = Window.partitionBy("region")
    pages = listed.select("region", "fetched_at").distinct().select(
        "*", F.row_number().over(region.orderBy("fetched_at")).alias("page"), F.count("*").over(region).alias("n_pages")
    )
    seen = listed.groupBy("region", "video_id", "fetched_at").agg(F.min("rank").alias("rank")).join(pages, ["region", "fetched_at"])
    in_order = Window.partitionBy("region", "video_id").orderBy("page")
    starts = F.coalesce(F.col("page") - F.lag("page").over(in_order) > missed + 1, F.lit(True))
    runs = seen.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    runs = runs.groupBy("region", "video_id", "run").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("pages"),
        F.min("rank").alias("best_rank"),
        (F.max("n_pages") - F.max("page") <= missed).alias("ongoing"),
    )
    return runs.select(
        "region", "video_id", "first_seen", "last_seen", "pages", "best_rank",
        hours_between(F.col("last_seen"), F.col("first_seen")).alias("hours"), "ongoing",
    )


def chart_survival(runs: DataFrame) -> DataFrame:
    """Per region and number of days: the estimated share of runs that last longer (Kaplan and Meier, 1958).

    Runs that are still going on count among those at risk for as long as they have been seen, and
    never as ended.
    """
    days = F.floor(F.col("hours") / 24).cast("long")
    counts = runs.groupBy("region", days.alias("days")).agg(
        F.count_if(~F.col("ongoing")).alias("ended"), F.count_if("ongoing").alias("still_charting")
    )
    by_days = Window.partitionBy("region").orderBy("days")  # a row for each length in days
    longer = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counts = counts.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_charting")).over(longer))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days)
    return counts.select("region", "days", "at_risk", "ended", "still_charting", lasting.alias("survival"))


def _side(rows: DataFrame, name: str, *shared: str) -> DataFrame:
    return rows.withColumnsRenamed({c: f"{c}_{name}" for c in rows.columns if c not in shared})


def shared_chart_time(runs: DataFrame) -> DataFrame:
    """Per pair of regions: the hours that the same videos were on both charts at once.

    Runs are cut at the weeks' borders and meet only within a week, so that a video with a
    long history of short runs doesn't pair all of them.
    """
    low, high = F.unix_micros("first_seen"), F.unix_micros("last_seen")
    spans = runs.select("region", "video_id", low.alias("low"), high.alias("high"))
    hours = lambda micros: F.sum(micros.cast("decimal(38,0)")).cast("double") / MICROS_PER_HOUR
    totals = spans.groupBy("region").agg(hours(F.col("high") - F.col("low")).alias("hours"))  # a row for each region
    pairs = _side(totals, "a").join(_side(totals, "b"), F.col("region_a") < F.col("region_b"))

    week = lambda c: F.floor(F.col(c) / MICROS_PER_WEEK)
    parts = spans.where("high > low").withColumn("week", F.explode(F.sequence(week("low"), week("high"))))
    parts = parts.withColumns({
        "low": F.greatest("low", F.col("week") * MICROS_PER_WEEK), "high": F.least("high", (F.col("week") + 1) * MICROS_PER_WEEK)
    })
    key = ["video_id", "week"]
    both = _side(parts, "a", *key).join(_side(parts, "b", *key), key).where("region_a < region_b")
    both = both.withColumn("shared", F.least("high_a", "high_b") - F.greatest("low_a", "low_b")).where("shared > 0")
    videos = both.groupBy("region_a", "region_b", "video_id").agg(F.sum("shared").alias("shared"))
    shared = videos.groupBy("region_a", "region_b").agg(F.count("*").alias("videos"), hours(F.col("shared")).alias("shared_hours"))
    found = pairs.join(shared, ["region_a", "region_b"], "left").fillna(0, ["videos", "shared_hours"])
    either = F.nullif(F.col("hours_a") + F.col("hours_b") - F.col("shared_hours"), F.lit(0.0))
    return found.select(
        "region_a", "region_b", "videos", "shared_hours", "hours_a", "hours_b", (F.col("shared_hours") / either).alias("overlap")
    )
