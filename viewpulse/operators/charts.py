"""Chart history reports over top-trending entries of every cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import hours_between


def chart_residency(top: DataFrame) -> DataFrame:
    """Per video and region: distinct pages listing it, best rank, first and last sighting."""
    return top.groupBy("video_id", "region").agg(
        F.count_distinct("cycle_id", "fetched_at").alias("pages"),
        F.min("rank").alias("best_rank"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def multi_region_trending(top: DataFrame) -> DataFrame:
    """Per video: how many polled regions it trended in, which ones, and in how many cycles."""
    return top.groupBy("video_id").agg(
        F.count_distinct("region").alias("regions"),
        F.sort_array(F.collect_set("region")).alias("region_list"),
        F.count_distinct("cycle_id").alias("cycles"),
    )


def time_to_first_chart(top: DataFrame, parsed_videos: DataFrame) -> DataFrame:
    """Hours from publication to a stored video's first chart appearance (negative kept)."""
    first = top.groupBy("video_id").agg(F.min(F.struct("fetched_at", "region")).alias("f"))
    v = parsed_videos.select("video_id", "published_at")
    return first.join(v, "video_id", "inner").select(
        "video_id",
        "published_at",
        F.col("f.fetched_at").alias("first_chart"),
        F.col("f.region").alias("first_region"),
        hours_between(F.col("f.fetched_at"), F.col("published_at")).alias("hours_to_chart"),
    )


def approx_distinct_trending(top: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trending videos per region (HyperLogLog++, relative error rsd)."""
    return top.groupBy("region").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("estimated_videos")
    )


def chart_spread(top: DataFrame) -> DataFrame:
    """Per pair of regions: how many videos charted in both, which region had them first, and by how long.

    A video enters a region with the first cycle that lists it there; a cycle counts as a
    whole from its earliest fetch. A video has at most one entry for each polled region.
    """
    top = top.where(F.col("video_id").isNotNull())
    starts = top.groupBy("cycle_id").agg(F.min("fetched_at").alias("start"))
    entries = top.select("video_id", "region", "cycle_id").distinct().join(starts, "cycle_id")
    entries = entries.groupBy("video_id", "region").agg(F.min("start").alias("entry"))
    sizes = entries.groupBy("region").agg(F.count("*").alias("n"))  # one row for each polled region
    side = lambda rows, s: rows.withColumnsRenamed({c: f"{c}_{s}" for c in rows.columns if c != "video_id"})
    pairs = side(sizes, "a").join(side(sizes, "b"), F.col("region_a") < F.col("region_b"))
    both = side(entries, "a").join(side(entries, "b"), "video_id").where("region_a < region_b")
    shared = both.groupBy("region_a", "region_b").agg(
        F.count("*").alias("videos"),
        F.count_if(F.col("entry_a") < F.col("entry_b")).alias("a_first"),
        F.count_if(F.col("entry_a") > F.col("entry_b")).alias("b_first"),
        F.count_if(F.col("entry_a") == F.col("entry_b")).alias("together"),
        F.median(hours_between(F.col("entry_b"), F.col("entry_a"))).alias("median_lead_hours"),
    )
    counts = ["videos", "a_first", "b_first", "together"]
    return pairs.join(shared, ["region_a", "region_b"], "left").fillna(0, counts).select(
        "region_a", "region_b", *counts,
        (F.col("videos") / (F.col("n_a") + F.col("n_b") - F.col("videos"))).alias("overlap"),
        "median_lead_hours",
    )
