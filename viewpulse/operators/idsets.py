"""Id sets of one ingest cycle: trending, new, tracked, channels to fetch.

All are one-column DataFrames built with joins; none is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Regions polled by default.
DEFAULT_REGIONS = ("IN", "US", "GB", "JP", "BR")
# Chart entries kept per page.
TOP_K = 50


def regional_charts(items: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Chart entries of the configured regions only; codes compare exactly."""
    return items.where(F.col("region").isin(list(regions)))


def top_trending(items: DataFrame, k: int = TOP_K, regions=DEFAULT_REGIONS) -> DataFrame:
    """The k best-ranked entries of every page; the rank is the API's position, unique per page."""
    return regional_charts(items, regions).where(F.col("rank") <= k)


def trending_ids(items: DataFrame, cycle_id, k: int = TOP_K, regions=DEFAULT_REGIONS) -> DataFrame:
    """Distinct ids on the cycle's top-k chart entries across the polled regions."""
    top = top_trending(items.where(F.col("cycle_id") == F.lit(cycle_id)), k, regions)
    return top.select("video_id").where(F.col("video_id").isNotNull()).distinct()


def new_video_ids(trending: DataFrame, existing: DataFrame) -> DataFrame:
    return trending.join(existing, "video_id", "left_anti")


def tracked_video_ids(existing: DataFrame, trending: DataFrame) -> DataFrame:
    return existing.select("video_id").unionByName(trending.select("video_id")).distinct()


def restrict_to_ids(rows: DataFrame, ids: DataFrame, key: str = "video_id") -> DataFrame:
    """Rows whose key is in the id set (a semi join, so rows are never repeated)."""
    return rows.join(ids.withColumnRenamed("video_id", key) if key != "video_id" else ids, key, "left_semi")


def distinct_channel_ids(videos: DataFrame) -> DataFrame:
    return videos.select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
