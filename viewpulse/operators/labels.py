"""Peaks, days to peak, quantile edges and trend labels.

Plan: aggregate the parsed snapshots per video (count, peak, first fetch at
the peak) before joining the videos, so the hot video is combined map-side;
compute the quantile edges from that per-video table, weighting each video by
its snapshot rows; broadcast the single row of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import days_since_published
from viewpulse.operators.snapshots import parsed_snapshots, parsed_videos
from viewpulse.session import stored
from viewpulse.sources.schemas import BUCKET_ORDER

# Quantiles that bound the four performance buckets.
EDGE_QUANTILES = (0.0, 0.5, 0.75, 0.9, 1.0)
TREND_QUANTILE = 0.75


def video_peaks(parsed: DataFrame) -> DataFrame:
    """Per video: rows, highest non-null view count and the earliest fetch at it."""
    has_views = F.col("view_count").isNotNull()
    first_at_peak = F.struct(F.col("view_count"), -F.unix_micros("fetch_timestamp"))
    return parsed.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max("view_count").alias("peak_view_count"),
        F.max_by(F.when(has_views, F.col("fetch_timestamp")), F.when(has_views, first_at_peak)).alias(
            "peak_fetch"
        ),
    )


def valid_video_peaks(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Per-video peaks over valid snapshots only, with days_to_peak.

    One row per video in the valid history; orphan snapshots, videos whose
    publication does not parse and unparsable fetch rows change nothing.
    """
    peaks = video_peaks(parsed_snapshots(stats))
    v = parsed_videos(videos).select("video_id", "published_at")
    return peaks.join(v, "video_id", "inner").select(
        "video_id",
        "published_at",
        "n_snapshots",
        "peak_view_count",
        "peak_fetch",
        days_since_published(F.col("peak_fetch"), F.col("published_at")).alias("days_to_peak"),
    )


def weighted_edges(peaks: DataFrame, quantiles=EDGE_QUANTILES) -> DataFrame:
    """One row with `edges`: linearly interpolated quantiles of the peak over valid rows.

    Each video weighs by its row count, which equals the quantile over the
    snapshot rows each carrying their video's peak. Distinct peaks are range
    partitioned, and running sums are taken inside the partitions and over
    their totals, so no task holds all peaks. No values give null edges.
    """
    weights = peaks.where(F.col("peak_view_count").isNotNull()).groupBy("peak_view_count").agg(F.sum("n_snapshots").alias("n"))
    ranged = weights.repartitionByRange("peak_view_count").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "peak-weights")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("part").orderBy("peak_view_count").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("ahead") + F.col("in_part_upto")
    total = ranged.agg(F.sum("n").alias("rows"))
    values = ranged.withColumn("in_part_upto", F.sum("n").over(inside)).join(parts, "part").crossJoin(F.broadcast(total))
    aggs = []
    for i, q in enumerate(quantiles):
        at = F.lit(float(q)) * (F.col("rows") - 1)
        aggs += [
            F.min(F.when(upto > F.floor(at), F.col("peak_view_count"))).alias(f"lo{i}"),
            F.min(F.when(upto > F.ceil(at), F.col("peak_view_count"))).alias(f"hi{i}"),
        ]
    edges = []
    for i, q in enumerate(quantiles):
        at, lo, hi = F.lit(float(q)) * (F.col("rows") - 1), F.col(f"lo{i}"), F.col(f"hi{i}")
        edges.append(F.when(lo == hi, lo.cast("double")).otherwise((F.ceil(at) - at) * lo + (at - F.floor(at)) * hi))
    found = values.agg(F.max("rows").alias("rows"), *aggs)
    return found.select(F.when(F.col("rows").isNotNull(), F.array(*edges)).alias("edges"), "rows")


def approx_edges(rows: DataFrame, quantiles=EDGE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quantile edges from a mergeable sketch over valid snapshot rows carrying their peak.

    For peaks too many for exact quantiles: the sketch is combined map-side
    and its rank error is 1/accuracy. The 0 and 1 edges are the exact minimum
    and maximum.
    """
    has_peak = rows.where(F.col("peak_view_count").isNotNull())
    inner = [q for q in quantiles if 0.0 < q < 1.0]
    sketch = F.percentile_approx(
        F.col("peak_view_count"), F.array(*[F.lit(float(q)) for q in inner]), accuracy
    )
    agg = has_peak.agg(
        F.min("peak_view_count").alias("lo"),
        F.max("peak_view_count").alias("hi"),
        sketch.alias("mid"),
        F.count(F.lit(1)).alias("rows"),
    )
    parts = []
    i = 0
    for q in quantiles:
        if q <= 0.0:
            parts.append(F.col("lo"))
        elif q >= 1.0:
            parts.append(F.col("hi"))
        else:
            parts.append(F.col("mid")[i])
            i += 1
    edges = F.when(F.col("rows") > 0, F.array(*[p.cast("double") for p in parts]))
    return agg.select(edges.alias("edges"), "rows")


def rows_with_peak(peaks: DataFrame, stats: DataFrame) -> DataFrame:
    """Valid snapshot rows, each carrying its video's peak (the quantiles' population)."""
    return parsed_snapshots(stats).select("video_id").join(
        peaks.select("video_id", "peak_view_count"), "video_id", "inner"
    )


def sketched_edges(peaks: DataFrame, stats: DataFrame, accuracy: int) -> DataFrame:
    return approx_edges(rows_with_peak(peaks, stats), accuracy=accuracy)


def edges_table(edges: DataFrame, quantiles=EDGE_QUANTILES) -> DataFrame:
    """One row per quantile: q and edge (null edges when there are no values)."""
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("edges").alias("edge"))
    empty = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(None).cast("double").alias("edge")) for q in quantiles])
    rows = F.when(F.col("edges").isNull(), empty).otherwise(pairs)
    return edges.select(F.explode(rows).alias("e")).select(
        F.col("e.q").cast("double").alias("q"), F.col("e.edge").cast("double").alias("edge")
    )


def will_trend(peak: Column, threshold: Column) -> Column:
    """1 when the peak is at or above the threshold, else 0 (also for a null peak)."""
    return F.when(peak >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("long")


def performance_bucket(peak: Column, q50: Column, q75: Column, q90: Column) -> Column:
    """Bucket by closed right edges; with equal edges the lowest matching bucket wins."""
    standard, popular, high, viral = BUCKET_ORDER
    return (
        F.when(peak.isNull(), F.lit(None).cast("string"))
        .when(peak <= q50, F.lit(standard))
        .when(peak <= q75, F.lit(popular))
        .when(peak <= q90, F.lit(high))
        .otherwise(F.lit(viral))
    )


def label_videos(peaks: DataFrame, edges: DataFrame, quantiles=EDGE_QUANTILES) -> DataFrame:
    """Attach will_trend and performance_bucket to per-video peaks (one broadcast row of edges)."""
    idx = {q: i for i, q in enumerate(quantiles)}
    e = F.col("_edges")
    q50, q75, q90 = e[idx[0.5]], e[idx[TREND_QUANTILE]], e[idx[0.9]]
    peak = F.col("peak_view_count")
    return peaks.crossJoin(F.broadcast(edges.select(F.col("edges").alias("_edges")))).select(
        *[c for c in peaks.columns],
        will_trend(peak, q75).alias("will_trend"),
        performance_bucket(peak, q50, q75, q90).alias("performance_bucket"),
    )


def trend_labels(videos: DataFrame, stats: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per video with valid snapshots: rows, peak, days to peak, trend label and bucket."""
    peaks = stored(valid_video_peaks(videos, stats), "video-peaks")
    edges = sketched_edges(peaks, stats, approx_accuracy) if approx_accuracy else weighted_edges(peaks)
    return label_videos(peaks, edges).select(
        "video_id", "n_snapshots", "peak_view_count", "days_to_peak", "will_trend", "performance_bucket"
    )


def trend_threshold(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """The exact 0.75-quantile of the peak over valid rows, and the number of rows."""
    edges = weighted_edges(valid_video_peaks(videos, stats), quantiles=(TREND_QUANTILE,))
    return edges.select(
        F.col("edges")[0].cast("double").alias("threshold"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def bucket_edges(videos: DataFrame, stats: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Exact (or sketched) edges at 0, 0.5, 0.75, 0.9 and 1, one row per quantile."""
    peaks = stored(valid_video_peaks(videos, stats), "video-peaks")
    edges = sketched_edges(peaks, stats, approx_accuracy) if approx_accuracy else weighted_edges(peaks)
    return edges_table(edges)


def days_to_peak(videos: DataFrame, stats: DataFrame) -> DataFrame:
    """Per video: peak, the earliest fetch at the peak and the age in days at it."""
    return valid_video_peaks(videos, stats).select("video_id", "peak_view_count", "peak_fetch", "days_to_peak")
