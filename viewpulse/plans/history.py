"""Plans over a table root that follow charts, channels, views and tags through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import chart_runs as runs
from viewpulse.operators import growth, history, tag_influence
from viewpulse.operators import trending_days as days_
from viewpulse.operators.snapshots import daily_last_snapshot, valid_snapshots
from viewpulse.plans.common import Tables
from viewpulse.plans.ingest import top_trending
from viewpulse.plans.reports import known_videos
from viewpulse.session import scratch_path, stored


def chart_runs(spark: SparkSession, root: str, missed: int = 0) -> DataFrame:
    """Unbroken stays on the polled regions' charts."""
    return runs.chart_runs(top_trending(spark, root), missed)


def chart_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long videos stay charted, counting those still on the chart."""
    return runs.chart_survival(chart_runs(spark, root))


def shared_chart_time(spark: SparkSession, root: str) -> DataFrame:
    """For how many hours two regions' charts list the same videos."""
    return runs.shared_chart_time(stored(chart_runs(spark, root), "chart-runs"))


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Charting videos by region, category and week, with every subtotal."""
    return days_.trend_report(top_trending(spark, root), known_videos(Tables(spark, root), "category_id"))


def store_trending_days(spark: SparkSession, root: str, path: str) -> None:
    """Add the daily summaries of a root's chart pages to the table at path; pages summarised before change nothing."""
    days_.daily_sketches(top_trending(spark, root)).write.mode("append").parquet(path)


def rolling_distinct_trending(spark: SparkSession, root: str, days: int = 28, summaries: str | None = None) -> DataFrame:
    """Distinct charting videos of each region in the `days` dates up to each date.

    Daily summaries are stored at the path `summaries` (by default a fresh folder), where
    trending_days.distinct_between answers any other range of dates.
    """
    path = summaries or scratch_path(spark, "trending-days")
    store_trending_days(spark, root, path)
    return days_.rolling_distinct(spark.read.parquet(path), days)


def snapshot_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid snapshot with the channel counts known at the time."""
    t = Tables(spark, root)
    valid = valid_snapshots(t.videos(), t.statistics())
    return history.snapshot_channel_counts(valid, t.videos(), t.responses("channels"))


def view_growth_phases(spark: SparkSession, root: str, penalty: float = 0.05) -> DataFrame:
    """Phases of steady growth in each video's daily views."""
    t = Tables(spark, root)
    return growth.view_growth_phases(daily_last_snapshot(valid_snapshots(t.videos(), t.statistics())), penalty)


def leading_tags(spark: SparkSession, root: str) -> DataFrame:
    """Which tags channels take up before they turn to new ones."""
    return tag_influence.leading_tags(Tables(spark, root).videos())
