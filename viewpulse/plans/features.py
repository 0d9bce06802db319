"""Feature, label and history plans over a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.numbers import duration_seconds as duration_seconds_of
from viewpulse.functions.text import title_length, word_count
from viewpulse.functions.timefmt import parse_utc
from viewpulse.operators import features as feat
from viewpulse.operators import labels as lab
from viewpulse.operators import snapshots as snap
from viewpulse.plans.common import Tables
from viewpulse.session import stored
from viewpulse.sources.tables import publish_view, read_features, write_corpus, write_features


def trend_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab.trend_labels(t.videos(), t.statistics())


def approx_trend_labels(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    t = Tables(spark, root)
    return lab.trend_labels(t.videos(), t.statistics(), approx_accuracy=accuracy)


def trend_threshold(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab.trend_threshold(t.videos(), t.statistics())


def bucket_edges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab.bucket_edges(t.videos(), t.statistics())


def approx_bucket_edges(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    t = Tables(spark, root)
    return lab.bucket_edges(t.videos(), t.statistics(), approx_accuracy=accuracy)


def days_to_peak(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lab.days_to_peak(t.videos(), t.statistics())


def peak_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Each valid snapshot row with its video's highest view count over the whole history."""
    t = Tables(spark, root)
    peaks = stored(lab.valid_video_peaks(t.videos(), t.statistics()).select("video_id", "peak_view_count"), "video-peaks")
    rows = snap.parsed_snapshots(t.statistics()).select("video_id", "fetch_timestamp", "view_count")
    return rows.join(peaks, "video_id", "inner")


def join_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.join_snapshots(t.videos(), t.statistics())


def valid_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.valid_snapshots(t.videos(), t.statistics())


def video_ages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.video_ages(snap.valid_snapshots(t.videos(), t.statistics()))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored time text with its UTC parse (null when unparsable)."""
    t = Tables(spark, root)
    v = t.videos()
    texts = (
        v.select(F.col("published_at").alias("raw"))
        .unionByName(v.select(F.col("channel_published_at").alias("raw")))
        .unionByName(t.statistics().select(F.col("fetch_timestamp").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select("raw", parse_utc(F.col("raw")).alias("parsed"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return feat.clean_video_text(Tables(spark, root).videos())


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    v = Tables(spark, root).videos()
    return v.select("video_id", duration_seconds_of(F.col("duration")).alias("duration_seconds"))


def title_tag_features(spark: SparkSession, root: str) -> DataFrame:
    c = feat.clean_video_text(Tables(spark, root).videos(), ["title", "tags"])
    return c.select("video_id", title_length(F.col("title")).alias("title_length"),
                    word_count(F.col("tags")).alias("tag_count"))


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as a DataFrame (see feature_job to publish it)."""
    t = Tables(spark, root)
    return feat.build_features(t.videos(), t.statistics())


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.build_corpus(t.videos(), t.statistics())


def feature_job(spark: SparkSession, root: str, out: str, view: str | None = None) -> DataFrame:
    """Build the feature table from a table root and publish it under out; returns the build.

    A catalog view of the given name then leads to this build, in place of earlier ones.
    """
    write_features(build_features(spark, root), out)
    if view:
        publish_view(spark, view, out)
    return read_features(spark, out)


def corpus_job(spark: SparkSession, root: str, out: str, view: str | None = None) -> DataFrame:
    """Build the corpus from a table root and publish it as text under out.

    Returns the published (video_id, line) rows, materialised once. A catalog view of the given
    name then leads to the published text.
    """
    lines = stored(build_corpus(spark, root), "corpus-lines")
    write_corpus(lines, out)
    if view:
        publish_view(spark, view, out, "text")
    return lines


def view_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.view_deltas(snap.valid_snapshots(t.videos(), t.statistics()))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    return snap.counter_regressions(view_deltas(spark, root))


def daily_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.daily_last_snapshot(snap.valid_snapshots(t.videos(), t.statistics()))


def latest_counters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.latest_counters(t.statistics(), t.stored_ids())


def views_at_age(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.views_at_age(snap.valid_snapshots(t.videos(), t.statistics()))


def orphan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.orphan_snapshots(t.statistics(), t.stored_ids())


def snapshot_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return snap.snapshot_duplicates(Tables(spark, root).statistics())


def videos_without_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return snap.videos_without_snapshots(t.videos(), t.statistics())


def scan_video_table(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).videos()


def scan_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).statistics()


def existing_video_ids(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).stored_ids()
