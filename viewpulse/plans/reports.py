"""Report plans over a table root: label summaries, text and tag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import early
from viewpulse.operators import features as feat
from viewpulse.operators import labels as lab
from viewpulse.operators import models
from viewpulse.operators import reports as rp
from viewpulse.operators.flatten import flatten_videos
from viewpulse.operators.snapshots import valid_snapshots
from viewpulse.plans.common import Tables
from viewpulse.plans.ingest import top_trending


def _labels(t: Tables) -> DataFrame:
    return lab.trend_labels(t.videos(), t.statistics())


def channel_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.channel_trend_summary(_labels(t), t.videos())


def category_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.category_trend_summary(_labels(t), t.videos())


def sentiment_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.sentiment_by_bucket(_labels(t), t.videos())


def text_cleaning_loss(spark: SparkSession, root: str) -> DataFrame:
    return rp.text_cleaning_loss(Tables(spark, root).videos())


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return rp.tag_frequencies(Tables(spark, root).videos())


def known_videos(t: Tables, column: str) -> DataFrame:
    """A column of every known video: as stored or, for one not stored yet, from its landed details."""
    stored = t.videos().select("video_id", column)
    landed = flatten_videos(t.responses("videos")).select("video_id", column).join(stored, "video_id", "left_anti")
    return stored.unionByName(landed)


def weekly_tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Rising and falling tags of charting videos."""
    return rp.weekly_tag_trends(top_trending(spark, root), known_videos(Tables(spark, root), "tags"))


def approx_top_tags(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return rp.approx_top_tags(Tables(spark, root).videos(), k)


def corpus_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rp.corpus_vocabulary(feat.build_corpus(t.videos(), t.statistics()))


def train_trend_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.train_trend_classifier(t.videos(), t.statistics())


def trend_classifier_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.trend_classifier_quality(t.videos(), t.statistics())


def predict_days_to_peak(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.predict_days_to_peak(t.videos(), t.statistics())


def days_to_peak_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.days_to_peak_quality(t.videos(), t.statistics())


def early_training_set(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return early.early_training_set(t.videos(), t.statistics())


def view_velocity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return early.view_velocity(valid_snapshots(t.videos(), t.statistics()))


def channel_history(spark: SparkSession, root: str) -> DataFrame:
    return rp.channel_history(Tables(spark, root).responses("channels"))
