"""Rebuilding the stored tables, features and corpus from the legacy extracts and every landed response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import labels as lab
from viewpulse.plans import features, jobs
from viewpulse.plans.common import Tables
from viewpulse.plans.legacy import default_as_of
from viewpulse.session import scratch_path
from viewpulse.sources.tables import create_tables, path_exists, table_path


def rebuild(spark: SparkSession, landing: str, root: str, as_of: str | None = None) -> DataFrame:
    """Build all tables under root, which must not hold stored videos yet, from what lies under landing.

    The legacy extracts come first, as in import_legacy, then all cycles, as in replay_all_cycles.
    The feature table and the corpus are published under root/features and root/corpus, malformed
    items under root with their reasons. Returns the (video_id, cycle_id) that cycles added.
    """
    t = Tables(spark, root, landing=landing)
    if path_exists(spark, table_path(root, t.names.videos)):
        raise ValueError(f"{root} already holds stored videos; rebuild into a new folder")
    create_tables(spark, root)
    jobs.import_legacy(spark, root, t.legacy_master(), t.legacy_daily(), as_of or default_as_of(t))
    added = jobs.replay_all_cycles(spark, root, landing)
    features.feature_job(spark, root, f"{root}/features")
    features.corpus_job(spark, root, f"{root}/corpus")
    return added


def rebuild_from_sources(spark: SparkSession, landing: str, root: str | None = None, as_of: str | None = None) -> DataFrame:
    """Rebuild everything (see rebuild) and list each video with the cycle that added it, its snapshots and labels.

    root defaults to a fresh folder under the session's checkpoint folder. Videos of the legacy
    extracts have no cycle; those without valid snapshots have no labels.
    """
    root = root or scratch_path(spark, "rebuilt")
    added = rebuild(spark, landing, root, as_of)
    t = Tables(spark, root)
    counts = t.statistics().groupBy("video_id").agg(F.count("*").alias("snapshots"))
    labels = lab.trend_labels(t.videos(), t.statistics()).select("video_id", "peak_view_count", "will_trend", "performance_bucket")
    rows = t.stored_ids().join(added, "video_id", "left").join(counts, "video_id", "left").join(labels, "video_id", "left")
    return rows.select(
        "video_id", "cycle_id", F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
        "peak_view_count", "will_trend", "performance_bucket",
    )
