"""The stored tables: declaration, scans, insert-only appends and versioned outputs.

A table root is a folder holding one Parquet table per name (see TableNames).
Nothing here deletes data: appends add files, and the feature table and corpus
are published as new builds next to the earlier ones.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.session import stored as staged
from viewpulse.sources.schemas import STATISTICS_SCHEMA, VIDEO_COLUMNS, VIDEO_SCHEMA


@dataclass(frozen=True)
class TableNames:
    """Folder names of the tables under a root; each is read as `<root>/<name>.parquet`."""

    videos: str = "video_rows"
    statistics: str = "snapshots"
    charts: str = "chart_pages"
    video_responses: str = "video_payloads"
    channel_responses: str = "channel_payloads"
    comment_responses: str = "comment_payloads"
    counter_responses: str = "counter_payloads"
    legacy_master: str = "legacy_master"
    legacy_daily: str = "legacy_daily"
    lexicon: str = "lexicon"
    channels: str = "channel_dimension"
    rejects: str = "ingest_rejects"
    cycles_done: str = "cycles_done"


NAMES = TableNames()

SCHEMAS: dict[str, StructType] = {"videos": VIDEO_SCHEMA, "statistics": STATISTICS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def create_tables(spark: SparkSession, root: str, names: TableNames = NAMES) -> None:
    """Declare the video and snapshot tables under root; existing tables are left as they are."""
    for kind, schema in SCHEMAS.items():
        path = table_path(root, getattr(names, kind))
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def scan_table(spark: SparkSession, root: str, kind: str, names: TableNames = NAMES) -> DataFrame:
    """Full scan of 'videos' or 'statistics' with the declared schema."""
    return spark.read.schema(SCHEMAS[kind]).parquet(table_path(root, getattr(names, kind)))


def scan_videos(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    return scan_table(spark, root, "videos", names)


def scan_statistics(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    return scan_table(spark, root, "statistics", names)


def existing_video_ids(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    """Distinct non-null stored ids; empty when the video table does not exist yet.

    Any other read failure is raised, so a broken table never looks empty.
    """
    try:
        videos = scan_videos(spark, root, names)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], "video_id string")
    return videos.select("video_id").where(F.col("video_id").isNotNull()).distinct()


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage before writing to a table the plan reads (files in the checkpoint folder)."""
    return staged(df, "batch")


def append_videos(spark: SparkSession, batch: DataFrame, root: str, names: TableNames = NAMES) -> dict:
    """Insert-only merge: add batch rows whose id is not stored; never update a stored row.

    Rows with a null id are rejected and counted; an id repeated in the batch
    is added once. Running the same merge again adds nothing.
    """
    path = table_path(root, names.videos)
    create_tables(spark, root, names)
    batch = batch.select(*VIDEO_COLUMNS)
    stored = existing_video_ids(spark, root, names)
    keyed = batch.where(F.col("video_id").isNotNull()).dropDuplicates(["video_id"])
    to_add = _materialise(keyed.join(stored, "video_id", "left_anti"))
    counts = batch.agg(
        F.count(F.lit(1)).alias("batch"), F.count_if(F.col("video_id").isNull()).alias("rejected")
    ).first()
    added = to_add.count()
    if added:
        to_add.write.mode("append").parquet(path)
    return {"batch": counts["batch"], "rejected_null_id": counts["rejected"], "added": added}


def unstored_snapshots(stored: DataFrame, batch: DataFrame, bounds=None) -> DataFrame:
    """Batch rows whose (video_id, fetch_timestamp) pair is not stored yet, nulls equal.

    `bounds` = (lowest, highest, has_null) of the batch's fetch texts lets the
    scan of the history skip row groups outside the batch's range; any stored
    row equal to a batch text lies inside it.
    """
    pairs = stored.select("video_id", "fetch_timestamp")
    if bounds is not None:
        lo, hi, has_null = bounds
        keep = F.col("fetch_timestamp").between(lo, hi) if lo is not None else F.lit(False)
        if has_null:
            keep = keep | F.col("fetch_timestamp").isNull()
        pairs = pairs.where(keep)
    # Inside a struct nulls are equal, and the join finds the pairs where distinct() has dealt them.
    pairs = pairs.select(F.struct("video_id", "fetch_timestamp").alias("pair")).distinct()
    return batch.join(pairs, F.struct(batch["video_id"], batch["fetch_timestamp"]) == pairs["pair"], "left_anti")


def append_statistics(
    spark: SparkSession, batch: DataFrame, root: str, names: TableNames = NAMES, return_added: bool = False
) -> dict:
    """Append snapshots without dedup, skipping only pairs already stored, so retries are safe.

    With return_added the result also holds the added rows under "rows".
    """
    path = table_path(root, names.statistics)
    create_tables(spark, root, names)
    batch = _materialise(batch.select(*STATISTICS_SCHEMA.fieldNames()))
    b = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetch_timestamp").alias("lo"),
        F.max("fetch_timestamp").alias("hi"),
        F.count_if(F.col("fetch_timestamp").isNull()).alias("nulls"),
    ).first()
    if not b["n"]:
        return {"batch": 0, "added": 0, "rows": batch} if return_added else {"batch": 0, "added": 0}
    stored = scan_statistics(spark, root, names)
    to_add = _materialise(unstored_snapshots(stored, batch, (b["lo"], b["hi"], b["nulls"] > 0)))
    added = to_add.count()
    if added:
        to_add.write.mode("append").parquet(path)
    out = {"batch": b["n"], "added": added}
    if return_added:
        out["rows"] = to_add
    return out


def _build_name() -> str:
    return f"_build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_build(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete build published under path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    builds = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("_build-")]
    done = [b.getName() for b in builds if fs.exists(jvm.org.apache.hadoop.fs.Path(b, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete build under {path}")
    return f"{path.rstrip('/')}/{max(done)}"


def publish_view(spark: SparkSession, view: str, path: str, fmt: str = "parquet") -> None:
    """Let a view of the session's catalog lead to the newest complete build under path."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {fmt}.`{latest_build(spark, path)}`")


def write_features(df: DataFrame, path: str) -> str:
    """Publish the feature table as a new Parquet build under path; returns its folder.

    read_features reads the newest complete build, which replaces the earlier ones.
    Those are kept, in folders that plain readers of path skip, so that running
    readers don't lose their files; their owner may prune them.
    """
    out = f"{path.rstrip('/')}/{_build_name()}"
    df.write.mode("errorifexists").parquet(out)
    return out


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(latest_build(spark, path))


def write_corpus(df: DataFrame, path: str, column: str = "line") -> str:
    """Publish corpus lines as UTF-8 text, one per row, as a new build under path."""
    out = f"{path.rstrip('/')}/{_build_name()}"
    df.select(column).write.mode("errorifexists").text(out)
    return out


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(latest_build(spark, path)).withColumnRenamed("value", "line")
