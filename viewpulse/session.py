"""Session helpers shared by jobs and command-line entry points."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All time arithmetic in this library assumes a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def get_session(app_name: str = "viewpulse") -> SparkSession:
    """A session configured for this library; cluster settings come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir).

    Jobs keep their staging data and streaming progress under it, so that they
    survive the loss of an executor. A local session that names none gets a
    temporary folder; on a cluster a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="viewpulse-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and Spark can
    split a hot key when it joins the table.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def side_by_side(*steps: Callable[[], Any]) -> list:
    """Run steps that don't depend on each other at the same time, so that small jobs needn't wait in line; their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]
