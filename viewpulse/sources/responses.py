"""Landed API responses: one row per response, items nested as the API returned them.

Responses land as Parquet (or JSON Lines) with the envelope
cycle_id, request_key, fetched_at, landed_at, error, items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.timefmt import parse_utc
from viewpulse.sources.schemas import RESPONSE_SCHEMAS
from viewpulse.sources.tables import NAMES, TableNames, table_path

RESPONSE_KEY = ["cycle_id", "request_key", "fetched_at"]

KIND_TABLE = {
    "charts": "charts",
    "videos": "video_responses",
    "channels": "channel_responses",
    "comments": "comment_responses",
    "counters": "counter_responses",
}


def read_responses(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses of one kind with its declared schema."""
    reader = spark.read.schema(RESPONSE_SCHEMAS[kind])
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def landed(spark: SparkSession, landing: str, kind: str, names: TableNames = NAMES, fmt: str = "parquet") -> DataFrame:
    """Responses of one kind under a landing root laid out like a table root."""
    return read_responses(spark, table_path(landing, getattr(names, KIND_TABLE[kind])), kind, fmt)


def once(responses: DataFrame) -> DataFrame:
    """A response landed twice (same cycle, request and fetch time) counts once."""
    return responses.dropDuplicates(RESPONSE_KEY)


def successful(responses: DataFrame) -> DataFrame:
    """Distinct responses whose request succeeded."""
    return once(responses.where(F.col("error").isNull()))


def of_cycle(responses: DataFrame, cycle_id) -> DataFrame:
    return responses.where(F.col("cycle_id") == F.lit(cycle_id)) if cycle_id is not None else responses


def explode_items(responses: DataFrame) -> DataFrame:
    """One row per item with its 1-based position; null or empty items give no rows."""
    return responses.select(
        "cycle_id",
        "request_key",
        "fetched_at",
        "landed_at",
        F.posexplode("items").alias("pos0", "item"),
    ).select(
        "cycle_id", "request_key", "fetched_at", "landed_at",
        (F.col("pos0") + 1).cast("int").alias("position"), "item",
    )


def fetched_ts(c="fetched_at"):
    """A response's fetch time as a UTC timestamp."""
    return parse_utc(F.col(c))
