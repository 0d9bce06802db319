"""Reading a table root: every plan takes (spark, root) and reads only what it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import ensure_utc
from viewpulse.sources import legacy as legacy_src
from viewpulse.sources.responses import landed
from viewpulse.sources.schemas import LEXICON_SCHEMA
from viewpulse.sources.tables import NAMES, TableNames, existing_video_ids, scan_statistics, scan_videos, table_path


class Tables:
    """Lazy readers over one table root (stored tables, landed responses, extracts)."""

    def __init__(self, spark: SparkSession, root: str, names: TableNames = NAMES, landing: str | None = None):
        self.spark = ensure_utc(spark)
        self.root = root
        self.landing = landing or root
        self.names = names

    def videos(self) -> DataFrame:
        return scan_videos(self.spark, self.root, self.names)

    def statistics(self) -> DataFrame:
        return scan_statistics(self.spark, self.root, self.names)

    def stored_ids(self) -> DataFrame:
        return existing_video_ids(self.spark, self.root, self.names)

    def responses(self, kind: str) -> DataFrame:
        return landed(self.spark, self.landing, kind, self.names)

    def lexicon(self) -> DataFrame:
        return self.spark.read.schema(LEXICON_SCHEMA).parquet(table_path(self.landing, self.names.lexicon))

    def legacy_master(self) -> DataFrame:
        raw = self.spark.read.parquet(table_path(self.landing, self.names.legacy_master))
        return legacy_src.read_legacy_master(raw)

    def legacy_daily(self) -> DataFrame:
        raw = self.spark.read.parquet(table_path(self.landing, self.names.legacy_daily))
        return legacy_src.read_legacy_daily(raw)
