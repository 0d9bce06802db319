"""Legacy extracts: the old video master file and the old daily counters file.

Both are bound by header name, never by position, and every field stays text;
only an empty field becomes null. `line_no` carries file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.schemas import LEGACY_DAILY_COLUMNS, LEGACY_MASTER_COLUMNS


def _bind(df: DataFrame, columns: list[str]) -> DataFrame:
    missing = [c for c in ["line_no", *columns] if c not in df.columns]
    if missing:
        raise ValueError(f"legacy file lacks columns {missing}")
    text = [F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in columns]
    return df.select(F.col("line_no").cast("long").alias("line_no"), *text)


def read_legacy_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a legacy CSV by header with every field as text and a file-order line_no.

    Quoted newlines and doubled quotes are honoured (multiLine, escape '"');
    that makes each file a single task, so pass multi_line=False for files
    known to hold no quoted newlines. line_no increases with file path, then
    position in the file; it is unique but need not be contiguous. Files of one
    folder must have the same header: reading fails on one whose columns differ.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    # One row per input split: as many as the scan has tasks, so it is small.
    splits = sorted(tuple(r) for r in raw.select("_file", "_block").distinct().collect())
    ranks = spark.createDataFrame(
        [(f, b, i) for i, (f, b) in enumerate(splits)], "_file string, _block long, _rank long"
    )
    # Rows keep their order inside a split; splits are ranked by file and offset.
    within = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    line_no = F.col("_rank") * F.lit(1 << 33) + within
    return (
        raw.join(F.broadcast(ranks), ["_file", "_block"])
        .withColumn("line_no", line_no.cast("long"))
        .drop("_file", "_block", "_mono", "_rank")
    )


def read_legacy_master(df: DataFrame) -> DataFrame:
    """Master lines with the ten named columns, in any input order; extra columns dropped."""
    return _bind(df, LEGACY_MASTER_COLUMNS)


def read_legacy_daily(df: DataFrame) -> DataFrame:
    """Daily lines with the six named columns; repeated lines stay."""
    return _bind(df, LEGACY_DAILY_COLUMNS)
