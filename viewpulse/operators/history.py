"""Looking back in time: what was known at a moment, and what came before.

One key may own a large share of all rows, so windows hold one day of a key each. What a day
takes over from earlier ones comes from a summary with one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.operators.flatten import channel_rows


def _taken_over(rows: DataFrame, key: str, value: str, order: Column) -> DataFrame:
    """For each key and _day: the last non-null value of earlier days, as _earlier."""
    last = F.max_by(value, F.when(F.col(value).isNotNull(), order))
    by_day = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(last.alias("_last"))
    return days.select(key, "_day", F.last("_last", ignorenulls=True).over(by_day).alias("_earlier"))


def as_of(events: DataFrame, at: str, facts: DataFrame, since: str, key: str, value: str) -> DataFrame:
    """Each event with the newest fact of its key that isn't later than the event.

    events and facts have the column key and the timestamps `at` and `since`; `value` is a column of
    facts, null where no fact is old enough. A key has one fact at most for each moment. Events
    with a null key have no facts.
    """
    facts = facts.select(key, F.col(since).alias("_at"), F.col(value).alias("_fact"), F.lit(False).alias("_event"))
    keyed = events.withColumns({"_at": F.col(at), "_event": F.lit(True)})
    rows = keyed.where(F.col(key).isNotNull()).unionByName(facts, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    upto = Window.partitionBy(key, "_day").orderBy("_at", "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_own", F.last("_fact", ignorenulls=True).over(upto)).where("_event")
    found = found.join(_taken_over(rows, key, "_fact", F.col("_at")), [key, "_day"], "left")
    known = found.select(*events.columns, F.coalesce("_own", "_earlier").alias(value))
    return known.unionByName(events.where(F.col(key).isNull()), allowMissingColumns=True)


def with_previous(rows: DataFrame, at: str, key: str, value: str, *ties: str) -> DataFrame:
    """Each row with its key's previous value, as previous_<value>, in order of `at`, then ties. Values aren't null."""
    rows = rows.withColumn("_day", F.to_date(at))
    in_day = Window.partitionBy(key, "_day").orderBy(at, *ties)
    found = rows.withColumn("_own", F.lag(value).over(in_day))
    found = found.join(_taken_over(rows, key, value, F.struct(at, *ties)), [key, "_day"], "left")
    return found.withColumn(f"previous_{value}", F.coalesce("_own", "_earlier")).drop("_day", "_own", "_earlier")


def channel_sightings(responses: DataFrame) -> DataFrame:
    """One row (channel_id, seen_at, seen) per channel and fetch time; the higher position in a response wins."""
    counts = F.struct(F.col("fetched_ts").alias("seen_at"), "subscriber_count", "video_count")
    rows = channel_rows(responses, "request_key").where("fetched_ts is not null")
    return rows.groupBy("channel_id", F.col("fetched_ts").alias("seen_at")).agg(
        F.max_by(counts, F.struct("position", "request_key", "cycle_id")).alias("seen")
    )


def snapshot_channel_counts(valid: DataFrame, videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Every valid snapshot with its channel's counts at that time.

    The video table has the counts of the day a video was stored; subscriber_change is the
    difference from them. Without a sighting before the snapshot all four figures are null.
    """
    owners = videos.select("video_id", "channel_id", F.col("subscriber_count").alias("stored_count"))
    rows = valid.select("video_id", "fetch_timestamp", "view_count").join(owners, "video_id")
    known = as_of(rows, "fetch_timestamp", channel_sightings(responses), "seen_at", "channel_id", "seen")
    return known.select(
        "video_id", "fetch_timestamp", "view_count", "channel_id", "seen.*",
        (F.col("seen.subscriber_count") - F.col("stored_count")).alias("subscriber_change"),
    )
