"""Jobs that write the stored tables: one ingest cycle, a replay of all cycles,
the legacy backfill and the channel dimension merge.

Every job computes and materialises its batches (files under
spark.checkpoint.dir) before its first write, appends without touching stored
rows, and checks what is already stored, so running it again after a stop
adds only what is missing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import flatten as fl
from viewpulse.operators import idsets as ids
from viewpulse.operators import legacy as lg
from viewpulse.plans import cycles as cy
from viewpulse.plans.common import Tables
from viewpulse.plans.ingest import KINDS, cycle_as_of, cycle_order, video_details
from viewpulse.session import side_by_side, stored
from viewpulse.sources.responses import RESPONSE_KEY, of_cycle, once
from viewpulse.sources.tables import (
    NAMES,
    TableNames,
    append_statistics,
    append_videos,
    path_exists,
    table_path,
)

# Cycles that a replay works out and records together: a stop costs their work at most.
CYCLES_AT_ONCE = 4000


class CycleFailed(RuntimeError):
    """A channel or counters request of the cycle failed; nothing was written."""


def _metrics(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in pairs], "metric string, n bigint")


def unknown_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Rows whose key is not in the table at path yet (null-safe)."""
    if not path_exists(spark, path):
        return rows
    known = spark.read.schema(rows.schema).parquet(path).select(*key).distinct()
    cond = None
    for k in key:
        c = rows[k].eqNullSafe(known[k])
        cond = c if cond is None else cond & c
    return rows.join(known.hint("merge"), cond, "left_anti")  # the keys grow with the table: no broadcast


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> int:
    """Append rows whose key is not in the table at path yet (null-safe); returns rows added."""
    rows = stored(unknown_rows(spark, rows, path, key), "append")
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    return n


def ingest_cycle(
    spark: SparkSession,
    root: str,
    landing: str,
    cycle: int,
    as_of: str | None = None,
    regions=ids.DEFAULT_REGIONS,
    k: int = ids.TOP_K,
    names: TableNames = NAMES,
) -> DataFrame:
    """One ingest cycle from landed responses: store newly trending videos and
    append a snapshot of every tracked video. Returns the run counts.

    Fails before any write when a channel or counters request of the cycle
    failed. Malformed items go to the rejects table with their reason.
    """
    t = Tables(spark, root, names, landing)
    # A cycle's landed responses are bounded by one poll; read and dedup them once.
    resp = {kind: stored(once(of_cycle(t.responses(kind), cycle)), f"cycle-{kind}") for kind in KINDS}
    failed = sum(resp[k].where(F.col("error").isNotNull()).count() for k in ("channels", "counters"))
    if failed:
        raise CycleFailed(f"cycle {cycle}: {failed} channel or counters request(s) failed")
    as_of = as_of if as_of is not None else cycle_as_of(t, cycle)

    existing = t.stored_ids()
    top = stored(ids.top_trending(fl.chart_items(resp["charts"]), k, regions), "cycle-top")
    per_region = {r["region"]: r["n"] for r in top.groupBy("region").agg(F.count_distinct("video_id").alias("n")).collect()}
    trending = top.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    new = stored(ids.new_video_ids(trending, existing), "cycle-new")
    tracked = ids.tracked_video_ids(existing, trending)

    videos = stored(video_details(t, cycle, as_of, only_ids=new, responses=resp), "cycle-videos")
    snapshots = stored(ids.restrict_to_ids(fl.flatten_counters(resp["counters"]), tracked), "cycle-snapshots")
    rejected = fl.rejects(resp["videos"], "videos")
    for kind in ("channels", "counters"):
        rejected = rejected.unionByName(fl.rejects(resp[kind], kind))
    rejected = stored(rejected, "cycle-rejects")

    n_existing, n_new = existing.count(), new.count()
    counts = [
        ("existing", n_existing),
        *[(f"region_{r}", per_region.get(r, 0)) for r in regions],
        ("trending", trending.count()),
        ("new", n_new),
    ]
    # Writes: the cycle's video ledger, then videos, then snapshots and rejects.
    _append_new(spark, videos.select("video_id", F.lit(cycle).cast("long").alias("cycle_id")),
                table_path(root, "video_cycles"), ["video_id"])
    saved = append_videos(spark, videos, root, names)["added"]
    added = append_statistics(spark, snapshots, root, names)["added"]
    _append_new(spark, rejected, table_path(root, names.rejects), ["kind", *RESPONSE_KEY, "position"])
    counts += [
        ("saved", saved),
        ("tracked", n_existing + n_new),
        ("snapshots", added),
        ("rejected", rejected.count()),
    ]
    return _metrics(spark, counts)


def _done_cycles(spark: SparkSession, root: str, names: TableNames) -> set:
    path = table_path(root, names.cycles_done)
    if not path_exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("cycle_id").distinct().collect()}


def replay_all_cycles(
    spark: SparkSession, root: str, landing: str, names: TableNames = NAMES, only: set[int] | None = None,
    at_once: int = CYCLES_AT_ONCE,
) -> DataFrame:
    """Apply every landed cycle, or those in `only`, in time order (earliest fetch, then cycle id).

    Each cycle sees what all earlier ones stored. Up to `at_once` cycles that follow each other are
    worked out and written together. Finished cycles are recorded, so a restart resumes at the first
    unfinished one; a failed cycle writes nothing and the replay goes on. Returns the
    videos added by the replay and the cycle that added each.
    """
    t = Tables(spark, root, names, landing)
    landed = stored(cycle_order(t), "cycle-order")
    # One row per landed cycle: a short list, so it is cut on the driver.
    order = [r["cycle_id"] for r in landed.orderBy("first_fetch", "cycle_id").collect()]
    done = _done_cycles(spark, root, names)
    waiting = [c for c in order if c not in done and (only is None or c in only)]
    for i in range(0, len(waiting), at_once):
        ids_ = spark.createDataFrame(pa.table({"cycle_id": pa.array(waiting[i : i + at_once], pa.int64())}))
        cycles = landed.join(F.broadcast(ids_), "cycle_id", "left_semi")
        apply_cycles(t, stored(cycles.select("cycle_id", F.struct("first_fetch", "cycle_id").alias("turn")), "cycles"))
    return cycle_videos(spark, root, names)


def apply_cycles(t: Tables, cycles: DataFrame, regions=ids.DEFAULT_REGIONS, k: int = ids.TOP_K) -> None:
    """Apply unfinished cycles (cycle_id, turn) that follow each other, as ingest_cycle would one after another.

    If a run stopped while it wrote, the next one works out the same rows and adds those that are missing.
    """
    spark, root, names = t.spark, t.root, t.names
    low, high = cycles.agg(F.min("cycle_id"), F.max("cycle_id")).first()
    resp = {}
    for kind in KINDS:  # the bounds let the scans skip files of other cycles
        own = t.responses(kind).where(F.col("cycle_id").between(low, high))
        resp[kind] = own.join(F.broadcast(cycles.select("cycle_id")), "cycle_id", "left_semi")
    several = list(fl.RULES)  # these are read several times
    resp |= zip(several, side_by_side(*(lambda k=k: stored(once(resp[k]), f"cycles-{k}") for k in several)), strict=True)
    applied = stored(cy.unfailed_cycles(cycles, resp), "applied-cycles")

    before = t.stored_ids()
    ledger = table_path(root, "video_cycles")
    if path_exists(spark, ledger):  # videos of a stopped run are not stored before their cycle
        before = before.join(spark.read.parquet(ledger).join(cycles, "cycle_id", "left_semi"), "video_id", "left_anti")
    before = stored(before, "stored-ids")
    top = ids.top_trending(fl.chart_items(resp["charts"]), k, regions).where(F.col("video_id").isNotNull())
    trending = stored(top.select("cycle_id", "video_id").distinct().join(applied, "cycle_id"), "trending")
    additions = stored(cy.video_additions(trending, resp["videos"], before), "additions")
    videos, snapshots, rejected = side_by_side(
        lambda: stored(cy.added_videos(t, additions, resp), "added-videos"),
        lambda: stored(cy.tracked_snapshots(resp["counters"], applied, trending, additions, before), "added-snapshots"),
        lambda: stored(cy.rejected_items(resp, applied), "rejects"),
    )

    # Writes: the cycles' video ledger, then videos, then snapshots and rejects, then the cycles themselves.
    _append_new(spark, additions.select("video_id", "cycle_id"), ledger, ["video_id"])
    append_videos(spark, videos, root, names)
    append_statistics(spark, snapshots, root, names)
    _append_new(spark, rejected, table_path(root, names.rejects), ["kind", *RESPONSE_KEY, "position"])
    ended = cycles.join(applied.select("cycle_id", F.lit("applied").alias("status")), "cycle_id", "left")
    ended.select("cycle_id", F.coalesce("status", F.lit("failed")).alias("status")).write.mode("append").parquet(
        table_path(root, names.cycles_done)
    )


def cycle_videos(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    """Videos stored by ingest cycles, with the cycle that added each."""
    path = table_path(root, "video_cycles")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "video_id string, cycle_id bigint")
    kept = spark.read.parquet(table_path(root, names.videos)).select("video_id")
    return spark.read.parquet(path).join(kept, "video_id", "left_semi")


def table_counts(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    t = Tables(spark, root, names)
    return spark.createDataFrame(
        [("videos", t.videos().count()), ("statistics", t.statistics().count())], "table_name string, rows bigint"
    )


def rerun_cycle(spark: SparkSession, root: str, landing: str, cycle: int, names: TableNames = NAMES) -> DataFrame:
    """Run a cycle again after a stopped run; only the missing rows are appended.

    Returns the row count of each stored table afterwards.
    """
    ingest_cycle(spark, root, landing, cycle, names=names)
    return table_counts(spark, root, names)


def import_legacy(
    spark: SparkSession, root: str, master: DataFrame, daily: DataFrame, as_of: str, names: TableNames = NAMES
) -> DataFrame:
    """Backfill both tables from the legacy master and daily lines; returns the counts.

    Stored videos are skipped, never updated; a daily line is added unless a
    stored snapshot has the same id and fetch text. A rerun adds nothing.
    """
    first = lg.dedup_legacy_videos(master)
    batch = stored(lg.conform_legacy_videos(first, as_of), "legacy-videos")
    stats = stored(lg.conform_legacy_statistics(daily), "legacy-snapshots")
    master_lines = master.count()
    unique = batch.count()
    daily_lines = stats.count()
    v = append_videos(spark, batch, root, names)
    s = append_statistics(spark, stats, root, names)
    return _metrics(spark, [
        ("master_lines", master_lines),
        ("unique_videos", unique),
        ("videos_added", v["added"]),
        ("videos_skipped", unique - v["added"]),
        ("daily_lines", daily_lines),
        ("snapshots_added", s["added"]),
    ])


SIGHTING_KEY = ["channel_id", "cycle_id", "fetched_ts", "position"]


def quarantine_rejects(spark: SparkSession, root: str, rejected: DataFrame, names: TableNames = NAMES) -> DataFrame:
    """Add rejected items to the quarantine table, each once, and return the table."""
    path = table_path(root, names.rejects)
    _append_new(spark, rejected, path, ["kind", *RESPONSE_KEY, "position"])
    return spark.read.schema(rejected.schema).parquet(path) if path_exists(spark, path) else rejected


def merge_channels(spark: SparkSession, root: str, channel_responses: DataFrame, names: TableNames = NAMES) -> int:
    """Merge channel items into the stored channel sightings; returns the sightings added.

    The dimension is derived from all sightings (newest fetch wins), so merge
    order never matters and merging a cycle again adds nothing.
    """
    rows = fl.channel_rows(channel_responses).dropDuplicates(SIGHTING_KEY)
    return _append_new(spark, rows, table_path(root, names.channels), SIGHTING_KEY)


def channel_table(spark: SparkSession, root: str, names: TableNames = NAMES) -> DataFrame:
    """Newest attributes per channel from the stored sightings, with first/last sighting and cycles."""
    rows = spark.read.parquet(table_path(root, names.channels))
    newest = F.struct("fetched_ts", "position")
    return rows.groupBy("channel_id").agg(
        F.max_by(F.struct(*fl.CHANNEL_ATTRS[1:]), newest).alias("v"),
        F.min("fetched_ts").alias("first_seen"),
        F.max("fetched_ts").alias("last_seen"),
        F.count_distinct("cycle_id").alias("cycles"),
    ).select("channel_id", "v.*", "first_seen", "last_seen", "cycles")


def upsert_channel_dimension(spark: SparkSession, root: str, landing: str, names: TableNames = NAMES) -> DataFrame:
    """Merge the channels of every landed cycle, all in one merge, and return the dimension."""
    merge_channels(spark, root, Tables(spark, root, names, landing).responses("channels"), names)
    return channel_table(spark, root, names)
