"""Mixing sources to target weights along a curriculum that changes over the training.

Every source streams its documents, over and over if need be, until its share of
the training's words is met. How fast it streams follows the source's weight
schedule: the schedule's integral says how many of its words have been asked for
at any point of the training, and inverting it gives each document its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import stored


WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
#: Documents of a source are dealt to slices of about this many, within which running sums are taken.
SLICE_DOCS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = MOST_REPEATS) -> DataFrame:
    """Add target and ramp to (source, source_size): the words that the mix takes of each source.

    Sources in code point order, null last, weigh as weights says, over and over.
    They share all words by weight, but none gives over `most` times its size; what
    it can't give is shared again. The ramp, from -1/2 to 1/2, is the slope of a
    source's schedule: heavier sources come later in the training.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
    full = F.col("source_size") * float(most)
    by_need = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)  # words for each unit of weight, if all before it give their most
    weighed = weighed.withColumns({"full": full, "level": level})
    settled = F.max("level").over(everything)  # it rises as long as sources give their most, and falls afterwards
    middle, spread = (max(weights) + min(weights)) / 2, (max(weights) - min(weights)) or 1
    return weighed.select(
        "source",
        "source_size",
        F.least("full", settled * F.col("weight")).alias("target"),
        ((F.col("weight") - middle) / spread).alias("ramp"),
    )


def position(asked: Column, ramp: Column) -> Column:
    """When, from 0 to 1, this share of a source's words has been asked for.

    A source's weight runs from 1 - ramp to 1 + ramp, so t + ramp * (t * t - t) of
    its words have been asked for at t; this is the inverse.
    """
    return 2 * asked / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * asked))


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_REPEATS, whole: bool = False,
) -> DataFrame:
    """One row for each document: id, source, size, source_size, target, taken and copies.

    size counts the words between ASCII white space; copies is an array of (position,
    words), one for each time the mix takes the document, and taken sums its words. A
    source's demand ends inside some document: the mix takes that one up to there or,
    if whole is set, takes it wholly when half of it or more is asked for. Documents
    without words are taken like their neighbours; a source without words gives none.
    The order within a source is a hash of id and text, so reruns agree; rows that
    repeat are taken each for itself. Null texts have no words, null sources are one source.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col).alias("shuffled"),
    )
    sized = stored(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = stored(sources, "sources")
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    slices = F.ceil(F.col("docs") / SLICE_DOCS)
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    targets = stored(targets.alias("a").join(sources.alias("b"), same).select("a.*", slices.alias("slices")), "targets")

    # running sums: of whole slices first, then inside each slice, so that no task orders a whole source
    sized = sized.alias("a").join(targets.alias("b"), same).select(
        "a.*", "source_size", "target", "ramp", F.pmod("shuffled", "slices").alias("slice")
    )
    of_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    of_slice = of_slice.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    in_slice = Window.partitionBy("source", "slice").orderBy("shuffled", "id")
    sized = sized.withColumn("until", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    both = same & (F.col("a.slice") == F.col("b.slice"))
    sized = sized.alias("a").join(of_slice.alias("b"), both).select(
        "a.*", (F.col("ahead") + F.col("until") - F.col("size")).alias("start")
    )

    size, asked = F.col("size"), F.round("target").cast("long")

    def copy(turn: Column) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(size, asked - start))
        if whole:
            words = F.when(2 * words >= size, size).otherwise(0)
        share = F.least(F.lit(1.0), (start + words / 2) / F.col("target"))
        taken = (start < asked) & ((words > 0) | (size == 0))
        return F.when(taken, F.struct(position(share, F.col("ramp")).alias("position"), words.alias("words")))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(most))), copy), lambda c: c.isNotNull())
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return sized.withColumn("copies", copies).select(
        "id", "source", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The training's documents in training order: each as often as the mix takes it, with all its columns.

    Documents are taken whole. Rows that share an id and a source stand in for each other.
    """
    plan = mixing_plan(docs, id_col, text_col, source_col, whole=True, **options)
    plan = plan.select("id", "source", F.explode("copies").alias("copy"))
    plan = stored(plan.select("id", "source", F.col("copy.position").alias("position")), "copies")
    same = F.col(f"a.{id_col}").eqNullSafe(F.col("b.id")) & F.col(f"a.{source_col}").eqNullSafe(F.col("b.source"))
    rows = docs.alias("a").join(plan.hint("merge").alias("b"), same)  # the plan grows with the documents
    return rows.repartitionByRange("b.position").sortWithinPartitions("b.position").select("a.*")
