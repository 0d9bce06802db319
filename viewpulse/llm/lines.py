"""Dropping lines that an earlier document holds already.

Hashed lines are range-partitioned with document and position as secondary sort. Each
run of equal lines in this stream begins with the document that holds the line first, so
what follows from other documents is dropped. One frequent line may belong to a third of
all rows: it is cut into slices by document, each a run of its own, and the first
documents of a line's few slices are compared once more. What goes back to the texts is a bitmap of
dropped lines for each document, in words of 64 bits without the trailing empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.slices import id_slice
from viewpulse.session import stored


SPACE = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS = 10
#: A line's documents are cut into so many slices of about the same size.
SLICES = 128
COUNTS = ["n_lines", "n_dropped"]


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """One row (id, text_hash, dropped) for each text that loses lines; dropped is its bitmap as array<long>.

    Lines are compared without white space at their ends and with A-Z lower-cased. A
    line of `least` characters or more stays only in the document with the smallest id
    that holds it, there as often as it stands.
    """
    lines = lines_of(F.translate(text_col, UPPER, LOWER)).alias("lines")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), id_slice(docs, id_col, SLICES).alias("piece"), lines)
    rows = rows.select("id", "text_hash", "piece", F.posexplode("lines").alias("line", "text"))
    key = F.btrim("text", F.lit(SPACE))
    rows = rows.where(F.length(key) >= least).select(F.xxhash64(key).alias("h"), F.hash(key).alias("h2"), "piece", "id", "line", "text_hash")
    run = ["h", "h2", "piece"]
    stream = rows.repartitionByRange(*run).sortWithinPartitions(*run, "id", "line")
    stream = stream.withColumn("later", F.rank().over(Window.partitionBy(*run).orderBy("id")) > 1)
    stream = stored(stream, "line-stream")
    heads = stream.where("not later").withColumn("nth", F.rank().over(Window.partitionBy("h", "h2").orderBy("id")))
    gone = ["id", "text_hash", "line"]
    gone = stream.where("later").select(*gone).unionByName(heads.where("nth > 1").select(*gone))
    words = gone.groupBy("id", "text_hash", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits")
    )
    words = words.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    none = F.array().cast("array<bigint>")
    fill = lambda done, w: F.concat(done, F.array_repeat(F.lit(0).cast("long"), w["word"] - F.size(done)), F.array(w["bits"]))
    return words.select("id", "text_hash", F.aggregate("words", none, fill).alias("dropped"))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_CHARS, counts: bool = True
) -> DataFrame:
    """All documents and columns, the text without lines that an earlier document holds.

    With counts, two columns follow: n_lines, the lines before, and n_dropped; they replace
    columns of these names. A text that loses nothing is as it was, null included; one that loses
    all lines is empty. Documents without an id keep all lines. Rows that share an id are one
    document: a line may stay in several of them.
    """
    maps = stored(dropped_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, least), "dropped-lines")
    # the bitmaps grow with the documents, so they are never broadcast
    same = (F.col(f"a.`{id_col}`") == F.col("b.id")) & (F.xxhash64(F.col(f"a.`{text_col}`")) == F.col("b.text_hash"))
    rows = docs.alias("a").join(maps.hint("merge").alias("b"), same, "left")
    lines, dropped = lines_of(F.col(f"a.{text_col}")), F.col("b.dropped")
    gone = lambda i: F.coalesce(F.get(dropped, F.floor(i / 64).cast("int")), F.lit(0)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) != 0
    kept = F.array_join(F.filter(lines, lambda _, i: ~gone(i)), "\n")
    n_dropped = F.aggregate(dropped, F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    text = F.when(dropped.isNull(), F.col(f"a.{text_col}")).otherwise(kept)
    kept_columns = [c for c in docs.columns if not counts or c.lower() not in COUNTS]
    columns = [text.alias(c) if c == text_col else F.col(f"a.`{c}`") for c in kept_columns]
    if not counts:
        return rows.select(*columns)
    return rows.select(*columns, F.size(lines).cast("long").alias("n_lines"), F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"))
