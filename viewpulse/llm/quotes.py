"""Building conversations from messages that quote each other.

Replies carry the text they answer behind marks (">", ">>" and so on). Every quoted
passage is normalised and hashed, and the hash leads to the latest earlier message that
said it; where the direct parent is missing, deeper quotes lead to the nearest known
ancestor. What remains are chains of replies without any quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.slices import id_slice
from viewpulse.session import stored


MARKS = re.compile(r"(?:> ?)+")
INTRODUCTION = re.compile(r".*\bwrote:\s*$")


def passage_key(lines: list[str]) -> int | None:
    """A signed hash of a passage without regard to case, white space and line breaks; none if it is blank."""
    text = " ".join(" ".join(lines).lower().split())
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63) if text else None


def piece_keys(lines: list[str]) -> list[int]:
    """The hashes of all lines that are not blank, and of each two neighbours among them."""
    said = [x for x in lines if x.strip()]
    return sorted({passage_key(x) for x in [*([a] for a in said), *map(list, zip(said, said[1:]))]} - {None})


def parsed(text: str | None) -> tuple[str, list[str], list[dict[int, list[str]]]]:
    """A message's own text, all that it quotes directly, and the lines of each quoted passage by their level."""
    own: list[str] = []
    passages: list[dict[int, list[str]]] = []
    inside = False
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level and not inside:
            passages.append({})
            while own and (not own[-1].strip() or INTRODUCTION.match(own[-1])):
                own.pop()
        if level:
            passages[-1].setdefault(level, []).append(line[marks.end() :])
        else:
            own.append(line)
        inside = bool(level)
    return "\n".join(own).strip(), [x for p in passages for x in p.get(1, [])], passages


def parse_messages(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Rows (id, text, key, context, parts, quotes): own text, its hash, that of what it quotes, of its pieces, and its quotes'."""
    quote = "struct<level: long, key: long, context: long, pieces: array<long>>"
    columns = f"id long, text string, key long, context long, parts array<long>, quotes array<{quote}>"
    quote = pa.list_(pa.struct([*((c, pa.int64()) for c in ("level", "key", "context")), ("pieces", pa.list_(pa.int64()))]))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), quote]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, quoted, passages = parsed(text)
                quotes = [
                    {"level": level, "key": passage_key(lines), "context": passage_key(p.get(level + 1, [])), "pieces": piece_keys(lines)}
                    for p in passages for level, lines in p.items() if passage_key(lines) is not None
                ]
                rows.append((key, own, passage_key([own]), passage_key(quoted), piece_keys(own.split("\n")), quotes))
            values = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["id", "text", "key", "context", "parts", "quotes"]
            )

    return messages.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, columns)


def latest_before(asked: DataFrame, said: DataFrame, *keys: str) -> DataFrame:
    """Every row of asked with parent: the largest id of said with the same keys that is below its own, or null.

    Both have the columns id and slice (see id_slice). Half of all messages may say the same,
    so a window holds one slice of a key, and takes over what the slices before it end with.
    """
    said = said.select(*keys, "slice", "id", F.col("id").alias("_said"))
    rows = asked.withColumn("_asked", F.lit(True)).unionByName(said, allowMissingColumns=True)
    upto = Window.partitionBy(*keys, "slice").orderBy("id", F.col("_asked").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_near", F.max("_said").over(upto)).where("_asked")
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = asked.select(*keys, "slice").unionByName(said.select(*keys, "slice", "_said"), allowMissingColumns=True)
    ends = ends.groupBy(*keys, "slice").agg(F.max("_said").alias("_said"))
    ends = ends.select(*keys, "slice", F.max("_said").over(before).alias("_far"))
    return rows.join(ends, [*keys, "slice"]).select(*asked.columns, F.coalesce("_near", "_far").alias("parent"))


def reply_links(found: DataFrame) -> DataFrame:
    """Rows (id, parent): the latest of the messages that a reply quotes at the lowest level where any is known.

    A quote leads to the latest earlier message with that text that quotes the same itself; if
    there is none, to the latest one with that text, line or two lines, whatever it quotes;
    and if there is none either, to the one that at least half of the quote's lines and
    neighbouring lines lead to. Messages come before their replies by id.
    """
    none = F.lit(0).cast("long")
    found = found.where("id is not null")
    found = found.withColumn("slice", id_slice(found, "id"))
    quotes = found.select("id", "slice", F.explode("quotes").alias("q"))
    quotes = quotes.select("id", "slice", "q.level", "q.key", F.coalesce("q.context", none).alias("context"), "q.pieces")
    said = found.where("key is not null").select("id", "slice", "key", F.coalesce("context", none).alias("context"))
    exact = stored(latest_before(quotes, said, "key", "context"), "quotes")
    known = exact.where("parent is not null").select("id", "level", "parent")

    # deeper quotes count only where no nearer one is known
    nearest = known.groupBy("id").agg(F.min("level").alias("nearest"))
    open_ = exact.where("parent is null").drop("parent", "context").join(nearest, "id", "left")
    open_ = stored(open_.where("nearest is null or level <= nearest").drop("nearest"), "open-quotes")
    part = found.select("id", "slice", F.explode(F.array_union("parts", F.array_compact(F.array("key")))).alias("key"))
    wanted = open_.select("key").unionByName(open_.select(F.explode("pieces").alias("key"))).distinct()
    part = stored(part.join(stored(wanted, "wanted-parts"), "key", "left_semi"), "parts")
    loose = stored(latest_before(open_, part, "key"), "loose-quotes")
    pieces = loose.where("parent is null").select("id", "slice", "level", F.col("key").alias("quote"), "pieces").distinct()
    pieces = pieces.select("id", "slice", "level", "quote", F.size("pieces").alias("n"), F.explode("pieces").alias("key"))
    partly = latest_before(pieces, part, "key").where("parent is not null").groupBy("id", "level", "quote", "n", "parent").count()
    known = known.unionByName(loose.where("parent is not null").select("id", "level", "parent"))
    known = known.unionByName(partly.where("2 * count >= n").select("id", "level", "parent"))
    return known.groupBy("id").agg(F.max(F.struct(-F.col("level"), "parent")).getField("parent").alias("parent"))


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row (conversation, place, id, parent, text) for each message, in reply order.

    text is what the message says itself; conversation is the id of the message that all
    replies lead to, and place the number of replies up to it. A message that quotes
    nothing known starts a conversation. Null texts are empty; a message without an id
    stands alone, with no conversation. Rows that share an id share their place.
    """
    found = stored(parse_messages(messages, id_col, text_col), "messages")
    up = stored(reply_links(found).where("parent is not null"), "replies")
    ids = found.where("id is not null").select("id").distinct().join(up, "id", "left")
    tree = ids.select("id", "parent", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("place"))
    tree = stored(tree.withColumn("climbs", F.col("parent").isNotNull()), "tree")
    done, rest = tree.where("not climbs"), tree.where("climbs")
    while not rest.isEmpty():  # each round doubles the replies that are climbed at once; who is at the top stays out of it
        above = done.unionByName(rest).select(
            F.col("id").alias("top"), F.col("top").alias("higher"), F.col("place").alias("more"), F.col("climbs").alias("goes_on")
        )
        moved = rest.join(above, "top").select(
            "id", "parent", F.col("higher").alias("top"), (F.col("place") + F.col("more")).alias("place"), F.col("goes_on").alias("climbs")
        )
        moved = stored(moved, "tree")
        done, rest = done.unionByName(moved.where("not climbs")), moved.where("climbs")
    tree = done.drop("climbs")
    out = found.select("id", "text").join(tree, "id", "left")
    out = out.select(F.col("top").alias("conversation"), "place", "id", "parent", "text")
    return out.repartitionByRange("conversation", "place", "id").sortWithinPartitions("conversation", "place", "id")
