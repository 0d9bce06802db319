"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints within the bit distance are found by deletion-variant signatures.
A fingerprint is cut into so few segments that two near ones differ by at most
one bit in some segment. Every segment is indexed as it is and with each of its
bits left out in turn, so near fingerprints always share a key; whoever shares a
key is then compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import IS_SPACE, LOWER_ASCII, blocks, sorted_runs, spread, utf8, words
from viewpulse.llm.graph import components
from viewpulse.session import stored

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SMALL_RUN = 16


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row (id, text_hash, fingerprint) for each document; the long holds the unsigned 64 bits.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word
    shingles, repeats included. Words are split at ASCII white space and A-Z are
    lower-cased. A shorter text is one shingle; a null or blank one has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            marks = np.zeros(batch.num_rows, np.uint64)
            for a, b in blocks(offsets):
                marks[a:b] = simhash(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(marks.view(np.int64))], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def simhash(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The fingerprints of texts that lie one after another in data."""
    letters, lengths, counts = words(LOWER_ASCII[data], offsets, IS_SPACE)
    ends = np.cumsum(lengths + 1) - 1  # with one space after each word
    word, _ = spread(lengths)
    spaced = np.full(len(letters) + len(lengths), 32, np.uint8)
    spaced[np.arange(len(letters)) + word] = letters
    spaced = spaced.tobytes()
    doc, place = spread(np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0))
    first = (np.cumsum(counts) - counts)[doc] + place
    last = np.minimum(first + shingle, np.cumsum(counts)[doc]) - 1
    starts, stops = ends[first] - lengths[first], ends[last]
    votes = np.zeros((len(counts), BITS), np.int64)
    for at in range(0, len(doc), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        spans = zip(starts[part].tolist(), stops[part].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(spaced[i:j], SEED) for i, j in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        heads = np.flatnonzero(np.diff(doc[part], prepend=-1))
        votes[doc[part][heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    shingles = np.bincount(doc, minlength=len(counts))
    return np.packbits(2 * votes > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def segment_keys(marks: np.ndarray, distance: int) -> np.ndarray:
    """A row of keys for each fingerprint: every segment whole, and with each of its bits left out."""
    cuts = np.linspace(0, BITS, max(2, distance // 2 + 1) + 1).astype(int)
    keys = []
    for segment, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        width = int(high - low)
        value = (marks >> np.uint64(low)) & np.uint64((1 << width) - 1)
        for bit in range(-1, width):
            masked = value if bit < 0 else value & ~np.uint64(1 << bit)
            keys.append(masked | np.uint64((bit + 1) << 32) | np.uint64(segment << 40))
    return np.stack(keys, axis=1)


def near_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within the distance, directly or through others.

    marks has one row for each distinct fingerprint. The links of a group grow with
    its members, not with their pairs.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(0).to_numpy()
            keys = segment_keys(mark.view(np.uint64), distance)
            columns = [keys.ravel().view(np.int64), np.repeat(mark, keys.shape[1])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches):
            mark = table.column(1).to_numpy()
            left, right = linked(mark.view(np.uint64)[:, None], edges, distance)
            yield pa.RecordBatch.from_arrays([pa.array(mark[left]), pa.array(mark[right])], ["a", "b"])

    keyed = marks.mapInArrow(expand, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def linked(mark: np.ndarray, edges: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link each run's near fingerprints; a large run gets a forest of them.

    A fingerprint is a row of mark, of one or more words of 64 bits.
    """
    near_to = lambda a, b: np.bitwise_count(mark[a] ^ mark[b]).sum(axis=1, dtype=np.int64) <= distance
    size = np.diff(edges)
    run, _ = spread(size)
    left, right = [], []
    small = size[run] <= SMALL_RUN
    for lag in range(1, min(SMALL_RUN, int(size.max(initial=1)))):
        i = np.flatnonzero((run[lag:] == run[:-lag]) & small[lag:])
        i = i[near_to(i, i + lag)]
        left.append(i)
        right.append(i + lag)
    for r in np.flatnonzero(size > SMALL_RUN):
        rest, found = np.arange(edges[r], edges[r + 1]), []
        while len(rest) or found:
            if not found:
                found, rest = [rest[0]], rest[1:]
            at = found.pop()
            near = near_to(rest, at)
            left.append(np.full(near.sum(), at))
            right.append(rest[near])
            found += rest[near].tolist()
            rest = rest[~near]
            if not len(rest):
                break
    return (np.concatenate(left).astype(np.int64), np.concatenate(right).astype(np.int64)) if left else (np.empty(0, np.int64),) * 2


def grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """One row (id, text_hash, fingerprint, group, first) for each document; first is the smallest id of its group."""
    marks = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    known = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("id")), "known")
    found = components(near_links(known.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    groups = known.join(found, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    groups = stored(groups.select("fingerprint", "group", "id"), "grouped")
    first = stored(groups.groupBy("group").agg(F.min("id").alias("first")), "first")
    groups = stored(groups.join(first, "group").select("fingerprint", "group", "first"), "groups")
    return marks.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "group", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row (id, fingerprint, component) for each document.

    Documents whose fingerprints differ in at most `distance` bits are linked; the
    component is the smallest id that links lead to. Rows that share an id are
    grouped each by its own text. A null id gets its fingerprint and no component.
    An empty table gives an empty one; other columns are not read.
    """
    found = grouped(docs, id_col, text_col, shingle, distance)
    return found.select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("first")).alias("component"))


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """The documents, with all their columns, of which each group of near duplicates keeps one.

    That is the row with the smallest id, then text hash; rows without an id come last.
    """
    found = grouped(docs, id_col, text_col, shingle, distance)
    kept = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("row"))
    kept = stored(kept.select(F.xxhash64("row.id", "row.text_hash").alias("row"), F.hash("row.id", "row.text_hash").alias("row2")), "kept")
    own = F.col(id_col).cast("long"), F.xxhash64(text_col)
    rows = docs.withColumns({"__row": F.xxhash64(*own), "__row2": F.hash(*own)}).alias("a")
    same = (F.col("a.__row") == F.col("b.row")) & (F.col("a.__row2") == F.col("b.row2"))
    rows = rows.join(kept.hint("merge").alias("b"), same, "left_semi").dropDuplicates(["__row", "__row2"])
    return rows.drop("__row", "__row2")
