"""Packing tokenized documents into training sequences with little padding.

A document that fills whole windows is cut into them. What remains of each document
is one piece, and pieces are packed by their length alone: all shallow combinations
of lengths, in steps of some tokens, that fill a window are listed, non-negative least squares says how often
to repeat each to use up the histogram of lengths, the counts are rounded down, and
the pieces left over are packed greedily by their exact lengths. Only the histogram and the resulting plan,
both of a fixed size, pass through the driver.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewpulse.session import stored


WINDOW = 2048
END_OF_TEXT = 1
#: Lengths are planned in steps of this many tokens.
STEP = 8
PARTS = 3
#: How the vocabulary's tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, whose lines hold a token in base64 and its id.

    The vocabulary's JSON file beside it names the added tokens, which are found in texts as a whole.
    """
    with open(ranks, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(ranks)[0]}.json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ids, special_tokens=added)


def encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """A function from texts to ids.

    The fast tokenizer refuses texts with very long runs of white space; those go to the
    one that the vocabulary's JSON file describes, which gives the same ids.
    """
    fast, file = encoding(ranks), f"{os.path.splitext(ranks)[0]}.json"
    thorough = cache(Tokenizer.from_file)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(thorough(file).encode(text, add_special_tokens=False).ids)

    return encode


def pieces(docs: DataFrame, ranks: str, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's ids, with the end mark, into windows and one shorter rest.

    place is the piece's number among the pieces of its length that one task has cut.
    """
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(ranks), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7, names)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def combinations(full: int, parts: int = PARTS) -> np.ndarray:
    """All ways to fill a window of `full` steps with up to `parts` lengths, as columns of counts."""
    ways = [(full,)]
    done = [(full,)]
    for _ in range(parts - 1):
        ways = [(*w[:-1], a, w[-1] - a) for w in ways for a in range(w[-2] if len(w) > 1 else 1, w[-1] // 2 + 1)]
        done += ways
    counts = np.zeros((full + 1, len(done)))
    for column, way in enumerate(done):
        np.add.at(counts[:, column], list(way), 1)
    return counts


def nnls(a: np.ndarray, b: np.ndarray, rounds: int) -> np.ndarray:
    """Non-negative least squares by active sets (Lawson and Hanson, 1974)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        pull = a.T @ (b - a @ x)
        pull[used] = -np.inf
        best = int(np.argmax(pull))
        if pull[best] <= 1e-9 * max(1.0, float(b.max(initial=0))):
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            wish = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if wish.min(initial=1) > 0:
                break
            low = wish <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - wish[low], 1e-300))
            x[at] += step * (wish - x[at])
            used[at[(x[at] <= 1e-12) & low]] = False
            x[~used] = 0
        x[:] = 0
        x[at] = wish
    return x


def fitting(left: np.ndarray, sizes: np.ndarray) -> dict[int, int]:
    """Lengths for this many pieces of each size in steps, the longest that are left; none if some size runs out."""
    way: dict[int, int] = {}
    for size in np.flatnonzero(sizes):
        needed = int(sizes[size])
        for length in range(min(size * STEP, len(left) - 1), (size - 1) * STEP, -1):
            if n := min(needed, int(left[length])):
                way[length], needed = n, needed - n
        if needed:
            return {}
    return way


def greedy(left: np.ndarray) -> dict[int, int]:
    """Lengths for one window: always the longest piece that still fits."""
    room, way = len(left) - 1, {}
    while room and (fits := np.flatnonzero(left[: room + 1])).size:
        length = int(fits[-1])
        way[length] = min(int(left[length]), room // length)
        room -= way[length] * length
        left = np.where(np.arange(len(left)) < length, left, 0)
    return way


def packing_plan(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """How many sequences to fill with which lengths: ({length: pieces}, repeats), using up the histogram.

    histogram[n] counts the pieces of n tokens; its last entry is a full window.
    """
    left, plan = histogram.astype(np.int64), []
    full = (len(left) - 1) // STEP
    ways = combinations(full)
    steps = np.bincount(-(-np.arange(len(left)) // STEP), left, full + 1)[: full + 1]

    def fill(find: Callable[[], dict[int, int]], most: int) -> None:
        while most > 0 and (way := find()):
            repeats = min(most, *(int(left[length]) // n for length, n in way.items()))
            for length, n in way.items():
                left[length] -= repeats * n
            plan.append((way, repeats))
            most -= repeats

    repeats = nnls(ways[1:], steps[1:], 3 * full)
    for column in np.argsort(-repeats, kind="stable"):
        fill(lambda: fitting(left, ways[:, column]), int(repeats[column] + 1e-6))
    fill(lambda: greedy(left), int(left.sum()))
    return plan


def packed(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row for each piece of a document, with its sequence and its place in it.

    Columns: id, start (the document's ids before the piece), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    ranks is the path of a byte-level vocabulary's rank file that every executor has, with
    the vocabulary's JSON file of the same name beside it. Each document
    ends with the id 1; an empty or null one is that id alone. Rows that repeat are
    packed each for itself, and a null id stays null. Other columns are not read.
    """
    cut = stored(pieces(docs, ranks, id_col, text_col, window), "pieces")
    counts = stored(cut.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row for each possible length at most
        histogram[length] = n
    keys, begins, each, sequences = [], [], [], []
    used, sequence = np.zeros(len(histogram), np.int64), 0
    for way, repeats in packing_plan(histogram):
        for length, n in way.items():
            keys.append(length)
            begins.append(int(used[length]))
            each.append(n)
            sequences.append(sequence)
            used[length] += n * repeats
        sequence += repeats
    order = np.lexsort((begins, keys))
    keys, begins, each, sequences = (np.array(x, np.int64)[order] for x in (keys, begins, each, sequences))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = keys * (1 << 48) + begins
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(ranked, length * (1 << 48) + rank, "right") - 1
            sequence_id = sequences[at] + (rank - begins[at]) // each[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence_id)], [*batch.schema.names[:5], "sequence_id"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = stored(counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")), "ahead")
    out = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = cut.join(ahead, ["length", "task"]).select(*out, (F.col("place") + F.col("ahead")).alias("rank"))
    placed = placed.mapInArrow(place, ", ".join(f"{c} long" for c in [*out, "sequence_id"]))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start", "ids_crc32")
    before = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(before, F.lit(0)))
