"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hashes of all its prefixes, modulo two primes. Any
span's hash follows from two of them, so spans compare in constant time and the
longest common extension of two places is found by binary search. A fingerprint
samples the hashes of all short spans: the share of equal samples tells how much
of their texts two documents have in common, wherever it stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import stored


PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)
#: Code points in a span, and spans that a fingerprint samples.
SPAN, SAMPLES = 16, 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), by doubling."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:n]


class Prefixes:
    """The prefix hashes of texts, with tables of powers that grow to the longest of them."""

    def __init__(self) -> None:
        self.powers: list[tuple[np.ndarray, np.ndarray]] = []

    def of(self, text: str) -> list[np.ndarray]:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        if not self.powers or len(self.powers[0][0]) <= len(codes):
            n = 2 * len(codes) + 2
            self.powers = [(_powers(b, p, n), _powers(pow(b, -1, p), p, n)) for b, p in zip(BASES, PRIMES, strict=True)]
        return [
            np.append(0, np.cumsum(codes * up[: len(codes)] % p) % p)
            for (up, _), p in zip(self.powers, PRIMES, strict=True)
        ]

    def spans(self, sums: list[np.ndarray], width: int) -> np.ndarray:
        """The hashes of all spans of this width, or of the whole text if it is shorter."""
        width = min(width, len(sums[0]) - 1)
        high, low = (
            (s[width:] - s[: len(s) - width]) % p * down[: len(s) - width] % p
            for s, (_, down), p in zip(sums, self.powers, PRIMES, strict=True)
        )
        return (high << 31 | low).astype(np.uint64)

    def equal(self, a: list[np.ndarray], i: int, b: list[np.ndarray], j: int, length: int) -> bool:
        """Whether a[i : i + length] and b[j : j + length] are the same."""
        return all(
            (int(x[i + length]) - int(x[i])) * int(down[i]) % p == (int(y[j + length]) - int(y[j])) * int(down[j]) % p
            for x, y, (_, down), p in zip(a, b, self.powers, PRIMES, strict=True)
        )

    def common_extension(self, a: list[np.ndarray], i: int, b: list[np.ndarray], j: int) -> int:
        """How far the texts go on alike from places i and j."""
        low, high = 0, min(len(a[0]) - i, len(b[0]) - j) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(a, i, b, j, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self, sums: list[np.ndarray]) -> bytes:
        """The least span hash of each of SAMPLES ranges, as one byte; 0 where a range has none."""
        if len(sums[0]) == 1:
            return bytes(SAMPLES)
        mixed = self.spans(sums, SPAN) * MIX
        mixed = np.sort((mixed ^ mixed >> np.uint64(32)) * MIX)
        edges = np.arange(SAMPLES, dtype=np.uint64) * np.uint64((1 << 64) // SAMPLES)
        at = np.searchsorted(mixed, edges)
        found = at < np.append(at[1:], len(mixed))
        least = mixed[np.minimum(at, len(mixed) - 1)]
        return np.where(found, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of their spans that two texts have in common, judged by their fingerprints."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    used = int(((x > 0) | (y > 0)).sum())
    if not used:
        return 1.0
    same = int(((x == y) & (x > 0)).sum()) / used
    return 2 * same / (1 + same)


COLUMNS = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, same_start long"
)


def compared(rows: Iterator[tuple[int, str, str]]) -> pa.RecordBatch:
    """Compare texts with their edited forms and with the next document: rows of id, text, next text."""
    prefixes, out = Prefixes(), []
    for key, text, after in rows:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        a, b, c = (prefixes.of(t) for t in (text, edited, after))
        own, changed, other = map(prefixes.fingerprint, (a, b, c))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        shared = prefixes.common_extension(a, 0, b, 0)
        out.append((key, len(text), digest, own.hex(), changed.hex(), likeness(own, changed), likeness(own, other), shared))
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in COLUMNS.split(", ")]
    columns = list(zip(*out, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose last third is the next document's beginning.

    One row for each document, in the columns of COLUMNS; same_start is the longest
    common extension of text and copy from their start. The next document is the one
    before it by id, and the last one's is the first. Null texts are empty, null ids
    come last, and rows that share an id follow each other by text. Documents are
    range-partitioned by id, and only the first and last of each partition are
    compared in a second step.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str]] = []
        start = True
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                held += zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                done = compared((*a, b[1]) for a, b in zip(held[:-1], held[1:], strict=True))
                yield edge(done, None, None)
                if start:
                    yield edge(compared(iter([])), held[0], "first")
                held, start = held[-1:], False
        if held:
            yield edge(compared(iter([])), held[0], "last")

    def edge(done: pa.RecordBatch, row: tuple[int, str] | None, kind: str | None) -> pa.RecordBatch:
        if row is not None:
            done = pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int64()), *(pa.nulls(1, f.type) for f in list(done.schema)[1:])], schema=done.schema)
        n = done.num_rows
        return pa.RecordBatch.from_arrays(
            [*done.columns, pa.array([kind] * n, pa.string()), pa.array([row and row[1]] * n, pa.string())],
            [*done.schema.names, "edge", "text"],
        )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"), "text")
    found = stored(rows.mapInArrow(run, COLUMNS + ", edge string, text string"), "compared")

    # two rows for each partition: the last document of one is followed by the first of the next
    edges = found.where("edge is not null").select("id", "edge", "text")
    order = Window.orderBy(F.desc("id"), F.when(F.col("edge") == "first", 0).otherwise(1))
    following = edges.withColumn("after", F.coalesce(F.lead("text").over(order), F.first("text").over(order)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield compared(zip(*(c.to_pylist() for c in batch.columns), strict=True))

    last = following.where("edge = 'last'").select("id", "text", "after").mapInArrow(finish, COLUMNS)
    return found.where("edge is null").drop("edge", "text").unionByName(last)
