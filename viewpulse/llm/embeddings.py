"""Near-duplicate embeddings by iterative quantisation (Gong and Lazebnik, 2011).

A learnt rotation turns vectors into binary codes whose bits are balanced and lose
little. Codes are looked up in Hamming tables, one for each segment of the code, in
which near segments share a key. Vectors that codes bring together, directly or
through others, are candidates, and are compared with each other in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.arrow import sorted_runs
from viewpulse.llm.graph import components
from viewpulse.llm.simhash import linked
from viewpulse.session import stored

BITS, SEGMENT = 128, 16
#: Codes at most this far apart are candidates: at cosine 0.9 about 18 of 128 bits differ, between strangers 64.
RADIUS = 30
#: The rotation is learnt from at most this many vectors; every vector is indexed.
SAMPLE, ROUNDS = 20_000, 30
#: Large groups of candidates are compared in blocks of this many vectors.
BLOCK = 256


def rotations(sample: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and a matrix whose products' signs are the code: as many learnt rotations as BITS needs."""
    rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    flat, out = centred @ axes, []
    for _ in range(-(-BITS // axes.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        out.append(axes @ turn)
    return mean, np.hstack(out)[:, :BITS]


def segment_keys(codes: np.ndarray) -> np.ndarray:
    """For codes as rows of 16-bit segments: every segment whole, and with each of its bits left out."""
    masks = np.append(0xFFFF, 0xFFFF ^ (1 << np.arange(SEGMENT)))
    keys = (codes[:, :, None].astype(np.int64) & masks) | np.arange(len(masks)) << 16
    return (keys | np.arange(codes.shape[1])[:, None] << 24).reshape(len(codes), -1)


def forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever the symmetric matrix joins, one less than there are rows at most."""
    rest, queue, left, right = np.flatnonzero(near.any(axis=1)), [], [], []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        at = queue.pop()
        found = near[at, rest]
        left += [at] * int(found.sum())
        right += rest[found].tolist()
        queue += rest[found].tolist()
        rest = rest[~found]
    return np.array(left, np.int64), np.array(right, np.int64)


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """One row (id, n_links, component) for each vector.

    n_links counts the other vectors found with this cosine or more, in double
    precision; component is the smallest id that links lead to, itself included. Null,
    zero and non-finite vectors, those with null parts, and those of another length than
    most, link with nothing. Equal vectors are compared once and counted for each row.
    Null ids take part, but name no component.
    """
    value = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = stored(rows.withColumn("v", F.when(usable, F.col("v"))).withColumn("key", F.xxhash64("v")), "vectors")
    sizes = rows.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = sizes["n"] if sizes else 0
    distinct = rows.where(F.size("v") == length).groupBy("key").agg(F.count("*").alias("weight"), F.first("v").alias("v"), F.min("id").alias("id"))
    distinct = stored(distinct, "distinct-vectors")
    sample = np.array([r["v"] for r in distinct.select("key", "v").orderBy("key").limit(SAMPLE).select("v").toLocalIterator()])
    groups = stored(components(candidates(distinct, *rotations(unit(sample)))), "candidates") if len(sample) else None
    if groups is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))

    # all pairs of blocks of a group meet, each in its own run
    members = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = distinct.join(groups, distinct["key"] == groups["node"]).join(stored(members, "blocks"), "component")
    block = F.pmod(F.hash("key"), "blocks")
    members = members.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    members = members.select(F.xxhash64("component", low, high).alias("run"), (F.col("own") == low).alias("is_low"), (low == high).alias("single"), "key", "weight", "v")
    found = members.repartition("run").sortWithinPartitions("run").mapInArrow(compare(cosine), "key long, other long, n long")
    found = stored(found, "vector-links")
    links = found.where("other is not null").select("key", "other")
    joined = components(links)
    counts = found.where("other is null").groupBy("key").agg(F.sum("n").alias("n"))
    known = distinct.select("key", "id", "weight").join(counts, "key", "left").join(joined.withColumnRenamed("node", "key"), "key", "left")
    known = stored(known.withColumn("group", F.coalesce("component", "key")).drop("component"), "known-vectors")
    first = stored(known.groupBy("group").agg(F.min("id").alias("component")), "first-vectors")
    known = known.join(first, "group").select("key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component")
    known = stored(known, "vector-groups").withColumnRenamed("key", "known")
    same = (rows["key"] == known["known"]) & rows["v"].isNotNull()
    return rows.join(known, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"),
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small parts would not fit
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def candidates(distinct: DataFrame, mean: np.ndarray, planes: np.ndarray) -> DataFrame:
    """Links (a, b) that join all vectors whose codes are near and share a table's key."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                bits = (unit(matrix(part.column(1))) - mean) @ planes >= 0
                code = np.packbits(bits, axis=1)
                keys = segment_keys(code.view(np.uint16))
                columns = [keys.ravel(), *(np.repeat(c, keys.shape[1]) for c in (part.column(0).to_numpy(), *code.view(np.int64).T))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["table", "key", "low", "high"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, edges in sorted_runs(batches):
            key = found.column(1).to_numpy()
            code = np.stack([found.column(c).to_numpy() for c in (2, 3)], axis=1).view(np.uint64)
            left, right = linked(code, edges, RADIUS)
            yield pa.RecordBatch.from_arrays([pa.array(key[left]), pa.array(key[right])], ["a", "b"])

    keyed = distinct.select("key", "v").mapInArrow(expand, "table long, key long, low long, high long")
    return keyed.repartition("table").sortWithinPartitions("table").mapInArrow(link, "a long, b long").distinct()


def compare(cosine: float):
    """Count the links of every vector in a pair of blocks (other is null), and join them with few links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, edges in sorted_runs(batches):
            is_low, single, key, weight = (found.column(c).to_numpy() for c in (1, 2, 3, 4))
            vectors, counts, links = unit(matrix(found.column(5))), [], []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                near = vectors[a:b] @ vectors[a:b].T >= cosine
                if not single[a]:
                    near &= is_low[a:b, None] != is_low[None, a:b]
                np.fill_diagonal(near, False)
                own, (left, right) = key[a:b], forest(near)
                counts.append((own, near @ weight[a:b]))
                links.append((own[left], own[right]))
            (own, n), (one, other) = (map(np.concatenate, zip(*x, strict=True)) for x in (counts, links))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.nulls(len(own), pa.int64()), pa.array(n)], ["key", "other", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.nulls(len(one), pa.int64())], ["key", "other", "n"])

    return run
