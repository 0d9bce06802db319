"""Corpus jobs over a table folder: each takes (spark, root) and reads the tables it needs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import clusters, divergence, embeddings, language, licenses, lines, mixing, packing, passages, prefixes, simhash, toxicity


def held_out() -> Column:
    """Documents whose checksum leaves no remainder are kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose 64-bit SimHash fingerprints differ by 3 bits or fewer."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, distance=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, and what its source should give, in training order."""
    plan = mixing.mixing_plan(table(spark, root, "documents")).orderBy(F.array_min("copies.position").asc_nulls_last(), "id")
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines of every document that an earlier document holds, and report what is kept."""
    kept = lines.without_repeated_lines(table(spark, root, "documents"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, one row for each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed(table(spark, root, "documents"), path).withColumnRenamed("id", "doc_id")


def toxicity_network(spark: SparkSession, root: str) -> toxicity.Network:
    """The classifier, learnt from labelled documents that are not held out."""
    return toxicity.train(table(spark, root, "documents"), table(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a classifier that never saw the held-out labels."""
    docs = table(spark, root, "documents")
    network = toxicity_network(spark, root)
    scored = toxicity.toxicity(docs, network).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Name every document's language from prototypes that never saw the held-out documents."""
    docs = table(spark, root, "documents")
    named = language.languages(docs, language.prototypes(docs.where(~held_out())))
    return named.select(F.col("id").alias("doc_id"), "lang", "score").select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints recognise a document whose last third is replaced, and tell the next one apart."""
    return prefixes.edit_resistance(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings that are linked by cosines of 0.9 or more; the smallest id of a group is kept."""
    found = embeddings.near_vectors(table(spark, root, "embeddings"), cosine=0.9)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """List every passage of 40 words or more that a document shares, nearly or exactly, with an earlier one."""
    found = passages.shared_passages(table(spark, root, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "other": "other_doc_id"})


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Divide all embeddings of 64 components among 8 clusters, with a checksum of each one's centroid."""
    found = clusters.clusters(table(spark, root, "embeddings"), count=8, rounds=10, dims=64)
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(
        F.col("id").alias("vec_id"), F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", checksum.alias("centroid_sha256")
    )


def labelled(docs: DataFrame) -> DataFrame:
    """What the licence statements of each document say: set phrases (base) and near matches of known notices."""
    found = licenses.license_statements(docs)
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    shares = F.concat(F.transform("places", lambda _: F.lit(1.0)), F.col("blocks.share"), F.array(F.lit(0.0)))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "blocks.label")).alias("labels"), F.array_max(shares).alias("score"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every document with the licences that it names."""
    return labelled(table(spark, root, "documents"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rank how far each source of a language is from the others, and which terms it prefers."""
    return divergence.source_divergence(table(spark, root, "documents"))
