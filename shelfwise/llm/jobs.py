"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm import contamination, filter_audit, host_rules, language_model, near_duplicates, packing, quality, sharding, toxicity, vector_clusters
from shelfwise.llm.rows import part_of
from shelfwise.session import store_root

#: Scores from here on count as label 1.
DECISION = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents by shard, none over 64 MB of text, and return the shard of each."""
    docs = _table(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    path = f"{store_root(spark)}/shelfwise/shards-{uuid.uuid4().hex}"
    return sharding.write_shards(docs, path, F.col("n_bytes")).select("doc_id", "n_bytes", "shard", "shard_depth", "shard_rows", "shard_bytes")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model of six in seven of them."""
    docs = _table(spark, folder, "documents")
    held = F.coalesce(part_of("doc_id", 7) == 2, F.lit(False))
    scores = language_model.score_texts(docs, usable=~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of each other: four-word shingles, 80% of the union shared."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def _judged(docs: DataFrame, parts: int, held: int) -> DataFrame:
    is_held = F.coalesce(part_of("doc_id", parts) == held, F.lit(False))
    return docs.select("doc_id", is_held.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; a quarter of the labels is kept for evaluation."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), part_of("doc_id", 4) != 2)
    return _judged(quality.score_quality(docs, model), 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; a third of the labels is kept for evaluation."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), part_of("doc_id", 3) != 1)
    return _judged(toxicity.score_toxicity(docs, model), 3, 1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain questions of the benchmark, as they are or with other numbers, names or units."""
    return contamination.find_questions(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def host_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document, and whether it stays by them and by the record of its source."""
    return host_rules.judge_documents(_table(spark, folder, "documents"), host="source")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids to each embedding, after ten rounds of k-means in whole numbers."""
    assigned, clusters = vector_clusters.cluster_vectors(_table(spark, folder, "embeddings"), size=64, k=8, rounds=10, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    figures = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), clusters.select(F.sum("inertia")).scalar().alias("inertia"), digest.alias("centroid_sha256")
    )
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents of each source each of five filters drops, in every order they could run in."""
    docs = filter_audit.documents_to_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(docs, "ABCDE")
