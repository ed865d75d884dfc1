"""From raw documents to packed training sequences.

Drops documents of poor quality and toxic ones, keeps one document of each
group of near copies, drops those that contain benchmark questions, and packs
what is left. Every stage takes all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm import contamination, near_duplicates, packing, quality, toxicity
from shelfwise.llm.jobs import DECISION
from shelfwise.llm.rows import stored, with_score

_SCORE, _ROW = "_pipeline_score", "_pipeline_row"


def _labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The labels of ``docs``, so those of documents dropped before take no places in a model's sample."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").join(docs.select("doc_id"), "doc_id", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones among them, scores 0.7 or more."""
    model = quality.fit_quality(docs, _labels(spark, docs, sf_dir))
    return with_score(docs, model, _SCORE).where(F.col(_SCORE) >= DECISION).drop(_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, scores under 0.7."""
    model = toxicity.fit_toxicity(docs, _labels(spark, docs, sf_dir))
    return with_score(docs, model, _SCORE).where(F.col(_SCORE) < DECISION).drop(_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80% of the union shared.

    Rows are numbered and written first, so documents without an id or with
    the same id are told apart. Texts without words all stay.
    """
    numbered = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(numbered, shingle_words=5, percent=80, key=_ROW)
    return numbered.join(groups.where("not kept").select(_ROW), _ROW, "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no question of the benchmark. Equal texts share their fate, whatever their ids."""
    named = docs.select(F.xxhash64("text").alias(_ROW), "text")
    leaks = contamination.documents_with_questions(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=_ROW)
    return docs.withColumn(_ROW, F.xxhash64("text")).join(leaks, _ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, packing.tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
