"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.words import slices
from shelfwise.session import store_root


#: Text that is brought together for fitting a model, at most.
SAMPLE_BYTES = 64 << 20
#: A key with more than one in so many of the rows is frequent.
FREQUENT = 1000
#: Tasks over which the rows of a frequent key are dealt.
DEALT = 64


def part_of(key: str, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that a row falls in by the CRC-32 of its key as text; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % parts


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a new folder of the shared store and read back.

    Cuts the lineage: later stages, and retries after a lost executor, read
    the files rather than computing the rows again.
    """
    path = f"{store_root(df.sparkSession)}/shelfwise/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_dealt(many: DataFrame, ones: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``many`` joined on ``key`` with ``ones``, which has a row for each key and, in ``size``, how many rows of ``many`` have it.

    The rows of frequent keys are dealt over several tasks, each with a copy of
    the key's row in ``ones``. ``total`` is the number of rows in ``many``,
    about; no more than ``FREQUENT`` keys can be frequent, so all tasks can know them.
    """
    often = F.col(size) * FREQUENT > total
    known = F.broadcast(ones.where(often).select(key, F.lit(True).alias("_often")))
    dealt = many.join(known, key, "left").withColumn("_part", F.when(F.col("_often"), F.pmod(F.xxhash64(*many.columns), F.lit(DEALT)).cast("int")).otherwise(0)).drop("_often")
    copies = ones.withColumn("_part", F.explode(F.when(often, F.sequence(F.lit(0), F.lit(DEALT - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies, [key, "_part"]).drop("_part")


def with_score(docs: DataFrame, scorer: Callable[[pa.Array], np.ndarray], name: str = "score", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``scorer`` of each whole text (null counts as empty), as ``name``.

    A column that already has this name is replaced.
    """
    kept = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            values = pa.array(np.asarray(scorer(batch.column(text)), np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])

    return kept.mapInArrow(score, StructType([*kept.schema.fields]).add(name, "double"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, key: str = "doc_id", text: str = "text", most_bytes: int = SAMPLE_BYTES) -> tuple[list[str], np.ndarray]:
    """Up to ``rows`` labelled texts of ``most_bytes`` together and their 0/1 labels, for fitting on one machine.

    The rows are those with the lowest hash of their key among labelled rows
    that are ``usable``, so they are the same in every run and evenly spread.
    Where they are too long together, the first by the same hash are taken, and
    texts over a 64th of ``most_bytes`` are left out.
    Rows without a key or label are left out; a key labelled twice counts by
    its higher label.
    """
    picked = (
        labels.where(usable & F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("k"))
        .agg(F.max(label).alias("y"))
        .orderBy(F.xxhash64("k"), "k")
        .limit(rows)
    )
    # at most ``rows`` rows, so one task can put them in order
    so_far = F.sum(F.octet_length("t")).over(Window.orderBy(F.xxhash64("k"), "k").rowsBetween(Window.unboundedPreceding, 0))
    found = (
        docs.select(F.col(key).alias("k"), F.coalesce(text, F.lit("")).alias("t"))
        .join(F.broadcast(picked), "k")
        .where(F.octet_length("t") <= most_bytes // 64)
        .withColumn("so_far", so_far)
        .where(F.col("so_far") <= most_bytes)
        .select("t", "y")
        .toArrow()
    )
    return found["t"].to_pylist(), found["y"].to_numpy().astype(np.int64)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
