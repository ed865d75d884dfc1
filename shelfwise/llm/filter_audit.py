"""What each of several document filters adds, in every order they could run in.

A document's failures make a mask. With filters numbered by their step in an
order, a document goes at the smallest step among the filters it fails. For
all masks and orders at once that is a min-plus product: of the masks (0 where
a filter fails, infinite elsewhere) and of the orders' steps. Documents are
counted by mask first, so the orders cost the same for any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.rows import stored
from shelfwise.llm.words import SPACE, Words, shingle_sets, slices

#: Documents counted at each step: all, good ones and toxic ones.
WEIGHTS = ["n", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"#$%&*|")] = True


def text_failures(column: pa.Array) -> np.ndarray:
    """A mask of four rules for each text: bit 0 under 200 words, 1 under half of the words distinct, 2 over 2% capitals A-Z, 3 any of ``#$%&*|``.

    Null texts count as empty.
    """
    words = Words(column, SPACE, cased=True)
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[words.offsets])
    distinct = np.array([len(s) for s in shingle_sets(words, 1)], np.int64)
    chars = per_text(words.data & 0xC0 != 0x80)
    fails = [words.counts < 200, 100 * distinct < 50 * words.counts, 100 * per_text(_UPPER[words.data]) > 2 * chars, per_text(_MARKS[words.data]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def with_failures(docs: DataFrame, text: str = "text", name: str = "mask") -> DataFrame:
    """``docs`` with the mask of ``text_failures`` as ``name``, in place of the texts."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rest = batch.drop_columns(text)
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(text_failures(batch.column(text)), pa.int32())], names=[*rest.schema.names, name])

    return docs.mapInArrow(judge, docs.drop(text).schema.add(name, "integer"))


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The orders (one row each, filters by number) and the step at which each mask goes in each order, ``n_filters`` if it never does."""
    orders = np.array(list(permutations(range(n_filters))))
    steps = np.argsort(orders, axis=1)  # the inverse: at which step each filter runs
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    cost = np.where(fails == 1, 0, n_filters)
    return orders, np.minimum((cost[:, None, :] + steps[None, :, :]).min(axis=2), n_filters)


def audit_filters(docs: DataFrame, filters: str, part: str = "part", mask: str = "mask") -> DataFrame:
    """For each ``part``, order of the ``filters`` (one letter each) and step, the ``COUNTS`` of documents.

    ``docs`` has one row per document: ``part``, ``mask`` (bit i set if it
    fails filter i), ``good`` and ``toxic`` (0 or 1; null counts as 0). A null
    part counts as the empty string. All orders are listed, so keep to about
    seven filters: their number is the factorial.
    """
    n = len(filters)
    orders, gone = removal_steps(n)
    masks, places = 1 << n, len(orders) * n
    at = np.tile(np.arange(n), len(orders))  # the step of each line of the result
    by = orders.ravel()  # and the filter that runs there
    gone = np.repeat(gone, n, axis=1)
    fails = np.arange(masks)[:, None] >> by & 1
    removed, redundant = (gone == at).astype(np.int64), ((gone < at) & (fails == 1)).astype(np.int64)
    names = np.repeat(["".join(filters[f] for f in o) for o in orders], n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs_of = np.zeros((len(WEIGHTS), masks), np.int64)
                for group in row["groups"]:
                    docs_of[:, group["mask"]] = [group[w] for w in WEIGHTS]
                lost = docs_of @ removed
                left = docs_of[0].sum() - np.cumsum(lost[0].reshape(-1, n), axis=1).ravel()
                shares = np.zeros(n, np.int64)
                np.add.at(shares, by, lost[0])
                found = [left, lost[0], docs_of[0] @ redundant, docs_of[0][1 << by], lost[1], lost[2], shares[by]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * places), pa.array(names), pa.array(at + 1, pa.int32()), *(pa.array(f, pa.int64()) for f in found)],
                    names=["part", "filter_order", "step", *COUNTS],
                )

    one = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c)
    counted = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), F.col(mask).alias("mask")).agg(F.count("*").alias("n"), one("good"), one("toxic"))
    grouped = counted.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("groups"))
    return grouped.mapInArrow(count, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def documents_to_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the source), ``mask``, ``good`` and ``toxic`` of every document.

    To the four rules of ``text_failures``, bit 4 adds those whose text a
    smaller ``doc_id`` has too. Texts are compared by a digest of 128 bits. A
    row without an id counts as the largest, and rows with the same id and
    text aren't copies of each other. Of repeated labels the higher counts.

    The first document of each text is found by an aggregation and joined by
    its own id, so a text that very many documents share is never in one place.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.col("source").alias("part"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    judged = stored(with_failures(rows), "failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    copied = F.coalesce("first", F.lit(1 << 4))
    return judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select("part", F.col("mask").bitwiseOR(copied).alias("mask"), "good", "toxic")
