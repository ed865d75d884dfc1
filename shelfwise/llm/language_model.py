"""Scoring texts with a trigram model mixed by deleted interpolation.

The probability of a word is a weighted mean of four estimates: how often it
followed the two words before, how often it followed the one before, how often
it came at all, and one share for each known word and the unknown. The weights
depend on how often the context was seen, and expectation-maximisation finds
them on a part of the training texts whose own counts are taken away for it.

Texts are encoded once in blocks. Each block asks for the counts of its
distinct n-grams, sorted and dealt by ranges of their hashes; each range adds
up what all blocks have and answers every block in the order it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.rows import stored
from shelfwise.llm.words import Words, mix, slices, stream

BLOCK_BYTES = 6 << 20
#: N-grams that one range adds up, about.
RANGE_NGRAMS = 3_000_000
#: One in so many training texts is taken away to fit the weights.
TUNING_PARTS = 16
ROUNDS = 40

_END, _START = stream(2, 307)
_FACTORS = stream(6, 311) | np.uint64(1)
_BUCKETS = 18
_LEVELS = 41


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: their high bytes are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass
class _Block:
    """Some texts as numbers of their distinct words, each text with an end; ``first`` says where each begins.

    N-grams are named by ``bits`` of their hash.
    """

    tokens: np.ndarray
    first: np.ndarray
    names: np.ndarray
    bits: int

    def __post_init__(self) -> None:
        """``ngrams``: the distinct n-grams, in order, with n in the lowest bits; ``which``: for n from 1 to 3, that of each word."""
        word = self.names[self.tokens]
        one = np.empty_like(word)
        one[1:] = word[:-1]
        one[self.first] = _START
        two = np.empty_like(word)
        two[1:] = one[:-1]
        two[self.first] = _START
        a = _FACTORS
        names = [word * a[0], word * a[1] + one * a[2], word * a[3] + one * a[4] + two * a[5]]
        tagged = np.concatenate([mix(x) >> np.uint64(64 - self.bits) << np.uint64(2) | np.uint64(n + 1) for n, x in enumerate(names)])
        self.ngrams, which = np.unique(tagged, return_inverse=True)
        self.which = which.reshape(3, -1)

    @classmethod
    def of(cls, row: dict, bits: int) -> _Block:
        return cls(_unpacked(row["tokens"], np.int32), _unpacked(row["first"], np.int64), _unpacked(row["names"], np.uint64), bits)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = TaskContext.get().partitionId() << 32
    for whole in slices(batches, "text", BLOCK_BYTES):
        role = whole.column("role").to_numpy()
        for kind in np.unique(role).tolist():
            batch = whole.filter(pa.array(role == kind))
            words = Words(batch.column("text"))
            hashes = np.insert(words.hashes, words.first[1:], _END)
            names, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            often = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which pack well
            number = np.empty(len(names), np.int32)
            number[often] = np.arange(len(names))
            row = {
                "block": [made],
                "role": pa.array([kind], pa.int32()),
                "docs": pa.array([batch.column("doc").to_pylist()], pa.list_(batch.schema.field("doc").type)),
                "tokens": [_packed(number[tokens])],
                "first": [_packed((words.first[:-1] + np.arange(len(words))).astype(np.int64))],
                "names": [_packed(names[often])],
                "size": [len(tokens)],
            }
            made += 1
            yield pa.RecordBatch.from_pydict(row)


def _ask(ranges: int, bits: int):
    width = np.uint64((4 << bits) // ranges + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block.of(row, bits)
                counts = np.bincount(block.which.ravel(), minlength=len(block.ngrams)).astype(np.uint32) if row["role"] else np.zeros(0, np.uint32)
                cuts = np.searchsorted(block.ngrams, np.arange(ranges + 1, dtype=np.uint64) * width).tolist()
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array([r for r, _, _ in parts], pa.int64()),
                        "block": pa.array([row["block"]] * len(parts), pa.int64()),
                        "role": pa.array([row["role"]] * len(parts), pa.int32()),
                        "ngrams": [_packed(np.diff(block.ngrams[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                        "counts": [_packed(counts[a:b]) for _, a, b in parts],
                    }
                )

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Counts over all training blocks, and over those for tuning alone, of what each block asked for."""
    rows = table.to_pylist()
    ngrams = [np.cumsum(_unpacked(r["ngrams"], np.uint64), dtype=np.uint64) for r in rows]
    every, which = np.unique(np.concatenate(ngrams), return_inverse=True)
    parts = np.split(which, np.cumsum([len(n) for n in ngrams])[:-1])
    total, tuning = np.zeros(len(every), np.int64), np.zeros(len(every), np.int64)
    for row, part in zip(rows, parts, strict=True):
        if row["role"]:
            counts = _unpacked(row["counts"], np.uint32)
            total[part] += counts
            if row["role"] == 2:
                tuning[part] += counts
    known = int(((every & np.uint64(3)) == 1)[total > 0].sum())
    return pa.table(
        {
            "block": pa.array([r["block"] for r in rows], pa.int64()),
            "range": pa.array([r["range"] for r in rows], pa.int64()),
            "total": [_packed(total[p]) for p in parts],
            "tuning": [_packed(tuning[p]) if r["role"] == 2 else b"" for r, p in zip(rows, parts, strict=True)],
            "known": pa.array([known] + [0] * (len(rows) - 1), pa.int64()),
        }
    )


@dataclass
class _Estimates:
    """For each word: the four estimates of its probability, and the bucket of its context."""

    shares: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, block: _Block, counts: np.ndarray, tokens: int, texts: int, known: int) -> _Estimates:
        one, two, three = (counts[w].astype(np.float64) for w in block.which)
        after_one, after_two = np.append(texts, one[:-1]), np.append(texts, two[:-1])
        after_one[block.first] = after_two[block.first] = texts
        ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
        shares = np.stack([np.full(len(one), 1 / (known + 1)), one / max(tokens, 1), ratio(two, after_one), ratio(three, after_two)])
        level = lambda c: np.minimum(np.log2(np.maximum(c, 1)).astype(np.int64), 7)
        return cls(shares, np.where(after_two > 0, 10 + level(after_two), np.where(after_one > 0, 1 + level(after_one), 0)))


def _cells(estimates: _Estimates) -> tuple[np.ndarray, np.ndarray]:
    """The estimates rounded to powers of two (of its root for two and three words), as one number each, and how many have it."""
    cell = estimates.bucket
    for share, steps in zip(estimates.shares[1:], (1, 2, 2), strict=True):
        level = np.where(share > 0, np.clip(np.round(-steps * np.log2(np.maximum(share, 1e-300))), 0, _LEVELS - 2), _LEVELS - 1)
        cell = cell * _LEVELS + level.astype(np.int64)
    return np.unique(cell, return_counts=True)


def fit_weights(cells: np.ndarray, counts: np.ndarray, known: int) -> np.ndarray:
    """The weights of the four estimates in each bucket, by expectation-maximisation over rounded estimates."""
    shares, rest = [], cells
    for steps in (2, 2, 1):
        level, rest = rest % _LEVELS, rest // _LEVELS
        shares.insert(0, np.where(level == _LEVELS - 1, 0.0, 2.0 ** (-level / steps)))
    shares = np.stack([np.full(len(cells), 1 / (known + 1)), *shares])
    weights = np.full((_BUCKETS, 4), 0.25)
    for _ in range(ROUNDS):
        part = weights[rest].T * shares
        part *= counts / part.sum(axis=0)
        # a hundredth of an observation keeps every estimate in play
        sums = np.stack([np.bincount(rest, weights=p, minlength=_BUCKETS) for p in part], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, by a model of the texts that are ``usable``.

    A-Z are lower-cased; the end of a text is a word too, so a null or empty
    text has one. Returns the key, ``n_tokens``, ``n_known`` (words that the
    training texts have), ``train_tokens``, ``base_score`` (each word by its
    own count plus one) and ``score``. Rows where ``usable`` is null don't
    train. Repeated rows count and are returned once each.
    """
    tuned = F.coalesce(F.pmod(F.xxhash64(key), F.lit(TUNING_PARTS)) == 0, F.lit(False))
    role = F.when(F.coalesce(usable, F.lit(False)), F.when(tuned, 2).otherwise(1)).otherwise(0)
    kind = docs.schema[key].dataType.simpleString()
    blocks = stored(
        docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), role.cast("int").alias("role")).mapInArrow(
            _encode, f"block long, role int, docs array<{kind}>, tokens binary, first binary, names binary, size long"
        ),
        "blocks",
    )
    trained = F.col("role") > 0
    of = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")
    size = blocks.agg(
        of(F.col("size"), F.lit(True)).alias("all"),
        of(F.col("size"), trained).alias("tokens"), of(F.size("docs"), trained).alias("texts"),
        of(F.col("size"), F.col("role") == 2).alias("tuning_tokens"), of(F.size("docs"), F.col("role") == 2).alias("tuning_texts"),
    ).first()
    ranges = 1 + 3 * size["all"] // RANGE_NGRAMS
    # the names grow with the texts, so that two n-grams share one in a few million cases at most
    bits = min(61, (3 * size["all"]).bit_length() + 22)
    asked = blocks.select("block", "role", "tokens", "first", "names").mapInArrow(_ask(ranges, bits), "range long, block long, role int, ngrams binary, counts binary")
    answers = stored(asked.groupBy("range").applyInArrow(_answer, "block long, range long, total binary, tuning binary, known long"), "answers")
    known = answers.agg(F.sum("known")).first()[0] or 0

    def counts_of(table: pa.Table, column: str) -> np.ndarray:
        rows = sorted(zip(table.column("range").to_pylist(), table.column(column).to_pylist(), strict=True))
        return np.concatenate([_unpacked(x, np.int64) for _, x in rows])

    def tune(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Block.of(left.to_pylist()[0], bits)
        rest = counts_of(right, "total") - counts_of(right, "tuning")
        cells, counts = _cells(_Estimates.of(block, rest, size["tokens"] - size["tuning_tokens"], size["texts"] - size["tuning_texts"], known))
        return pa.table({"cell": cells, "n": counts})

    def joined(which: Column, apply, schema: str) -> DataFrame:
        some = blocks.where(which)
        return some.groupBy("block").cogroup(answers.join(some.select("block"), "block", "left_semi").groupBy("block")).applyInArrow(apply, schema)

    # there are at most 18 x 41**3 cells, however many texts
    cells = joined(F.col("role") == 2, tune, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = fit_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), known)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block, counts = _Block.of(row, bits), counts_of(right, "total")
        estimates = _Estimates.of(block, counts, size["tokens"], size["texts"], known)
        own = counts[block.which[0]]
        add = lambda x: np.add.reduceat(x, block.first)
        return pa.table(
            {
                key: left.column("docs").combine_chunks().flatten(),
                "n_tokens": add(np.ones(len(own), np.int64)),
                "n_known": add((own > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.first), size["tokens"], np.int64),
                "base_score": add(np.log10((own + 1) / (size["tokens"] + known + 1))),
                "score": add(np.log10((weights[estimates.bucket].T * estimates.shares).sum(axis=0))),
            }
        )

    return joined(F.lit(True), score, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
