"""Toxicity of documents and of their sentences, learned from document labels alone.

A document is toxic if at least one of its sentences is: each sentence has a
probability of its own, and noisy-or combines them,
``1 - product(1 - p)``. Training fits the sentence model through that formula
to labelled documents, so it finds by itself which sentences are to blame.
A sentence's probability is a logistic regression on its words and their
stems (first four and five bytes), in hashed columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.rows import labelled_sample, with_score
from shelfwise.llm.words import LOWER, NOT_LETTERS, Words, mix, slices

#: Labelled documents that the sentence model is fitted on, at most.
SAMPLE_ROWS = 10_000
BITS = 20
#: Columns seen in fewer labelled documents than this are left out.
LEAST_DOCUMENTS = 8
EPOCHS = 90
#: Text that is encoded at once while fitting.
FITTED_BYTES = 1 << 20
RATE = 0.5
SPARSITY = 1e-4

_ENDS = np.zeros(256, bool)
_ENDS[[10, 33, 46, 63]] = True


class Sentences:
    """Sentences with words: line breaks and the marks ``.!?`` end one. ``doc``: the text of each; ``span``: its bytes there."""

    def __init__(self, column: pa.Array):
        words = Words(column, NOT_LETTERS)
        ends = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
        doc = np.repeat(np.arange(len(words)), words.counts)
        place = ends[words.start] + doc
        new = np.ones(len(place), bool)
        new[1:] = place[1:] != place[:-1]
        self.texts, self.of_word = len(words), np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        self.doc = doc[heads]
        base = words.offsets[self.doc]
        self.span = np.stack([words.start[heads] - base, words.end[np.append(heads[1:], len(new))[: len(heads)] - 1] - base], axis=1)
        self.words = words

    def __len__(self) -> int:
        return len(self.doc)

    def columns(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sentence and column of every word, then of every stem."""
        w, shift = self.words, np.uint64(64 - BITS)
        yield self.of_word, (w.hashes >> shift).astype(np.int32)
        data = LOWER[np.append(w.data, np.zeros(5, np.uint8))]
        size, stem = w.end - w.start, np.zeros(len(w.start), np.uint64)
        for k in range(5):
            stem = stem * np.uint64(257) + data[w.start + k] + np.uint64(1)
            if k >= 3:
                long = size > k
                yield self.of_word[long], (mix(stem[long]) >> shift).astype(np.int32)


def _noisy_or(z: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
    """``-log`` of the probability that no sentence of a text is toxic."""
    return np.bincount(doc, weights=np.logaddexp(0, z), minlength=texts)


def _gathered(to: np.ndarray, size: int, values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Sums of ``values[of]`` by ``to``, a million pairs at a time to save memory."""
    total = np.zeros(size)
    for i in range(0, len(to), 1 << 20):
        part = slice(i, i + (1 << 20))
        total += np.bincount(to[part], weights=values[of[part]], minlength=size)
    return total


def _narrowed(sentence: np.ndarray, column: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose column is ``used``, its number now counting those alone; moved up in place to save memory."""
    number, to = np.cumsum(used) - 1, 0
    for i in range(0, len(column), 1 << 20):
        part = column[i : i + (1 << 20)]
        kept = np.flatnonzero(used[part])
        end = to + len(kept)
        sentence[to:end], column[to:end] = sentence[i + kept], number[part[kept]]
        to = end
    return sentence[:to], column[:to]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentences(self, column: pa.Array) -> tuple[Sentences, np.ndarray]:
        """The sentences of the texts and the log-odds that each is toxic. A word counts once in a sentence."""
        found = Sentences(column)
        keys = []
        for sentence, column_ in found.columns():
            used = self.weights[column_] != 0
            keys.append(sentence[used].astype(np.int64) << BITS | column_[used])
        key = np.unique(np.concatenate(keys))
        weights = self.weights[key & ((1 << BITS) - 1)]
        return found, self.bias + np.bincount(key >> BITS, weights=weights, minlength=len(found))

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 for one without words."""
        found, z = self.sentences(column)
        return -np.expm1(-_noisy_or(z, found.doc, found.texts))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels.toxic`` (1 toxic, 0 not) of at most ``rows`` labelled documents that are ``usable``.

    Without labelled documents, or with one label only, words have no weight.
    """
    texts, y = labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, rows)
    n = len(y)
    model = ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((y.sum() + 0.5) / (n + 1)) - 2))
    if len(np.unique(y)) < 2:
        return model
    held = pa.record_batch({"text": pa.array(texts, pa.string())})
    del texts
    low = (1 << BITS) - 1

    def encoded() -> Iterator[tuple[Sentences, np.ndarray]]:
        for batch in slices(iter([held]), most=FITTED_BYTES):
            found = Sentences(batch.column("text"))
            yield found, np.unique(np.concatenate([s.astype(np.int64) << BITS | c for s, c in found.columns()]))

    # read twice, so only what is used is ever held
    seen, times = np.zeros(1 << BITS, np.int32), np.zeros(1 << BITS, np.int64)
    sentences = 0
    for found, key in encoded():
        sentences += len(found)
        times += np.bincount(key & low, minlength=1 << BITS)
        per_doc = np.unique(found.doc[key >> BITS].astype(np.int64) << BITS | key & low)
        seen += np.bincount(per_doc & low, minlength=1 << BITS).astype(np.int32)
    names = np.flatnonzero(seen >= LEAST_DOCUMENTS)
    number = np.zeros(1 << BITS, np.int32)
    number[names] = np.arange(len(names))
    # filled in place: parts put together at the end would need the memory twice
    sentence, column = np.empty((2, times[names].sum()), np.int32)
    doc = np.empty(sentences, np.int32)
    pairs, at, before = 0, 0, 0
    for found, key in encoded():
        key = key[seen[key & low] >= LEAST_DOCUMENTS]
        sentence[pairs : pairs + len(key)] = (key >> BITS) + before
        column[pairs : pairs + len(key)] = number[key & low]
        doc[before : before + len(found)] = found.doc + at
        pairs, at, before = pairs + len(key), at + found.texts, before + len(found)
    del held, found, key
    w, g2 = np.zeros(len(names)), np.full(len(names), 1e-8)
    bias, bias2 = model.bias, 1e-8
    for epoch in range(EPOCHS):  # AdaGrad on the likelihood of the labels; small weights shrink to zero
        z = bias + _gathered(sentence, len(doc), w, column)
        total = _noisy_or(z, doc, n)
        slope = np.where(y == 1, np.minimum(np.exp(-total) / np.maximum(-np.expm1(-total), 1e-9), 50), -1.0)
        pull = slope[doc] / (1 + np.exp(-np.clip(z, -30, 30))) / n
        g = _gathered(column, len(w), pull, sentence)
        g2 += g * g
        step = RATE / np.sqrt(g2)
        w = w + step * g
        w = np.sign(w) * np.maximum(np.abs(w) - SPARSITY * step, 0)
        bias2 += pull.sum() ** 2
        bias += RATE * pull.sum() / np.sqrt(bias2)
        if epoch == EPOCHS // 4:  # what has no weight by now stays without
            used = w != 0
            sentence, column = _narrowed(sentence, column, used)
            names, w, g2 = names[used], w[used], g2[used]
    model.weights[names] = w
    model.bias = float(bias)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; null texts count as empty."""
    return with_score(docs, model)


def toxic_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5, key: str = "doc_id") -> DataFrame:
    """Every sentence with a probability of at least ``least``: key, byte span in the UTF-8 text, sentence, score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, z = model.sentences(batch.column("text"))
            p = 1 / (1 + np.exp(-z))
            hit = np.flatnonzero(p >= least)
            at = found.words.offsets[found.doc[hit]][:, None] + found.span[hit]
            texts = [found.words.data[a:b].tobytes().decode(errors="replace") for a, b in at.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(found.doc[hit])), pa.array(found.span[hit, 0]), pa.array(found.span[hit, 1]), pa.array(texts, pa.string()), pa.array(p[hit])],
                names=[key, "start", "end", "sentence", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(find, f"`{key}` {kind}, start long, end long, sentence string, score double")
