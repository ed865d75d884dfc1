"""Text quality from how well two dictionaries compress a text.

One Zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text is compressed with each, in blocks; the difference of the
sizes per byte says which kind it is closer to. A logistic regression on that
difference, on how compressible the text is and on its length turns the
figures into a probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.rows import labelled_sample, with_score
from shelfwise.llm.words import text_bytes

#: Labelled texts that the dictionaries and the calibration are fitted on, at most.
SAMPLE_ROWS = 15_000
DICTIONARY_BYTES = 64 << 10
#: Text that each dictionary is trained on, at most.
SOURCE_BYTES = 100 * DICTIONARY_BYTES
#: Dictionaries help at the start of a stream, so texts are compressed in blocks of this size.
BLOCK_BYTES = 4 << 10
LEVEL = 3


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def drawn_blocks(texts: Iterable[bytes], most: int = SOURCE_BYTES) -> list[bytes]:
    """Blocks of all texts, ``most`` bytes of them together.

    Every text gives one block before any gives a second, and so on; which
    blocks and texts come first is drawn at random, the same in every run.
    """
    draw = np.random.default_rng(0)
    turns = []
    for blocks in map(_blocks, texts):
        turns += [(turn, draw.random(), blocks[i]) for turn, i in enumerate(draw.permutation(len(blocks)).tolist())]
    samples, total = [], 0
    for _, _, block in sorted(turns, key=lambda t: t[:2]):
        if total + len(block) > most:
            break
        samples.append(block)
        total += len(block)
    return samples


def _dictionary(texts: Iterable[bytes]) -> bytes:
    """A dictionary of the texts' common parts; of few texts, the texts themselves."""
    samples = drawn_blocks(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to find common parts
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """``bad`` and ``good`` are dictionaries, ``weights`` those of the calibration; without dictionaries every text scores ``prior``."""

    bad: bytes
    good: bytes
    weights: np.ndarray | None
    prior: float
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def _features(self, column: pa.Array) -> np.ndarray:
        if not self._compressors:
            for content in (self.bad, self.good):
                shared = zstandard.ZstdCompressionDict(content)
                self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False))
        data, offsets = text_bytes(column)
        sizes = np.zeros((len(offsets) - 1, 2))
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for block in _blocks(data[a:b].tobytes()):
                for k, compressor in enumerate(self._compressors):
                    sizes[i, k] += len(compressor.compress(block))
        length = np.diff(offsets) + 8.0
        gain, packed, size = 8 * (sizes[:, 0] - sizes[:, 1]) / length, sizes[:, 1] / length, np.log(length) / 8
        one = np.ones(len(length))
        return np.stack([one, gain, packed, size, gain**2, gain * packed, packed**2, gain * size, packed * size, size**2], axis=1)

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        if self.weights is None:
            return np.full(len(column), self.prior)
        return 1 / (1 + np.exp(-np.clip(self._features(column) @ self.weights, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels.quality`` (1 good, 0 bad) of at most ``rows`` labelled documents that are ``usable``.

    The dictionaries come from one half of them and the calibration from the
    other. Where either half lacks a label, every text scores the share of
    good texts, and 0.5 without any label.
    """
    texts, y = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, rows)
    prior = (y.sum() + 1) / (len(y) + 2)
    half = np.arange(len(y)) % 2 == 0
    if any(len(np.unique(y[part])) < 2 for part in (half, ~half)):
        return QualityModel(b"", b"", None, prior)
    bad, good = (_dictionary(texts[i].encode() for i in np.flatnonzero(half & (y == label))) for label in (0, 1))
    model = QualityModel(bad, good, np.zeros(10), prior)
    x, target = model._features(pa.array([texts[i] for i in np.flatnonzero(~half)])), y[~half]
    w = model.weights
    for _ in range(30):  # Newton's method for a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x.T * (p * (1 - p) + 1e-9)) @ x + 0.01 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (target - p) - 0.01 * w)
    model.weights = w
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good; null texts count as empty."""
    return with_score(docs, model)
