"""Fingerprints that texts sharing long passages have largely in common.

A text is parsed into phrases whose borders depend only on a few neighbouring
symbols: deterministic coin tossing turns the symbols into labels of less
than a byte that still differ between neighbours, and a phrase starts at each
label larger than both its neighbours. Phrases are named by their content,
and the names are parsed again, level by level. Equal passages so have equal
names inside, wherever they stand in a text. A fingerprint has the names of
all phrases of a text, so it grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shelfwise.llm.words import mix, slices, stream, text_bytes

#: Phrases of this level, about 30 bytes each, are compared.
LEVEL = 3
#: Texts are parsed in slices that fit a processor's cache.
_SLICE_BYTES = 1 << 19
#: Rows whose fingerprints are compared at once.
_COMPARED_ROWS = 512
PHRASES = ArrayType(StructType().add("start", "integer").add("name", "long"))

_PLACES = stream(64, 211) | np.uint64(1)


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ wherever neighbours differ, each from a symbol and few before it."""
    labels = names
    for kind in (np.uint8,) * 3:
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[first] = ~labels[first]
        differ = labels ^ before
        lowest = differ & (~differ + labels.dtype.type(1))
        place = np.bitwise_count(lowest - labels.dtype.type(1))
        labels = (2 * place + ((labels & lowest) != 0)).astype(kind)
    return labels


def _parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the next level's phrases, where each text begins among them (``first`` says it for ``names``), and where each phrase begins in ``names``."""
    edge = np.zeros(len(names), bool)
    edge[first] = True
    new = np.ones(len(names), bool)  # repeats of a symbol count as one symbol of that length
    new[1:] = (names[1:] != names[:-1]) | edge[1:]
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(names)))
    symbols = names[heads].astype(np.uint64)
    symbols = np.where(lengths > 1, mix(symbols + lengths.astype(np.uint64) * _PLACES[0]), symbols)
    edge = edge[heads]
    labels = _labels(symbols, np.flatnonzero(edge))
    labels[edge] = 255
    opens = edge.copy()
    opens[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~edge[:-2]
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(symbols)))
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(mix(symbols) * _PLACES[place % 64], starts)), np.flatnonzero(edge[starts]), heads[starts]


def _phrases(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The names of all phrases, the byte of its text at which each begins, and where the phrases of each text begin and end."""
    data, offsets = text_bytes(column)
    some = np.flatnonzero(np.diff(offsets))
    bounds = np.zeros(len(offsets), np.int64)
    if not len(some):
        return np.zeros(0, np.uint64), bounds[:0], bounds
    names, first, place = data, offsets[some], np.arange(len(data))
    for _ in range(LEVEL):
        names, first, starts = _parse(names, first)
        place = place[starts]
    counts = np.diff(np.append(first, len(names)))
    bounds[some + 1] = counts
    return names, place - np.repeat(offsets[some], counts), np.cumsum(bounds)


def _fingerprints(names: np.ndarray, bounds: np.ndarray) -> list[str]:
    values = (names >> np.uint64(32)).astype(np.uint32)
    return [np.unique(values[a:b]).astype(">u4").tobytes().hex() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def fingerprints(column: pa.Array) -> list[str]:
    """A fingerprint of each text; null counts as empty, which has an empty one.

    The first eight hexadecimal digits of the names of all the text's distinct phrases, in order.
    """
    names, _, bounds = _phrases(column)
    return _fingerprints(names, bounds)


def with_fingerprints(docs: DataFrame, columns: dict[str, str], phrases: dict[str, str] | None = None) -> DataFrame:
    """All columns of ``docs`` and, for each text column in ``columns``, its fingerprints under the name given there.

    For those that are also in ``phrases``, the text's phrases follow under the
    name given there: in the order of the text, the byte of its UTF-8 form at
    which each starts and its 64-bit name. Columns that already have one of
    those names are replaced.
    """
    phrases = phrases or {}
    kept = docs.drop(*columns.values(), *phrases.values())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns)), _SLICE_BYTES):
            prints, lists = [], {}
            for c in columns:
                names, place, bounds = _phrases(batch.column(c))
                prints.append(pa.array(_fingerprints(names, bounds), pa.string()))
                if c in phrases:
                    parts = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(names.view(np.int64))], names=["start", "name"])
                    lists[c] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), parts)
            yield pa.RecordBatch.from_arrays([*batch.columns, *prints, *(lists[c] for c in phrases)], names=[*batch.schema.names, *columns.values(), *phrases.values()])

    schema = StructType([*kept.schema.fields])
    for name in columns.values():
        schema = schema.add(name, "string")
    for name in phrases.values():
        schema = schema.add(name, PHRASES)
    return kept.mapInArrow(add, schema)


def _numbered(prints: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The names in some fingerprints, each after the number of its row, and how many each row has."""
    texts = [p or "" for p in prints]
    counts = np.array([len(t) // 8 for t in texts], np.int64)
    names = np.frombuffer(bytes.fromhex("".join(texts)), ">u4").astype(np.uint64)
    return np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(32), counts) | names, counts


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of phrases, among those of either text, that two fingerprint columns have in common.

    From 0 to 1; 1 for two empty texts and 0 for an empty and another. A null
    fingerprint counts as an empty one.
    """

    out = [np.zeros(0)]
    for i in range(0, len(a), _COMPARED_ROWS):
        (one, n), (other, m) = (_numbered(x.iloc[i : i + _COMPARED_ROWS].tolist()) for x in (a, b))
        common = np.bincount((np.intersect1d(one, other, assume_unique=True) >> np.uint64(32)).astype(np.int64), minlength=len(n))
        either = n + m - common
        out.append(np.where(either > 0, common / np.maximum(either, 1), 1.0))
    return pd.Series(np.concatenate(out), dtype="float64")
