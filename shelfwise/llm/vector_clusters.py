"""K-means on whole numbers, with a search that skips most centroids.

Centroids are sorted by the mean of their components. Each vector starts at
the centroid whose mean is nearest to its own and looks outwards. The means
alone put a lower limit on a distance, and the deviations from the mean
raise it; centroids beyond the best one found so far are passed over, and once
a mean is too far away all further ones are. All distances that remain are
computed in whole numbers, so the result is exact and the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.rows import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components stay below this, so that squared distances fit a long.
LARGEST = 1 << 27
_STEP_ROWS = 1 << 14


def whole_vectors(vectors: DataFrame, size: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``packed``, the scaled components as 32-bit integers, of all vectors with ``size`` finite components.

    Others (null, of another length, with null or non-finite components) are
    left out. A component of 131,072 or more is an error: its distances don't
    fit a long.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(vector)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False))
            parts = pc.fill_null(pc.list_flatten(batch.column(vector)).cast(pa.float64()), np.nan)
            values = parts.to_numpy(zero_copy_only=False).reshape(-1, size)
            finite = np.isfinite(values).all(axis=1)
            scaled = np.floor(SCALE * values[finite])
            if scaled.size and np.abs(scaled).max() >= LARGEST:
                raise ValueError(f"a component is {LARGEST // SCALE} or more, too large for exact distances")
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * size), len(scaled), [None, pa.py_buffer(scaled.astype("<i4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(key).filter(pa.array(finite)), packed.cast(pa.binary())], names=[key, "packed"])

    kept = vectors.select(key, vector)
    return kept.mapInArrow(convert, kept.select(key, F.lit(b"").alias("packed")).schema)


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros((0, size), np.int64)
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int64)[column.offset]
    return np.frombuffer(data, "<i4", len(column) * size, start).reshape(-1, size).astype(np.int64)


class CentroidSearch:
    """Finds the nearest of some centroids; of equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.sums, self.spreads = self._moments(centroids)
        self.order = np.argsort(self.sums, kind="stable")

    @staticmethod
    def _moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the components, and the length of their deviations from the mean times the root of their number."""
        sums = x.sum(axis=1)
        return sums, np.sqrt(np.square(x.shape[1] * x - sums[:, None], dtype=np.float64).sum(axis=1) / x.shape[1])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's centroid and the squared distance to it.

        Both limits are compared after multiplying by the number of
        components. They are lowered by more than the rounding of floats can
        raise them, so no centroid is wrongly passed over.
        """
        k, size = self.centroids.shape
        sums, spreads = self._moments(x)
        ranked = self.sums[self.order]
        right = np.searchsorted(ranked, sums)
        left = right - 1
        best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), k)
        open_ = np.arange(len(x))
        for _ in range(k):
            a, b = left[open_], right[open_]
            far_left = np.where(a >= 0, sums[open_] - ranked[np.maximum(a, 0)], np.inf)
            far_right = np.where(b < k, ranked[np.minimum(b, k - 1)] - sums[open_], np.inf)
            go_left = far_left <= far_right
            by_mean = np.minimum(far_left, far_right).astype(np.float64) ** 2
            most = size * best[open_].astype(np.float64) * (1 + 1e-9) + 1
            within = by_mean <= most
            open_, go_left, a, b, by_mean, most = (v[within] for v in (open_, go_left, a, b, by_mean, most))
            if not len(open_):
                break
            at = self.order[np.where(go_left, a, b)]
            left[open_[go_left]] -= 1
            right[open_[~go_left]] += 1
            near = by_mean + (spreads[open_] - self.spreads[at]) ** 2 * (1 - 1e-9) - 1e-6 * spreads[open_] <= most
            rows, at = open_[near], at[near]
            distance = np.square(x[rows] - self.centroids[at]).sum(axis=1)
            closer = (distance < best[rows]) | (distance == best[rows]) & (at < found[rows])
            best[rows[closer]], found[rows[closer]] = distance[closer], at[closer]
        return found, best


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each centroid that has vectors, their number and the sums of their components.

    Tasks add up their own vectors first, so what is moved doesn't grow with the data.
    """
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, counts, sums = CentroidSearch(centroids), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _STEP_ROWS):
                x = _unpacked(batch.column("packed").slice(at, _STEP_ROWS), size)
                found, _ = search.nearest(x)
                counts += np.bincount(found, minlength=k)
                for c in np.unique(found):
                    sums[c] += x[found == c].sum(axis=0)
        rows = np.repeat(np.arange(k), size), np.tile(np.arange(size), k), np.repeat(counts, size), sums.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], names=["cluster", "place", "n", "total"])

    parts = vectors.select("packed").mapInArrow(add, "cluster long, place long, n long, total long")
    added = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    out: dict[int, tuple[int, list[int]]] = {}
    for row in added.orderBy("cluster", "place").collect():
        out.setdefault(row["cluster"], (row["n"], []))[1].append(row["total"])
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int, key: str = "vec_id") -> list[bytes]:
    """The packed vectors with the ``k`` smallest SHA-256 digests of ``seed:key``; equal keys go by their vectors.

    Vectors without a key come last.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [bytes(r["packed"]) for r in vectors.orderBy(digest.asc_nulls_last(), "packed").select("packed").limit(k).collect()]


def cluster_vectors(
    vectors: DataFrame, size: int, k: int = 8, rounds: int = 10, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """``key``, ``cluster`` and squared ``distance`` of every vector with ``size`` finite components, and a table of the clusters.

    That table has ``cluster``, its ``centroid`` in whole numbers, and
    ``inertia``, the distances summed over its vectors. Each of the ``rounds``
    moves every centroid to the mean of its vectors, rounded down; one without
    vectors stays. Fewer than ``k`` vectors make as many clusters. The
    centroids, ``k`` times ``size`` numbers, are all that goes through the
    driver. Repeated rows count as often as they come.
    """
    packed = stored(whole_vectors(vectors, size, key, vector), "vectors")
    start = first_centroids(packed, k, seed, key)
    centroids = np.frombuffer(b"".join(start), "<i4").reshape(-1, size).astype(np.int64)
    for _ in range(rounds if start else 0):
        for c, (n, sums) in _sums(packed, centroids).items():
            centroids[c] = [total // n for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, _STEP_ROWS):
                part = batch.slice(at, _STEP_ROWS)
                cluster, distance = search.nearest(_unpacked(part.column("packed"), size))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=[key, "cluster", "distance"])

    schema = packed.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    assigned = stored(packed.mapInArrow(assign, schema), "clusters")
    inertia = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(c, inertia.get(c, 0), centroid.tolist()) for c, centroid in enumerate(centroids)]
    return assigned, vectors.sparkSession.createDataFrame(rows, "cluster int, inertia long, centroid array<long>")
