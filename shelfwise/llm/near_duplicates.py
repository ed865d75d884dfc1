"""Groups of documents that share most of their shingles.

Each text is reduced to MinHash samples. Bands of the samples bring similar
texts into the same buckets, and the parity of where the samples fall in a
small bitmap (an odd sketch) tells, by the bits in which two bitmaps differ,
how similar two texts of a bucket are. What may be similar enough is compared
on whole shingle sets, so every link is exact.

Texts with equal sets are one class from the start, and only classes are
compared. At a similarity of 0.8, two texts share no bucket with a
probability of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.rows import join_dealt, stored
from shelfwise.llm.words import Words, mix, shingle_sets, slices, stream

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: Estimates below the asked similarity by this much are still compared in full: over four standard errors of the samples and the sketch.
MARGIN = 0.22
#: Sketches that one task compares at once; larger buckets are dealt over several tasks.
TASK_SKETCHES = 32_768
#: Shingles that one task compares at once; larger groups are dealt over several tasks.
TASK_SHINGLES = 8_000_000

_FACTORS = (stream(SAMPLES, 101) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (stream(SAMPLES, 103) >> np.uint64(32)).astype(np.uint32)
_PLACES = stream(SAMPLES, 107)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value over the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):
        value = (x[i : i + 2048, None] ^ _MASKS) * _FACTORS
        value ^= value >> np.uint32(15)
        np.minimum(least, value.min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples: each sample flips one bit."""
    at = (mix(samples.astype(np.uint64) ^ _PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((np.arange(len(samples))[:, None] * SKETCH_BITS + at).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def differing_bits(similarity: float) -> float:
    """Bits in which the sketches of two sets of this similarity differ, on average."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(Words(batch.column("text")), shingle_words)
            samples = np.array([minhash(s) for s in sets], np.uint32).reshape(-1, SAMPLES)
            wide = samples.astype(np.uint64) * (_PLACES | np.uint64(1))
            bands = mix(wide.reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64) + stream(BANDS, 109))
            some = np.array([len(s) > 0 for s in sets], bool)
            names = np.array([mix(s ^ np.uint64(77)).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names.view(np.int64), mask=~some),
                    pa.array(bands.view(np.int64).tolist(), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in odd_sketch(samples)], pa.binary()),
                ],
                names=["doc", "n", "shingle_set", "bands", "sketch"],
            )

    return sign


def _runs(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each distinct key."""
    order = np.argsort(keys, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)


def _likely_links(most_bits: float):
    """For each bucket, a tree over every set of members that chains of similar sketches connect, and the most typical member."""

    def link(table: pa.Table) -> pa.Table:
        doc = table.column("doc").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(doc), -1)
        a, b = [], []
        for rows in _runs(table.column("group").to_numpy()):
            hub, most = rows[0], 0
            reached, left = [rows[0]], rows[1:]
            bits = sketch[left]
            while len(left):
                at = reached.pop() if reached else None
                if at is None:
                    at, left, bits = left[0], left[1:], bits[1:]
                near = np.bitwise_count(bits ^ sketch[at]).sum(axis=1) <= most_bits
                found = int(near.sum())
                if not found:
                    continue
                if found > most:
                    hub, most = at, found
                a += [doc[at]] * found
                b += doc[left[near]].tolist()
                reached += left[near].tolist()
                left, bits = left[~near], bits[~near]
            a.append(doc[hub])
            b.append(doc[hub])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _exact_links(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], int]:
    """Links that connect the sets just as all pairs with ``100 * shared >= percent * union`` would, and the most typical set.

    Sets that share most with the others come first. Once every set outside
    the largest component has been compared with all, no link can be missing.
    """
    size = np.array([len(s) for s in sets], np.int64)
    _, every = np.unique(np.concatenate(sets), return_inverse=True)
    head = np.cumsum(size) - size
    common = np.add.reduceat(np.bincount(every)[every], head) / size
    marked = np.zeros(int(every.max()) + 1, np.int32)
    component, compared, links = np.arange(len(sets)), np.zeros(len(sets), bool), []

    def compare(i: int) -> None:
        own = every[head[i] : head[i] + size[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[every], head)
        marked[own] = 0
        compared[i] = True
        for j in np.flatnonzero((100 * shared >= percent * (size + size[i] - shared)) & (component != component[i])).tolist():
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]

    alone = np.ones(len(sets), bool)
    for i in np.argsort(-common, kind="stable").tolist():
        if alone[i]:
            compare(i)
            alone[component == component[i]] = False
    while True:
        sizes = np.bincount(component, minlength=len(sets))
        left = np.flatnonzero(~compared & (component != sizes.argmax()))
        if not len(left):
            return links, int(common.argmax())
        compare(int(left[0]))


def _verify(shingle_words: int, percent: int):
    def verify(table: pa.Table) -> pa.Table:
        doc, group = table.column("doc").to_numpy(), table.column("group").to_numpy()
        sets: list[np.ndarray] = []
        for batch in slices(iter(table.select(["text"]).to_batches())):
            sets += shingle_sets(Words(batch.column("text")), shingle_words)
        links = []
        for rows in _runs(group):
            found, hub = _exact_links([sets[r] for r in rows], percent)
            links += [(doc[rows[hub]], doc[rows[hub]]), *((doc[rows[i]], doc[rows[j]]) for i, j in found)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return verify


def _linked(members: DataFrame, data: DataFrame, link, most: int) -> DataFrame:
    """Links that connect the members of each group as ``link`` would if it had the whole group.

    ``members`` has ``doc``, ``group``, ``n`` (its size) and ``total`` (that of
    its group); ``data`` has what ``link`` compares, by ``doc``. A group larger
    than ``most`` is dealt over parts. Each part is linked within itself and
    names its most typical member; these are compared with all parts, which
    joins the parts of a large group of copies. Only the members that still
    lie outside the group's largest component are then compared with the whole
    group.
    """

    def compare(dealt: DataFrame) -> DataFrame:
        return stored(dealt.select("doc", "group", "task").join(data, "doc").groupBy("task").applyInArrow(link, "a long, b long"), "links")

    small, large = members.where(F.col("total") <= most), members.where(F.col("total") > most)
    tasks = 1 + (small.agg(F.sum("n")).first()[0] or 0) * 8 // most
    links = compare(small.withColumn("task", F.pmod(F.xxhash64("group"), F.lit(tasks))))
    if large.isEmpty():
        return links
    parts = large.withColumn("parts", F.ceil(2 * F.col("total") / most)).withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")))
    task = F.xxhash64("group", "part")
    within = compare(parts.withColumn("task", task))
    hubs = within.where("a = b").select(F.col("a").alias("doc")).distinct().join(parts.select("doc", "group"), "doc")
    every = parts.select("group", "part").distinct()
    across = compare(parts.select("doc", "group", "part").union(hubs.join(every, "group").select("doc", "group", "part")).distinct().withColumn("task", task))
    joined = parts.join(connected_components(within.union(across)).withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    main = joined.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = joined.join(main, "group").where("component != main")
    few = outside.groupBy("group").agg(F.ceil(2 * F.sum("n") / most).alias("blocks"))
    blocks = outside.join(few, "group").withColumn("block", F.pmod(F.xxhash64("doc", F.lit(1)), F.col("blocks")))
    met = blocks.select("group", "block").distinct().join(every, "group")
    rest = parts.join(met, ["group", "part"]).select("doc", "group", "block", "part").union(blocks.drop("part").join(every, "group").select("doc", "group", "block", "part"))
    last = compare(rest.distinct().withColumn("task", F.xxhash64("group", "block", "part")))
    return links.union(within).union(across).union(last)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", task_shingles: int = TASK_SHINGLES, task_sketches: int = TASK_SKETCHES
) -> DataFrame:
    """The group of each document among those whose shingle sets overlap by at least ``percent`` of their union.

    ``key`` is a whole number, different in every row. A text of fewer words
    than a shingle has its whole sequence as the only one; a text without
    words, or a null, has none and is linked with nothing. Returns the key,
    ``n_shingles``, ``component_id`` (the smallest key reachable over links)
    and ``kept``, true for one document of each group. Rows without a key are
    left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words), "doc long, n long, shingle_set long, bands array<long>, sketch binary"), "signatures")
    classes = signed.where("n > 0").groupBy("shingle_set").agg(F.min("doc").alias("first"), F.count("*").alias("size"))
    firsts = signed.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi")

    banded = firsts.select("doc", F.explode("bands").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y"))
        .where("size > 1")
        .groupBy("size", "x", "y")  # the same members in several bands need one look
        .agg(F.min("band").alias("band"))
    )
    total = signed.count()
    placed = join_dealt(banded, buckets.select("band", "size"), "band", "size", BANDS * total)
    members = stored(placed.select("doc", F.col("band").alias("group"), F.lit(1).alias("n"), F.col("size").alias("total")), "buckets")
    likely = _linked(members, firsts.select("doc", "sketch"), _likely_links(differing_bits(percent / 100 - MARGIN)), task_sketches)
    found = connected_components(likely).join(firsts.select(F.col("doc").alias("node"), "n"), "node")
    groups = stored(found.select(F.col("node").alias("doc"), F.col("component").alias("group"), "n"), "likely")
    sizes = groups.groupBy("group").agg(F.sum("n").alias("total"), F.count("*").alias("size"))
    groups = stored(join_dealt(groups, sizes, "group", "size", groups.count()).drop("size"), "groups")
    linked = connected_components(_linked(groups, texts, _verify(shingle_words, percent), task_shingles))
    named = classes.join(linked.select(F.col("node").alias("first"), "component"), "first", "left").select("shingle_set", "size", F.coalesce("component", "first").alias("component"))
    result = (
        join_dealt(signed.where("n > 0").select("doc", "n", "shingle_set"), named, "shingle_set", "size", total)
        .select("doc", "n", "component")
        .union(signed.where("n = 0").select("doc", "n", "doc"))
    )
    return result.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))
