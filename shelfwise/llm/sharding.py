"""Dealing rows into shards of bounded size by extendible hashing.

Every row has a 64-bit address: half from its key and half of its own, so
rows of one very frequent key can part too. The directory starts with one
shard for all addresses. A shard over the limit splits on the next bit of the
address, and only such shards do, until all fit. Sizes are summed for many
prefixes at once, so twelve splits in a row take one pass, and only what is
still too large after them is looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfwise.llm.rows import stored

LIMIT_BYTES = 64 << 20
ADDRESS_BITS = 64
_STEP = 12


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of the address, as text of zeros and ones."""
    return F.substring("address", F.lit(1), depth if isinstance(depth, Column) else F.lit(depth))


def assign_shards(rows: DataFrame, size: Column, key: str = "doc_id", limit: int = LIMIT_BYTES) -> DataFrame:
    """All columns of ``rows`` with ``shard`` (its prefix, after an ``s``), ``shard_depth``, ``shard_rows`` and ``shard_bytes``.

    ``size`` is a row's bytes; null counts as 0. Every shard holds at most
    ``limit`` bytes, unless a single row is larger: it has a shard of its own
    or shares one with none but itself. A null key is a key like others, and
    repeated rows are dealt one by one. Columns of ``rows`` that have the
    names of the new ones are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "shard_depth", "shard_rows", "shard_bytes")]
    half = [F.lpad(F.bin(F.shiftrightunsigned(x, 32)), 32, "0") for x in (F.xxhash64(key), F.xxhash64(F.monotonically_increasing_id(), F.lit(1)))]
    left = stored(rows.select(F.struct(*columns).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"), F.concat(*half).alias("address")), "addresses")
    done, depth = None, 0
    while True:
        deepest = min(depth + _STEP, ADDRESS_BITS)
        cells = left.groupBy(_prefix(deepest).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
        shards = levels.groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        fits = shards.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == ADDRESS_BITS))
        directory = stored(
            levels.withColumn("shard", F.expr("substring(cell, 1, depth)"))
            .join(fits, ["shard", "depth"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "shard", "shard_rows", "shard_bytes")).alias("s")),
            "directory",
        )
        found = left.join(directory, _prefix(deepest) == directory["cell"], "left")
        placed = found.where("s is not null").select("row.*", F.concat(F.lit("s"), "s.shard").alias("shard"), F.col("s.depth").alias("shard_depth"), "s.shard_rows", "s.shard_bytes")
        done = placed if done is None else done.union(placed)
        if cells.join(directory, "cell", "left_anti").isEmpty():
            return done
        left = stored(found.where("s is null").select("row", "bytes", "address"), "addresses")
        depth = deepest


def write_shards(rows: DataFrame, path: str, size: Column, key: str = "doc_id", limit: int = LIMIT_BYTES) -> DataFrame:
    """Write whole ``rows`` to ``path``, one folder per shard, and return them as written; see ``assign_shards``."""
    assign_shards(rows, size, key, limit).repartition("shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.parquet(path)
