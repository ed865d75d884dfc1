"""Connected components of a large graph, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.rows import join_dealt, stored


def _to_smallest(edges: DataFrame, larger_only: bool, total: int) -> DataFrame:
    """Link neighbours to the smallest node next to them.

    With ``larger_only``, every node tells its larger neighbours of the
    smallest node it knows; otherwise it tells its smaller ones and itself.
    The smallest is found by an aggregation that combines before the shuffle
    and told to the neighbours in several tasks, so a node with very many
    neighbours is never gathered in one place. ``total``: edges, about.
    """
    both = edges.union(edges.select("b", "a")) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("size")).select("a", F.least("a", "m").alias("m"), "size")
    told = join_dealt(both, least, "a", "size", total)
    if larger_only:
        out = told.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = told.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes of ``edges`` (``a``, ``b``: long).

    Stars grow around the smallest nodes until nothing changes, which takes
    about as many rounds as the logarithm of the longest path. Edges from a
    node to itself and repeated edges don't matter; a node that has only such
    edges isn't returned.
    """
    print_of = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")]
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = edges.agg(*print_of).first()
    while before["n"]:
        # written after each half too: the second reads its input several times
        half = stored(_to_smallest(edges, True, before["n"]), "edges")
        edges = stored(_to_smallest(half, False, before["n"]), "edges")
        now = edges.agg(*print_of).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
