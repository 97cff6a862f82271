"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.common import stored


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 31)))).first()
    return tuple(row)


def _point_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Point each node's neighbours (those above it, or those below and itself)
    at the least node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``edges (a, b)`` that is not itself
    a root; the root is the least node of its component.

    Each round halves path lengths, so rounds grow with the logarithm of the
    longest path. Nothing but a row count and checksum reaches the driver.
    Nulls and loops are no edges.
    """
    edges = edges.select("a", "b").where("a <> b")
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _checksum(current)
    while before[0]:
        current = stored(_point_to_least(_point_to_least(current, upward=True), upward=False), "edges")
        after = _checksum(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
