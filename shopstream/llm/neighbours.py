"""Nearest vectors by inner product, with multiprobe p-stable hashing.

A table hashes a vector by a few Gaussian (2-stable) projections, each cut into
intervals; the intervals name its bucket. A near vector's projections scatter
normally around the query's, so every bucket has an estimated chance of holding
it. Each query visits the buckets in the order of that chance until their sum
reaches the target and they hold enough candidates for a full result, scores
these exactly, and merges the tables.

Largest inner product becomes smallest distance by one added coordinate that
brings candidates of similar length to one length; each range of lengths has a
scale of its own, so a few long vectors don't make the others look alike. Equal vectors share a bucket whatever their
number, so only as many copies as a result can show are kept, the smallest ids.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, as do rows without id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.common import stored, with_workers

#: Vectors and queries that one task compares.
VECTORS_PER_TASK, QUERIES_PER_TASK = 1 << 14, 1 << 12
#: Ranges of lengths per doubling.
RANGES = 4


@dataclass(frozen=True)
class HashTables:
    """``tables`` tables of ``projections`` projections, each cut into ``cuts``
    intervals of ``width``; buckets are visited up to the chance ``target`` of
    finding a vector whose cosine with the query is ``nearness``."""

    tables: int = 2
    projections: int = 6
    cuts: int = 4
    width: float = 1.0
    target: float = 0.75
    nearness: float = 0.4
    seed: int = 7

    def projection(self, table: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng([self.seed, table])
        return random.normal(size=(dimensions, self.projections)), (random.random(self.projections) - 0.5) * self.width

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        direction, shift = self.projection(table, vectors.shape[1])
        interval = np.floor((vectors @ direction + shift) / self.width) + self.cuts // 2
        return np.clip(interval, 0, self.cuts - 1).astype(int) @ self.cuts ** np.arange(self.projections)

    def visits(self, queries: np.ndarray, table: int, sizes: np.ndarray, count: int) -> np.ndarray:
        """Queries by buckets: whether the query visits the bucket. The visited ones
        hold more than ``count`` vectors, or all; ``sizes`` has those of each bucket."""
        direction, shift = self.projection(table, queries.shape[1])
        centre = self.nearness * (queries @ direction)[:, :, None]
        edges = (np.arange(self.cuts + 1) - self.cuts // 2) * self.width - shift[:, None]
        edges[:, 0], edges[:, -1] = -50, 50
        below = _normal((edges[None] - centre) / np.sqrt(1 - self.nearness**2))
        each = np.diff(below, axis=2)
        chance = np.ones((len(queries), 1))
        for k in range(self.projections):  # the last projection is the highest digit of a bucket's number
            chance = (each[:, k, :, None] * chance[:, None, :]).reshape(len(queries), -1)
        order = np.argsort(-chance, axis=1)
        ranked = np.take_along_axis(chance, order, axis=1)
        chosen = np.zeros(chance.shape, bool)
        held = sizes[order]
        further = (np.cumsum(ranked, axis=1) - ranked < self.target) | (np.cumsum(held, axis=1) - held <= count)
        np.put_along_axis(chosen, order, further, axis=1)
        return chosen


def _normal(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -8, 8)
    return 0.5 * (1 + np.tanh(np.sqrt(2 / np.pi) * (x + 0.044715 * x**3)))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(table.num_rows, -1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1, and the binary logarithms of their lengths."""
    peak = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / peak  # squares of the components as they are may leave the range of doubles
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / length, (np.log2(peak) + np.log2(length))[:, 0]


def levelled(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled by the longest of their range of lengths, and brought to
    length 1 by an added coordinate."""
    unit, length = _directions(vectors)
    span = np.floor(length * RANGES).astype(int)
    span -= span.min()
    longest = np.full(span.max() + 1, -np.inf)
    np.maximum.at(longest, span, length)
    share = np.exp2(length - longest[span])[:, None]
    return np.hstack([unit * share, np.sqrt(1 - share**2)])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, tables: HashTables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``count`` of the vectors for each query: query ids, ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    level = levelled(vectors)
    held = [tables.buckets(level, t) for t in range(tables.tables)]
    sizes = [np.bincount(h, minlength=tables.cuts**tables.projections).astype(np.int32) for h in held]
    members = [np.split(np.argsort(h, kind="stable"), np.flatnonzero(np.diff(np.sort(h))) + 1) for h in held]
    found = []
    for begin in range(0, len(queries), 256):
        part, part_ids = queries[begin : begin + 256], query_ids[begin : begin + 256]
        unit = np.hstack([_directions(part)[0], np.zeros((len(part), 1))])
        score = np.full((len(part), len(ids)), -np.inf)
        for t in range(tables.tables):
            visited = tables.visits(unit, t, sizes[t], count)
            for rows in members[t]:
                asking = np.flatnonzero(visited[:, held[t][rows[0]]])
                if len(asking):
                    score[np.ix_(asking, rows)] = part[asking] @ vectors[rows].T
        score[part_ids[:, None] == ids] = -np.inf
        keep = min(count, len(ids))
        least = -np.partition(-score, keep - 1, axis=1)[:, keep - 1]
        query, row = np.nonzero((score >= least[:, None]) & (score > -np.inf))
        value = score[query, row]
        order = np.lexsort((ids[row], -value, query))
        query, row, value = query[order], row[order], value[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < count
        found.append((part_ids[query[best]], ids[row[best]], value[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that take part, components as doubles."""
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = known.where(~bad & F.exists("embedding", lambda x: x != 0))
    common = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return known.where(F.size("embedding") == (common["n"] if common else 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, tables: HashTables = HashTables()) -> DataFrame:
    """Find the ``count`` vectors with the largest inner product for each query.

    Both tables have ``vec_id, embedding``; a query's own id is no candidate.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id.
    """
    with_workers(vectors.sparkSession)
    good = stored(usable(vectors), "vectors")
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    kept = stored(kept, "distinct-vectors")
    size = kept.count()
    asked = usable(queries).where(F.size("embedding") == F.lit(len(kept.first()["embedding"]) if size else 0))
    asked = stored(asked, "queries")
    parts, blocks = 1 + size // VECTORS_PER_TASK, 1 + asked.count() // QUERIES_PER_TASK

    def each(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    members = kept.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), each(blocks).alias("block"))
    asking = asked.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), each(parts).alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        found = search_block(left["vec_id"].to_numpy(), _matrix(left, "embedding"), right["vec_id"].to_numpy(), _matrix(right, "embedding"), count, tables)
        return pa.table([pa.array(x) for x in found], names)

    partial = members.groupBy("part", "block").cogroup(asking.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
