"""Hard negatives: for an anchor and a row of its label, rows of other labels that score almost as high.

Scores are integer inner products. To score few rows, every vector is kept as a
few rotated one-bit codes: the signs of the rotated vector, and their alignment,
the length of the vector's projection on these signs. What the projection leaves
is coded the same way under the next rotation. The inner product of a code and
an anchor comes from popcounts over the anchor's bits, and the last remainder
adds at most the product of both lengths, by the Cauchy-Schwarz inequality. So
every score lies in a certain interval, and only rows whose interval can reach
the result are scored. The result is exact.

Vectors and anchors are dealt over tasks by blocks of bounded size, and every
task returns only its best rows. A first pass finds the positives, a second one
the negatives in the range below each positive's score.

Rows take no part if the id, label or vector is null, the vector is empty, has
another length than most, or holds a null or a component that is not finite. Of
rows with equal ids one counts. An empty table gives no rows, and further
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.common import stored, with_workers

#: Vectors and anchors that one task compares.
VECTORS_PER_TASK, ANCHORS_PER_TASK = 1 << 15, 1 << 12
#: Anchors scored together.
TOGETHER = 64


@dataclass(frozen=True)
class Mining:
    """``positives`` per anchor, ``negatives`` for each, and their least score as
    a percentage of the positive's. ``scale`` turns components into integers,
    ``codes`` is the number of one-bit codes, ``bits`` those of an anchor's components."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256
    codes: int = 6
    bits: int = 10
    seed: int = 11


class OneBitCodes:
    """Rotated one-bit codes of vectors, with alignments and the lengths of the remainders."""

    def __init__(self, vectors: np.ndarray, mining: Mining):
        self.bits = mining.bits
        dimensions = vectors.shape[1]
        random = np.random.default_rng(mining.seed)
        self.rotations = [np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0] for _ in range(mining.codes)]
        rest, self.codes, self.alignments = vectors.astype(np.float64), [], []
        for rotation in self.rotations:
            turned = rest @ rotation
            signs = turned > 0
            alignment = np.abs(turned).sum(axis=1) / dimensions  # of each sign, for the nearest multiple of the signs
            rest = rest - ((2.0 * signs - 1) * alignment[:, None]) @ rotation.T
            self.codes.append(_packed(signs))
            self.alignments.append(alignment)
        self.rest = np.linalg.norm(rest, axis=1)
        self.length = np.linalg.norm(vectors.astype(np.float64), axis=1)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible inner product of every anchor (rows) and vector."""
        anchors = anchors.astype(np.float64)
        total = np.zeros((len(anchors), len(self.rest)))
        slack = np.linalg.norm(anchors, axis=1)[:, None] * (self.rest + 1e-9 * self.length)  # with rounding
        for rotation, codes, alignment in zip(self.rotations, self.codes, self.alignments):
            turned = anchors @ rotation
            step = np.maximum(np.abs(turned).max(axis=1), 1e-300) / (2 ** (self.bits - 1) - 1)
            whole = np.rint(turned / step[:, None]).astype(np.int64)
            shifted = whole + 2 ** (self.bits - 1)
            inner = np.zeros((len(anchors), len(self.rest)), np.int64)
            for bit in range(self.bits):
                plane = _packed((shifted >> bit & 1).astype(bool))
                for word in range(plane.shape[1]):
                    inner += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int64) << bit
            # The inner sum runs over set signs; all signs' sum is twice that less the sum over all components.
            ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
            signed = 2 * (inner - 2 ** (self.bits - 1) * ones) - whole.sum(axis=1)[:, None]
            total += step[:, None] * signed * alignment
            slack += np.abs(turned - whole * step[:, None]).sum(axis=1)[:, None] * alignment
        return total - slack, total + slack


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as 64-bit words."""
    room = -flags.shape[1] % 64
    return np.packbits(np.pad(flags, ((0, 0), (0, room))), axis=1).view(np.uint64)


def _kth_largest(values: np.ndarray, keep: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest kept value of every row, or minus infinity."""
    values = np.where(keep, values, -np.inf)
    return -np.partition(-values, k - 1, axis=1)[:, k - 1] if values.shape[1] >= k else np.full(len(values), -np.inf)


def _scores(anchors: np.ndarray, vectors: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.einsum("ij,ij->i", anchors[a], vectors[v]) for a, v in _slices(pairs)] or [np.empty(0, np.int64)])


def _slices(pairs: tuple[np.ndarray, np.ndarray], size: int = 1 << 16):
    for begin in range(0, len(pairs[0]), size):
        yield pairs[0][begin : begin + size], pairs[1][begin : begin + size]


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Rows that are among the first ``count`` of their group, by score and then id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with whole components."""
    known = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    known = known.where("vec_id is not null and label is not null and vector is not null")
    known = known.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return known.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Mine ``rows`` (``vec_id, embedding, label``) for each of the ``anchors``, rows of the same kind.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. An anchor's positives are the other rows of its label with
    the highest scores; negatives have another label and score at most as high as
    the positive and at least ``least_percent`` of that. Ties go to the smaller id.
    """
    with_workers(rows.sparkSession)
    held = stored(_usable(rows, mining.scale), "vectors")
    sizes = held.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, n = sizes[0] if sizes else (0, 0)
    held = held.where((F.size("vector") == size) & F.lit(size > 0))
    asked = stored(_usable(anchors, mining.scale).where(F.size("vector") == size).dropDuplicates(["vec_id"]), "anchors")
    parts, blocks = 1 + n // VECTORS_PER_TASK, 1 + asked.count() // ANCHORS_PER_TASK

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def meet(anchors: DataFrame, search, schema: str) -> DataFrame:
        vectors = held.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), numbers(blocks).alias("block"))
        spread = anchors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), numbers(parts).alias("part"))
        return vectors.groupBy("part", "block").cogroup(spread.groupBy("part", "block")).applyInArrow(search, schema)

    def positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, mining, None)

    def negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, right, mining, right)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = meet(asked, positives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= mining.positives)
    targets = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    targets = stored(asked.join(targets, "vec_id").select("vec_id", "label", "vector", "positives.id", "positives.score"), "positives")
    found = meet(targets, negatives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= mining.negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _search(left: pa.Table, right: pa.Table, mining: Mining, targets: pa.Table | None) -> pa.Table:
    """The best rows of one block of vectors for one block of anchors: positives, or negatives for ``targets``."""
    names, found = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"], []
    if left.num_rows and right.num_rows:
        vectors, ids, labels = _matrix(left), left["vec_id"].to_numpy(), left["label"].to_numpy()
        order = np.lexsort((*vectors.T[::-1], labels, ids))  # of rows with equal ids the first
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        vectors, ids, labels = vectors[order], ids[order], labels[order]
        codes = OneBitCodes(vectors, mining)
        anchors, anchor_ids, anchor_labels = _matrix(right), right["vec_id"].to_numpy(), right["label"].to_numpy()
        for begin in range(0, len(anchors), TOGETHER):
            part = slice(begin, begin + TOGETHER)
            low, high = codes.intervals(anchors[part])
            same = anchor_labels[part, None] == labels
            if targets is None:
                allowed = same & (anchor_ids[part, None] != ids)
                least = _kth_largest(low, allowed, mining.positives)
                pairs = np.nonzero(allowed & (high >= least[:, None]))
                score = _scores(anchors[part], vectors, pairs)
                keep = _first(pairs[0], score, ids[pairs[1]], mining.positives)
                none = np.full(len(keep), -1)
                found.append((anchor_ids[part][pairs[0][keep]], none, none, ids[pairs[1][keep]], score[keep]))
                continue
            for at in range(mining.positives):
                rows = [(i, p[at], s[at]) for i, (p, s) in enumerate(zip(targets["id"][part].to_pylist(), targets["score"][part].to_pylist())) if len(p) > at]
                if not rows:
                    break
                who, positive, top = (np.array(x, np.int64) for x in zip(*rows))
                bottom = mining.least_percent * top / 100
                inside = ~same[who] & (low[who] <= top[:, None]) & (high[who] >= bottom[:, None])
                sure = inside & (high[who] <= top[:, None]) & (low[who] >= bottom[:, None])
                least = _kth_largest(low[who], sure, mining.negatives)
                pairs = np.nonzero(inside & (high[who] >= least[:, None]))
                score = _scores(anchors[part][who], vectors, pairs)
                fits = (100 * score <= 100 * top[pairs[0]]) & (100 * score >= mining.least_percent * top[pairs[0]])
                row, column, score = pairs[0][fits], pairs[1][fits], score[fits]
                keep = _first(row, score, ids[column], mining.negatives)
                row = row[keep]
                found.append((anchor_ids[part][who[row]], positive[row], top[row], ids[column[keep]], score[keep]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in columns], names)
