"""Decayed mini-batch k-means over an ordered sequence of batches.

The model is k centres with weights. Batch ``b`` updates it in place:

1. each training point of ``b`` is assigned to its nearest current centre
   (squared Euclidean distance, ties to the lower id), giving a count ``m[j]``
   and a vector sum ``s[j]`` per centre;
2. every weight decays: ``w[j] = a * w[j]`` (``a ** points`` when time is
   counted in points);
3. where ``m[j] > 0``: ``w[j] += m[j]``, ``r = m[j] / max(w[j], 1e-16)`` and
   ``c[j] = (1 - r) * c[j] + (r / m[j]) * s[j]``;
4. if the lightest weight is below ``1e-8`` times the heaviest (first of each
   on ties), both get the mean of the two weights and the heavy centre is
   split into ``x + p`` (heavy) and ``x - p`` (light), ``p = 1e-14 * max(|x|, 1)``
   per coordinate.

Rows are labelled with the model after their own batch's update.

**Distributed evaluation.** Only step 1 touches the data, and its result for
batch ``b`` depends on the model after batch ``b - 1``. Running one Spark job
per batch would make the job latency, not the data, the cost. Instead
:func:`solve_sequence` guesses the model before every pending batch and
computes the statistics of *all* of them against their guesses in one job,
then replays the k-row recurrence on the driver. A batch's statistics are
exact when its guess is exact (always true for the first pending batch), when
the guessed centres equal the true ones, or when every point lies more than
twice the largest centre shift away from its decision boundary. Points nearer
than a per-batch threshold stream through the driver in batch order and are
reassigned exactly under the true model, so the replay usually covers every
batch within two or three jobs. Sums are exact integers, so the result is
bit-for-bit the sequential one whatever the partitioning. Points are laid out by
batch, so a job reads only pending batches; batches are solved in chunks, and the
driver holds the models of one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from itertools import chain, groupby
from operator import add

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schema import KMEANS_DECAY, KMEANS_K, KMEANS_SEED


@dataclass(frozen=True)
class KMeansModel:
    centres: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...]

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def dim(self) -> int:
        return len(self.centres[0])


@dataclass
class BatchResult:
    """The model after one batch, with what the batch contributed."""

    batch_id: int
    model: KMeansModel
    counts: list[int]
    split: tuple[int, int] | None = None
    sums: list[list[float]] = field(default_factory=list)


def seed_model(k: int = KMEANS_K, dim: int = 2, seed: int = KMEANS_SEED, weight: float = 1.0) -> KMeansModel:
    """k centres drawn from a standard normal with a fixed seed, equal weights."""
    draw = np.random.RandomState(seed).randn(k, dim)
    return KMeansModel(tuple(tuple(float(v) for v in row) for row in draw), tuple([float(weight)] * k))


def squared_distance(features: list[Column], centre: list[Column]) -> Column:
    return reduce(add, [(f - c) * (f - c) for f, c in zip(features, centre)])


def nearest_centre(features: list[Column], centres: list[list[Column]]) -> Column:
    """Index of the nearest centre, ties to the lower index; NULL when any
    feature is NULL (NULL distances would otherwise sort first)."""
    dists = [
        F.struct(squared_distance(features, c).alias("d"), F.lit(j).alias("id"))
        for j, c in enumerate(centres)
    ]
    present = reduce(lambda a, b: a & b, [f.isNotNull() for f in features])
    return F.when(present, F.array_min(F.array(*dists))["id"])


def literal_centres(model: KMeansModel) -> list[list[Column]]:
    return [[F.lit(float(v)) for v in c] for c in model.centres]


def feature_doubles(features: list[str]) -> list[Column]:
    return [F.col(f).cast("double") for f in features]


def apply_update(
    model: KMeansModel,
    counts: list[int],
    sums: list[list[float]],
    decay: float = KMEANS_DECAY,
    time_unit: str = "batches",
) -> tuple[KMeansModel, tuple[int, int] | None]:
    """One decayed update from per-centre counts and vector sums."""
    k = model.k
    discount = decay if time_unit == "batches" else decay ** sum(counts)
    w = [discount * x for x in model.weights]
    c = [list(x) for x in model.centres]
    for j in range(k):
        m = counts[j]
        if m > 0:
            w[j] = w[j] + m
            r = m / max(w[j], 1e-16)
            c[j] = [(1.0 - r) * cj + (r / m) * s for cj, s in zip(c[j], sums[j])]
    heavy = max(range(k), key=lambda j: w[j])
    light = min(range(k), key=lambda j: w[j])
    split = None
    if w[light] < 1e-8 * w[heavy]:
        mean = (w[heavy] + w[light]) / 2.0
        w[heavy] = mean
        w[light] = mean
        for i in range(model.dim):
            x = c[heavy][i]
            p = 1e-14 * max(abs(x), 1.0)
            c[heavy][i] = x + p
            c[light][i] = x - p
        split = (light, heavy)
    return KMeansModel(tuple(tuple(x) for x in c), tuple(w)), split


def training_points(rows: DataFrame, features: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Weighted distinct training points: (batch_id, features..., _n).

    Rows with a NULL feature do not train. Equal points of a batch are
    pre-aggregated, so a hot batch or a repeated line shuffles one row per
    distinct point.
    """
    present = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])
    return (
        rows.where(present)
        .groupBy(F.col(batch_col).cast("long").alias("batch_id"), *features)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def right_sized(points: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """Fewer partitions for a small (cached) point table: the solver runs
    several jobs over it, and each task starts a Python worker. Counting a
    cached table is cheap; adaptive execution does not resize cached plans."""
    rows = points.count()
    target = max(1, -(-rows // rows_per_task))
    if target < points.rdd.getNumPartitions():
        return points.coalesce(target)
    return points


def _centre_columns(k: int, dim: int) -> list[str]:
    return [f"_c{j}_{i}" for j in range(k) for i in range(dim)]


def models_frame(spark: SparkSession, models: dict[int, KMeansModel]) -> DataFrame:
    """One row per batch: batch_id and the flattened centres."""
    any_model = next(iter(models.values()))
    cols = _centre_columns(any_model.k, any_model.dim)
    schema = T.StructType(
        [T.StructField("batch_id", T.LongType(), False)]
        + [T.StructField(c, T.DoubleType(), False) for c in cols]
    )
    rows = [(int(b), *[float(v) for c in m.centres for v in c]) for b, m in sorted(models.items())]
    return spark.createDataFrame(rows, schema)


def centre_refs(k: int, dim: int) -> list[list[Column]]:
    return [[F.col(f"_c{j}_{i}") for i in range(dim)] for j in range(k)]


#: Every finite double is a whole number of these parts of one.
FLOAT_PARTS = 1 << 1126


def _parts(df: DataFrame, name: str) -> int:
    """How many parts of one make every value of a feature a whole number."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DecimalType):
        return 10**dtype.scale
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return FLOAT_PARTS
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 1
    raise ValueError(f"feature {name} is not a number but {dtype.simpleString()}")


def _exact_column(df: DataFrame, name: str) -> Column:
    """The feature as :func:`whole_numbers` takes it: a long, the digits of a
    wide decimal, or a double (NULL when it is not finite)."""
    dtype, value = df.schema[name].dataType, F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.abs(value.cast("double")) < F.lit(float("inf")), value.cast("double"))
    if isinstance(dtype, T.DecimalType) and (dtype.precision > 12 or dtype.scale > 6):
        return value.cast("string")
    return (value * F.lit(_parts(df, name))).cast("long")


def whole_numbers(column, parts: int) -> np.ndarray:
    """A column of features as exact whole numbers of ``parts`` of one; floats
    stay as they are, for :func:`exact_dot` and :func:`as_texts`."""
    if parts == FLOAT_PARTS:
        return column.to_numpy(np.float64)
    if column.dtype == object:
        return np.array([int(Fraction(v) * parts) for v in column], dtype=object)
    return column.to_numpy(np.int64)


def _digits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Floats as whole numbers, and how many bits each is shifted left to count ``FLOAT_PARTS``."""
    fraction, exponent = np.frexp(values)
    return (fraction * 2.0**53).astype(np.int64), exponent.astype(np.int64) + 1073


def as_texts(values: np.ndarray) -> list[str]:
    """The :func:`whole_numbers` one by one."""
    if values.dtype == np.float64:
        return [str(d << s) for d, s in zip(*(part.tolist() for part in _digits(values)))]
    return [str(v) for v in values.tolist()]


def exact_dot(values: np.ndarray, counts: np.ndarray) -> str:
    """The exact sum of ``values * counts``, as text.

    Floats are summed by exponent, in two halves of their digits that leave room for the counts."""
    if values.dtype == np.float64:
        digits, shift = _digits(values)
        order = np.argsort(shift, kind="stable")
        digits, shift, counts = digits[order], shift[order], counts[order]
        if counts.sum() >= 1 << 35:
            counts = counts.astype(object)
        first = np.flatnonzero(np.diff(shift, prepend=-1))
        high, low = (np.add.reduceat(half * counts, first).tolist() for half in (digits >> 27, digits & (1 << 27) - 1))
        return str(sum(((h << 27) + v) << s for h, v, s in zip(high, low, shift[first].tolist())))
    if values.dtype != object and float(np.abs(values).max(initial=0)) * float(counts.sum()) < 9.0e18:
        return str(int(np.dot(values, counts)))
    return str(sum(int(v) * int(n) for v, n in zip(values, counts)))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) from centres, summed in the order of :func:`squared_distance`."""
    return np.stack([reduce(add, [(x[:, i] - c[i]) * (x[:, i] - c[i]) for i in range(x.shape[1])]) for c in centres], axis=1)


@dataclass
class BatchStats:
    """What one batch's points give under a guessed model.

    ``sums`` are exact whole numbers of ``parts`` of one. ``margin`` is the
    smallest margin of the points that are certain to keep their centre.
    """

    counts: list[int]
    sums: list[list]
    margin: float = float("inf")
    parts: list[int] = field(default_factory=list)

    def float_sums(self) -> list[list[float]]:
        return [[v / p for v, p in zip(row, self.parts)] for row in self.sums]


@dataclass
class Uncertain:
    """Points with the centre guessed for them, how often each occurs, and their
    coordinates, exact (whole numbers as text) and as doubles."""

    guessed: np.ndarray
    counts: list[int]
    exact: list[list[str]]
    coordinates: np.ndarray


#: Batches whose statistics reach the driver together.
BATCHES_TOGETHER = 32


def stream_statistics(
    points: DataFrame, features: list[str], guesses: dict[int, KMeansModel], thresholds: dict[int, float]
) -> Iterator[tuple[int, BatchStats, Iterator]]:
    """Per batch, in order: its statistics under its guessed model, and its uncertain points.

    Statistics are the count and exact vector sum of each centre's points and the
    smallest point margin (gap between second-nearest and nearest centre distance,
    less a relative rounding allowance). Points whose margin is below the batch's
    threshold are uncertain; they come as :class:`Uncertain` blocks and are counted in
    the statistics too. Take them before the next batch. One Spark job computes all
    batches, and the driver holds a few batches' results at a time.

    Features are summed as exact whole numbers inside Arrow batches, with the
    guesses shipped in the task closure. Values that are not finite have no
    distance and do not train.
    """
    import pandas as pd

    from shopstream.session import ship_package

    ship_package(points.sparkSession)
    any_model = next(iter(guesses.values()))
    k, dim = any_model.k, any_model.dim
    lo, hi = min(guesses), max(guesses)
    table = {int(b): np.array(m.centres, dtype=np.float64) for b, m in guesses.items()}
    taus = {int(b): float(t) for b, t in thresholds.items() if t > 0}
    parts = [_parts(points, f) for f in features]
    scaled = [_exact_column(points, f).alias(f"_x{i}") for i, f in enumerate(features)]
    doubles = [F.col(f).cast("double").alias(f"_d{i}") for i, f in enumerate(features)]
    source = points.where(F.col("batch_id").between(lo, hi)).select("batch_id", "_n", *scaled, *doubles)
    source = source.where(reduce(lambda a, b: a & b, [F.col(f"_x{i}").isNotNull() for i in range(dim)]))
    # Kinds in the order they are read: 0 for statistics, 1 for uncertain points. Exact values are by coordinate.
    names = ["batch_id", "_kind", "_margin", "_clusters", "_counts", "_exact", "_coordinates"]
    schema = "batch_id long, _kind int, _margin double, _clusters array<int>, _counts array<long>, _exact array<array<string>>, _coordinates array<array<double>>"

    def partial(frames):
        for pdf in frames:
            out = []
            for b, part in pdf.groupby("batch_id", sort=False):
                c = table[int(b)]
                x = np.stack([part[f"_d{i}"].to_numpy(np.float64) for i in range(dim)], axis=1)
                d = _distances(x, c)
                label = np.argmin(d, axis=1)
                ordered = np.sort(d, axis=1)
                near, second = np.sqrt(ordered[:, 0]), np.sqrt(ordered[:, min(1, k - 1)])
                margin = second - near - 1e-9 * (1.0 + second)
                n = part["_n"].to_numpy(np.int64)
                xs = [whole_numbers(part[f"_x{i}"], parts[i]) for i in range(dim)]
                unsure = margin < taus.get(int(b), 0.0)
                low = float(margin[~unsure].min(initial=np.inf))
                held = np.unique(label)
                sums = [[exact_dot(xi[label == j], n[label == j]) for j in held] for xi in xs]
                out.append((int(b), 0, low, held, [int(n[label == j].sum()) for j in held], sums, None))
                if unsure.any():
                    exact = [as_texts(xi[unsure]) for xi in xs]
                    out.append((int(b), 1, low, label[unsure], n[unsure], exact, list(x[unsure].T)))
            if out:
                yield pd.DataFrame(out, columns=names)

    together = ((F.col("batch_id") - lo) / BATCHES_TOGETHER).cast("int")
    rows = source.mapInPandas(partial, schema).repartitionById(1 + (hi - lo) // BATCHES_TOGETHER, together)
    rows = rows.sortWithinPartitions("batch_id", "_kind").toLocalIterator(prefetchPartitions=True)
    for b, own in groupby(rows, key=lambda row: row["batch_id"]):
        stats = BatchStats([0] * k, [[0] * dim for _ in range(k)], parts=parts)
        uncertain = iter(())
        for row in own:
            if row["_kind"] == 1:
                uncertain = chain([row], own)
                break
            stats.margin = min(stats.margin, row["_margin"])
            for at, (j, m) in enumerate(zip(row["_clusters"], row["_counts"])):
                stats.counts[j] += m
                stats.sums[j] = [a + int(exact[at]) for a, exact in zip(stats.sums[j], row["_exact"])]
        yield b, stats, (Uncertain(np.array(r["_clusters"]), r["_counts"], r["_exact"], np.array(r["_coordinates"]).T) for r in uncertain)


def batch_statistics(points: DataFrame, features: list[str], guesses: dict[int, KMeansModel]) -> dict[int, BatchStats]:
    """The statistics of every batch that has points, under the model given for it."""
    return {b: stats for b, stats, _ in stream_statistics(points, features, guesses, {})}


def centre_shift(a: KMeansModel, b: KMeansModel) -> float:
    """Largest Euclidean distance between corresponding centres."""
    return max(
        sum((x - y) * (x - y) for x, y in zip(ca, cb)) ** 0.5 for ca, cb in zip(a.centres, b.centres)
    )


def solve_sequence(
    points: DataFrame,
    features: list[str],
    first_batch: int,
    n_batches: int,
    init: KMeansModel,
    decay: float = KMEANS_DECAY,
    time_unit: str = "batches",
) -> list[BatchResult]:
    """All results of :func:`solve_in_chunks`."""
    return [r for part in solve_in_chunks(points, features, first_batch, n_batches, init, decay, time_unit) for r in part]


def solve_in_chunks(
    points: DataFrame,
    features: list[str],
    first_batch: int,
    n_batches: int,
    init: KMeansModel,
    decay: float = KMEANS_DECAY,
    time_unit: str = "batches",
    chunk: int = 2048,
) -> Iterator[list[BatchResult]]:
    """Exact model sequence for batches ``first_batch .. first_batch + n - 1``, a chunk at a time.

    ``points`` holds (batch_id, features..., _n) as from :func:`training_points`.
    Batches without points still decay the weights.
    """
    laid_out = points.repartitionByRange("batch_id", *features).sortWithinPartitions("batch_id").persist(StorageLevel.MEMORY_AND_DISK)
    model, end = init, first_batch + n_batches
    try:
        for low in range(first_batch, end, chunk):
            results = _solve_chunk(laid_out, features, low, min(low + chunk, end), model, decay, time_unit)
            model = results[-1].model
            yield results
    finally:
        laid_out.unpersist()


def _solve_chunk(
    points: DataFrame, features: list[str], first: int, end: int, current: KMeansModel, decay: float, time_unit: str
) -> list[BatchResult]:
    results: list[BatchResult] = []
    guesses, thresholds = {b: current for b in range(first, end)}, {}
    while first < end:
        # ``current`` is the exact model before batch ``first``. Once a batch cannot be settled, the
        # recurrence goes on with the statistics at hand: that gives better guesses for the next job.
        pending = {b: guesses[b] for b in range(first, end)}
        found, exact, guess = stream_statistics(points, features, pending, thresholds), True, current
        b, stats, uncertain = next(found, (end, None, ()))
        thresholds, start = {}, first
        for batch in range(first, end):
            own = stats if b == batch else BatchStats([0] * current.k, [[0] * current.dim for _ in range(current.k)], parts=[1] * current.dim)
            shift = centre_shift(guess, guesses[batch])
            if exact and batch > start and shift > 0 and not own.margin > 2.0 * shift * (1.0 + 1e-9):
                exact = False
            if not exact:
                if batch > first:
                    thresholds[batch] = 8.0 * shift
                guesses[batch] = guess
            elif shift > 0 and b == batch:
                _reassign(own, uncertain, guess)
            sums = own.float_sums()
            guess, split = apply_update(guess, own.counts, sums, decay, time_unit)
            if exact:
                results.append(BatchResult(batch, guess, own.counts, split, sums))
                current, first = guess, batch + 1
            if b == batch:
                b, stats, uncertain = next(found, (end, None, ()))
    return results


def _reassign(stats: BatchStats, uncertain: Iterator[Uncertain], model: KMeansModel) -> None:
    """Move the uncertain points to their nearest centre under ``model``,
    adjusting counts and exact sums."""
    for points in uncertain:
        label = np.argmin(_distances(points.coordinates, np.array(model.centres)), axis=1)
        for r in np.flatnonzero(label != points.guessed):
            guessed, best, n = points.guessed[r], label[r], points.counts[r]
            stats.counts[guessed] -= n
            stats.counts[best] += n
            for i, exact in enumerate(points.exact):
                stats.sums[guessed][i] -= int(exact[r]) * n
                stats.sums[best][i] += int(exact[r]) * n


def models_of(history: DataFrame, k: int, dim: int) -> DataFrame:
    """A stored history (see :func:`history_frame`) as one row per batch, for :func:`label_with_models`."""
    centres = [F.max(F.when(F.col("cluster_id") == j, F.col("center")[i])).alias(f"_c{j}_{i}") for j in range(k) for i in range(dim)]
    return history.groupBy("batch_id").agg(*centres)


def label_with_models(rows: DataFrame, features: list[str], models: DataFrame, k: int, dim: int, label_col: str = "prediction") -> DataFrame:
    """Label each row with the nearest centre of its batch's model.

    ``models`` has one row per batch (see :func:`models_frame`); the planner
    broadcasts it when its size is below the broadcast threshold.
    """
    label = nearest_centre(feature_doubles(features), centre_refs(k, dim))
    centre_cols = _centre_columns(k, dim)
    return rows.join(models, "batch_id", "left").withColumn(label_col, label.cast("int")).drop(*centre_cols)


def history_frame(spark: SparkSession, results: list[BatchResult]) -> DataFrame:
    """One row per batch and centre: centre, weight, assigned points, split flag."""
    schema = T.StructType(
        [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("cluster_id", T.IntegerType(), False),
            T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("weight", T.DoubleType(), False),
            T.StructField("points", T.LongType(), False),
            T.StructField("split", T.BooleanType(), False),
        ]
    )
    rows = [
        (r.batch_id, j, list(r.model.centres[j]), r.model.weights[j], r.counts[j], bool(r.split and j in r.split))
        for r in results
        for j in range(r.model.k)
    ]
    return spark.createDataFrame(rows, schema)


def latest_version(history: DataFrame) -> KMeansModel | None:
    """The newest model of a stored history (see :func:`history_frame`), if any."""
    newest = history.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    rows = history.where(F.col("batch_id") == newest).orderBy("cluster_id").collect()
    return KMeansModel(tuple(tuple(r["center"]) for r in rows), tuple(r["weight"] for r in rows))


def _lloyd_round_arrow(points: DataFrame, features: list[str], current: KMeansModel, previous: KMeansModel | None):
    """One batch k-means round in Arrow batches: per centre the count and
    exact scaled sums under ``current``, and how many points changed centre
    since ``previous``. Only k rows per task reach the driver."""
    import pandas as pd

    from shopstream.session import ship_package

    ship_package(points.sparkSession)
    k, dim = current.k, current.dim
    cur = np.array(current.centres, dtype=np.float64)
    prev = None if previous is None else np.array(previous.centres, dtype=np.float64)
    parts = [_parts(points, f) for f in features]
    scaled = [_exact_column(points, f).alias(f"_x{i}") for i, f in enumerate(features)]
    doubles = [F.col(f).cast("double").alias(f"_d{i}") for i, f in enumerate(features)]
    source = points.select("_n", *scaled, *doubles).where(
        reduce(lambda a, b: a & b, [F.col(f"_x{i}").isNotNull() for i in range(dim)])
    )
    names = ["_cluster", "_m", "_changed"] + [f"_s{i}" for i in range(dim)]
    schema = "_cluster int, _m long, _changed long, " + ", ".join(f"_s{i} string" for i in range(dim))

    def nearest(x, c):
        return np.argmin(_distances(x, c), axis=1)

    def partial(frames):
        for pdf in frames:
            if not len(pdf):
                continue
            x = np.stack([pdf[f"_d{i}"].to_numpy(np.float64) for i in range(dim)], axis=1)
            n = pdf["_n"].to_numpy(np.int64)
            label = nearest(x, cur)
            moved = np.ones(len(x), dtype=bool) if prev is None else label != nearest(x, prev)
            xs = [whole_numbers(pdf[f"_x{i}"], parts[i]) for i in range(dim)]
            out = []
            for j in np.unique(label):
                sel = label == j
                out.append((int(j), int(n[sel].sum()), int(n[sel & moved].sum()), *[exact_dot(xi[sel], n[sel]) for xi in xs]))
            yield pd.DataFrame(out, columns=names)

    counts = [0] * k
    changed = 0
    sums = [[0] * dim for _ in range(k)]
    for row in source.mapInPandas(partial, schema).collect():
        j = row["_cluster"]
        counts[j] += row["_m"]
        changed += row["_changed"]
        sums[j] = [a + int(row[f"_s{i}"]) for i, a in enumerate(sums[j])]
    return counts, sums, changed


def lloyd_fit(
    points: DataFrame,
    features: list[str],
    init: KMeansModel,
    max_rounds: int = 100,
) -> tuple[KMeansModel, list[int], int]:
    """Batch k-means from ``init``: assign, move centres to their means, and
    stop after the first round in which no point changes centre.

    ``points`` holds (features..., _n). Each round is one job that labels the
    points under the current and the previous centres, so a changed
    assignment is detected exactly. Returns the model, the last round's
    counts and the number of rounds.
    """
    _, centres, counts, rounds = _lloyd(points, features, init, max_rounds)
    return centres, counts, rounds


def last_assigning_model(points: DataFrame, features: list[str], init: KMeansModel, max_rounds: int = 100) -> KMeansModel:
    """The centres that made the last assignment of ``lloyd_fit``."""
    return _lloyd(points, features, init, max_rounds)[0]


def _lloyd(
    points: DataFrame, features: list[str], init: KMeansModel, max_rounds: int
) -> tuple[KMeansModel, KMeansModel, list[int], int]:
    k = init.k
    parts = [_parts(points, f) for f in features]
    centres, previous = init, None
    counts, rounds = [0] * k, 0
    while rounds < max_rounds:
        rounds += 1
        counts, sums, changed = _lloyd_round_arrow(points, features, centres, previous)
        moved = [[v / (p * n) for v, p in zip(row, parts)] if n else c for row, n, c in zip(sums, counts, centres.centres)]
        previous, centres = centres, KMeansModel(tuple(tuple(c) for c in moved), init.weights)
        if rounds > 1 and changed == 0:
            break
    return previous or init, centres, counts, rounds
