"""The decaying k-means update rule and its distributed solver."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import kmeans as km

SEED_CENTRES = [
    (1.6243453636632417, -0.6117564136500754),
    (-0.5281717522634557, -1.0729686221561705),
    (0.8654076293246785, -2.3015386968802827),
    (1.74481176421648, -0.7612069008951028),
    (0.31903909605709857, -0.2493703754774101),
]


def test_seed_is_a_fixed_normal_draw():
    seed = km.seed_model()
    assert seed.weights == (1.0,) * 5
    for got, want in zip(seed.centres, SEED_CENTRES):
        assert got == pytest.approx(want, abs=1e-15)


def _points(spark, batches, price_type="decimal(10,2)"):
    convert = float if price_type == "double" else (lambda p: Decimal(str(p)))
    rows = [(b, q, convert(p)) for b, pts in enumerate(batches) for q, p in pts]
    df = spark.createDataFrame(rows, f"batch_id long, Quantity int, UnitPrice {price_type}")
    return df


def _sequential(spark, df, n, init):
    """One job per batch: the plain sequential definition."""
    model = init
    out = []
    for b in range(n):
        stats = km.batch_statistics(km.training_points(df.where(F.col("batch_id") == b), ["Quantity", "UnitPrice"]), ["Quantity", "UnitPrice"], {b: model})
        st = stats.get(b) or km.BatchStats([0] * model.k, [[0.0] * model.dim for _ in range(model.k)])
        counts = st.counts
        model, split = km.apply_update(model, counts, st.float_sums())
        out.append((model, counts, split))
    return out


def test_three_batches_from_the_seed(spark):
    batches = [[(6, 2.5), (2, 8), (12, 1.25), (-1, 4)], [(24, 0.5), (1, 10), (3, 3)], []]
    df = _points(spark, batches)
    results = km.solve_sequence(km.training_points(df, ["Quantity", "UnitPrice"]), ["Quantity", "UnitPrice"], 0, 3, km.seed_model())
    assert [r.batch_id for r in results] == [0, 1, 2]
    c0 = results[0].model
    assert c0.centres[3] == pytest.approx((6.748389857860, 1.056866823860), abs=1e-9)
    assert c0.centres[4] == pytest.approx((0.443839719466, 4.060540228300), abs=1e-9)
    assert c0.weights == pytest.approx((0.9, 0.9, 0.9, 2.9, 2.9))
    c1 = results[1].model
    assert c1.centres[3] == pytest.approx((11.527229232414, 0.902610085949), abs=1e-9)
    assert c1.centres[4] == pytest.approx((1.118963485424, 5.118874185654), abs=1e-9)
    assert results[2].model.centres == c1.centres
    assert results[2].model.weights == pytest.approx((0.729, 0.729, 0.729, 3.249, 4.149))
    for j in range(3):
        assert results[2].model.centres[j] == pytest.approx(SEED_CENTRES[j], abs=1e-15)


def test_labels_use_the_updated_centres(spark):
    init = km.KMeansModel(((0.0, 0.0), (10.0, 0.0)), (1.0, 1.0))
    df = _points(spark, [[(4, 0), (6, 0), (40, 0)]])
    results = km.solve_sequence(km.training_points(df, ["Quantity", "UnitPrice"]), ["Quantity", "UnitPrice"], 0, 1, init)
    model = results[0].model
    assert model.centres[0] == pytest.approx((2.105263157895, 0), abs=1e-9)
    assert model.centres[1] == pytest.approx((18.965517241379, 0), abs=1e-9)
    assert model.weights == pytest.approx((1.9, 2.9))
    labelled = km.label_with_models(df, ["Quantity", "UnitPrice"], km.models_frame(spark, {0: model}), 2, 2)
    got = sorted((r.Quantity, r.prediction) for r in labelled.collect())
    assert got == [(4, 0), (6, 0), (40, 1)]


def test_dying_cluster_is_split():
    init = km.KMeansModel(((0.0, 0.0), (100.0, 100.0)), (1.0, 1e-9))
    model, split = km.apply_update(init, [2, 0], [[4.0, 4.0], [0.0, 0.0]])
    assert split == (1, 0)
    assert model.weights == pytest.approx((1.45000000045, 1.45000000045), rel=1e-12)
    assert model.centres[0] == pytest.approx((1.3793103448276, 1.3793103448276), abs=1e-12)
    assert model.centres[1][0] == pytest.approx(1.3793103448275725, abs=1e-15)
    assert model.centres[0][0] > model.centres[1][0]


def test_null_features_get_no_label(spark):
    df = spark.createDataFrame([(1, None), (None, 2.0), (3, 1.0)], "q int, p double")
    label = km.nearest_centre(km.feature_doubles(["q", "p"]), km.literal_centres(km.seed_model()))
    got = [r[0] for r in df.select(label).collect()]
    assert got[0] is None and got[1] is None and got[2] is not None


@pytest.mark.parametrize("price_type", ["decimal(10,2)", "double"])
def test_solver_equals_one_job_per_batch(spark, price_type):
    """Made-up points whose early batches move the model a lot."""
    import random

    rng = random.Random(7)
    batches = []
    for b in range(12):
        pts = [(rng.choice([1, 2, 3, 6, 12, 24, 48, 100, -5]), round(rng.uniform(0, 10), 2)) for _ in range(rng.randint(0, 30))]
        batches.append(pts)
    df = _points(spark, batches, price_type)
    init = km.seed_model()
    fast = km.solve_sequence(km.training_points(df, ["Quantity", "UnitPrice"]), ["Quantity", "UnitPrice"], 0, 12, init)
    slow = _sequential(spark, df, 12, init)
    assert [r.model for r in fast] == [m for m, _, _ in slow]
    assert [r.counts for r in fast] == [c for _, c, _ in slow]


@pytest.mark.parametrize("price_type", ["double", "decimal(10,2)"])
def test_lloyd_stops_when_assignments_settle(spark, price_type):
    rows = [(1, 1.0, 1), (2, 1.0, 1), (10, 5.0, 2), (11, 5.0, 1), (50, 0.5, 1)]
    if price_type != "double":
        rows = [(q, Decimal(str(p)), n) for q, p, n in rows]
    df = spark.createDataFrame(rows, f"Quantity int, UnitPrice {price_type}, _n long")
    init = km.KMeansModel(((0.0, 0.0), (20.0, 0.0)), (1.0, 1.0))
    model, counts, rounds = km.lloyd_fit(df, ["Quantity", "UnitPrice"], init)
    # brute force: iterate in plain Python
    pts = [(1, 1.0), (2, 1.0), (10, 5.0), (10, 5.0), (11, 5.0), (50, 0.5)]
    cs = [list(c) for c in init.centres]
    prev = None
    r = 0
    while r < 100:
        r += 1
        lab = [min(range(2), key=lambda j: ((x - cs[j][0]) ** 2 + (y - cs[j][1]) ** 2, j)) for x, y in pts]
        for j in range(2):
            mine = [p for p, l in zip(pts, lab) if l == j]
            if mine:
                cs[j] = [sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine)]
        if lab == prev:
            break
        prev = lab
    assert rounds == r
    assert [list(c) for c in model.centres] == [pytest.approx(c) for c in cs]
    assert counts == [lab.count(0), lab.count(1)]


def test_batch_stats_count_every_training_point(spark, data_root):
    from shopstream.operators import records as rec
    from shopstream.plans import segment_reports as sr

    tables = f"{data_root}/sf0.001"
    stats = {}
    for r in sr.kmeans_batch_stats(spark, tables).collect():
        stats[r.batch_id] = stats.get(r.batch_id, 0) + r.points
    records, _ = sr.batched_records(spark, tables)
    home = rec.route_home(rec.decode_records(records, keep=["batch_id"]))
    want = {}
    for r in home.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()).select("batch_id").collect():
        want[r.batch_id] = want.get(r.batch_id, 0) + 1
    assert stats == want


def test_points_time_unit_decays_by_the_batch_size():
    init = km.KMeansModel(((0.0, 0.0), (10.0, 0.0)), (1.0, 1.0))
    model, _ = km.apply_update(init, [3, 0], [[3.0, 0.0], [0.0, 0.0]], decay=0.9, time_unit="points")
    assert model.weights == pytest.approx((0.9**3 + 3, 0.9**3))


def test_many_points_near_the_borders_equal_the_sequential_result(spark):
    """Half of every batch lies between two centres, wherever these move."""
    frame = spark.range(60_000).selectExpr(
        "id % 12 AS batch_id", "CAST(pmod(xxhash64(id), 2001) - 1000 AS INT) AS Quantity", "CAST(id % 2 * pmod(hash(id), 500) / 100 AS DECIMAL(10,2)) AS UnitPrice"
    )
    init = km.KMeansModel(((-1.0, 0.0), (1.0, 0.0), (0.0, 3.0)), (1.0, 1.0, 1.0))
    points = km.training_points(frame, ["Quantity", "UnitPrice"])
    fast = km.solve_sequence(points, ["Quantity", "UnitPrice"], 0, 12, init)
    assert [(r.model, r.counts, r.split) for r in fast] == _sequential(spark, frame, 12, init)
    parts = list(km.solve_in_chunks(points, ["Quantity", "UnitPrice"], 0, 12, init, chunk=5))
    assert [len(p) for p in parts] == [5, 5, 2] and [r.model for p in parts for r in p] == [r.model for r in fast]
