"""Model sums over very small and very large features, against a plain calculation."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from shopstream.operators import kmeans as km

FEATURES = ["Quantity", "UnitPrice"]


def plain_sequence(batches: list[list[tuple]]) -> list[km.KMeansModel]:
    """One batch after the other, one point after the other, sums as fractions."""
    model, out = km.seed_model(), []
    for points in batches:
        counts, sums = [0] * model.k, [[Fraction(0), Fraction(0)] for _ in range(model.k)]
        for q, p in points:
            far = [(q - c[0]) * (q - c[0]) + (float(p) - c[1]) * (float(p) - c[1]) for c in model.centres]
            j = far.index(min(far))
            counts[j] += 1
            sums[j] = [sums[j][0] + q, sums[j][1] + Fraction(p)]
        model, _ = km.apply_update(model, counts, [[float(v) for v in row] for row in sums])
        out.append(model)
    return out


@pytest.mark.parametrize("price_type", ["double", "decimal(38,12)"])
def test_sums_are_exact_at_every_magnitude(spark, price_type):
    # Made-up prices, from the smallest to far beyond any real one.
    prices = [1e-12, 0.1, 2.55, 1e25, 7.0, 1e30, 5e-324, 0.3] if price_type == "double" else ["0.000000000001", "0.1", "99999999999999999999999999.5", "7"]
    batches = [[(i % 5 - b, prices[(i * 3 + b) % len(prices)]) for i in range(40)] for b in range(6)]
    rows = [(b, q, str(p)) for b, points in enumerate(batches) for q, p in points]
    frame = spark.createDataFrame(rows, "batch_id long, Quantity int, price string")
    frame = frame.selectExpr("batch_id", "Quantity", f"cast(price as {price_type}) as UnitPrice")
    results = km.solve_sequence(km.training_points(frame, FEATURES), FEATURES, 0, len(batches), km.seed_model())
    assert [r.model for r in results] == plain_sequence(batches)
    assert all(sum(r.counts) == 40 for r in results)


def test_values_that_are_not_finite_do_not_train(spark):
    frame = spark.sql("SELECT 0L batch_id, 1 Quantity, explode(array(double('NaN'), double('Infinity'), 2.0D)) UnitPrice")
    result = km.solve_sequence(km.training_points(frame, FEATURES), FEATURES, 0, 1, km.seed_model())[0]
    assert sum(result.counts) == 1


@pytest.mark.parametrize("times", [1, 1 << 40])
def test_sums_of_floats_are_exact_without_a_number_per_value(times):
    values = np.array([0.1, -0.1, 5e-324, 1e300, -7.25, 0.0, 0.3])
    counts = np.arange(1, 8) * times
    wanted = sum(Fraction(v) * int(n) for v, n in zip(values.tolist(), counts)) * km.FLOAT_PARTS
    assert km.whole_numbers(pd.Series(values), km.FLOAT_PARTS).dtype == np.float64
    assert int(km.exact_dot(values, counts)) == wanted
    assert [int(v) for v in km.as_texts(values)] == [Fraction(v) * km.FLOAT_PARTS for v in values.tolist()]
