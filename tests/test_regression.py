import threading

import pytest
from pyspark.sql import functions as F

from loomstat.operators import regression as OLS

GOLDEN = list(zip([0, 1, 2, 3, 4, 5, 6, 7, 8, 9], [1, 3, 2, 5, 7, 8, 8, 9, 10, 12]))
SCHEMA = "point_id bigint, dataset string, batch int, x double, y double"


def golden(spark, shift=0.0, partitions=1):
    rows = [(i, "golden", i % 3, float(x) + shift, float(y)) for i, (x, y) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 4])
def test_golden_from_merged_batches(spark, partitions):
    pts = golden(spark, partitions=partitions)
    m = OLS.batch_moments(pts, F.col("batch"), by=["dataset"]).withColumnRenamed("_batch", "batch")
    row = OLS.fit_from_moments(m, ["dataset"]).first()
    assert row["slope"] == pytest.approx(1.1696969696969697, abs=1e-9)
    assert row["intercept"] == pytest.approx(1.2363636363636363, abs=1e-9)


def test_degenerate_groups_give_null(spark):
    rows = [(1, "empty", 0, None, 1.0), (2, "one", 0, 1.0, 2.0), (3, "flat", 0, 5.0, 1.0), (4, "flat", 0, 5.0, 2.0),
            (5, "ok", 0, 1.0, 2.0), (6, "ok", 0, 2.0, 4.0), (7, "ok", 0, 100.0, None), (8, "ok", 0, None, 5.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["dataset"]: r for r in OLS.fit(df, by=["dataset"]).collect()}
    assert got["empty"]["n"] == 0 and got["empty"]["slope"] is None
    assert got["one"]["n"] == 1 and got["one"]["slope"] is None and got["one"]["intercept"] is None
    assert got["flat"]["n"] == 2 and got["flat"]["slope"] is None
    assert got["ok"]["n"] == 2 and got["ok"]["slope"] == pytest.approx(2.0) and got["ok"]["intercept"] == pytest.approx(0.0)
    empty = spark.createDataFrame([], SCHEMA)
    row = OLS.fit(empty).first()
    assert row["n"] == 0 and row["slope"] is None


def test_exact_fit_ignores_partitioning(spark):
    from loomstat.operators.generate import noisy_line

    pts = noisy_line(spark.range(5000), seed=42)
    results = set()
    for p in (1, 3, 8):
        s = OLS.exact_sums(pts.repartition(p)).first()
        results.add(OLS.exact_coefficients(s["n"], s["sx"], s["sy"], s["sxx"], s["sxy"]))
    assert len(results) == 1


def test_constant_x_never_gets_a_slope(spark):
    """Many groups with one x value, near 0 and near 1e9, over several partition counts and batch splits."""
    rows = spark.range(12000).selectExpr(
        "id % 400 as g", "id % 7 as batch", "id as point_id", "(id % 400) * 0.1 + if(id % 2 = 0, 1e9, 0) as x",
        "cast(hash(id) as double) as y")
    for parts in (1, 5, 13):
        points = rows.repartition(parts)
        assert OLS.fit(points, by=["g"]).where("slope is not null or intercept is not null").count() == 0
        merged = OLS.fit_from_moments(OLS.moments(points, by=["g", "batch"]), by=["g"])
        assert merged.where("slope is not null or intercept is not null or n != 30").count() == 0


def _made_up_points(spark, offset):
    import random
    rng = random.Random(3)
    rows = []
    for name, batches in (("many", 6), ("one batch", 1), ("two", 2)):
        for i in range(60):
            x = rng.random() * 10
            rows.append((name, rng.randrange(batches), offset + x, 3 * x + rng.random()))
    rows += [("constant", i % 3, offset + 1.0, float(i)) for i in range(9)]
    rows += [("constant but one", 0, offset + 2.0, 1.0), ("constant but one", 1, offset + 1.0, 2.0), ("constant but one", 1, offset + 1.0, 3.0)]
    rows += [("nulls", 0, None, 1.0), ("nulls", 1, 1.0, None), ("single", 0, 1.0, 1.0)]
    return rows, spark.createDataFrame(rows, "dataset string, batch int, x double, y double")


def _refit(pairs):
    """Slope and means by exact fractions; no slope for fewer than two different x."""
    from fractions import Fraction
    if len({x for x, _ in pairs}) < 2:
        return None
    n = len(pairs)
    mx, my = sum(Fraction(x) for x, _ in pairs) / n, sum(Fraction(y) for _, y in pairs) / n
    slope = sum((Fraction(x) - mx) * (Fraction(y) - my) for x, y in pairs) / sum((Fraction(x) - mx) ** 2 for x, _ in pairs)
    return slope, mx, my


def _robust(pairs):
    """Rounds of exact least squares in plain Python."""
    from fractions import Fraction

    kept = [(Fraction(x), Fraction(y)) for x, y in pairs]
    least = 1e-6 * float(max(y for _, y in kept) - min(y for _, y in kept))
    while True:
        n, mx, my = len(kept), sum(x for x, _ in kept) / len(kept), sum(y for _, y in kept) / len(kept)
        sxx = sum((x - mx) ** 2 for x, _ in kept)
        slope = sum((x - mx) * (y - my) for x, y in kept) / sxx if sxx else None
        if slope is None or n < 3:
            return n, None if slope is None else float(my - slope * mx), None if slope is None else float(slope)
        off = [abs(float(y - my - slope * (x - mx))) for x, y in kept]
        off = [r if r >= least else 0.0 for r in off]
        limit = 3 * (sum(r * r for r in off) / (n - 2)) ** 0.5
        if all(r <= limit for r in off):
            return n, float(my - slope * mx), float(slope)
        kept = [pair for pair, r in zip(kept, off) if r <= limit]


def test_robust_fit_equals_exact_rounds(spark, tmp_path):
    import random

    rnd = random.Random(2)
    sets = {"noisy": [(i * 0.5, 3 + 2 * i + rnd.gauss(0, 1) * (60 if i % 17 == 0 else 1)) for i in range(200)],
            "far": [(1e9 + i, 5 + 0.25 * i + (500 * i if i % 29 == 0 else rnd.random())) for i in range(150)],
            "exact": [(float(i), 2.0 * i + 1) for i in range(50)] + [(7.0, 900.0)],
            "pair": [(1.0, 1.0), (2.0, 5.0)], "single x": [(4.0, float(i * i)) for i in range(20)], "one": [(1.0, 2.0)]}
    rows = [(name, i, x, y) for name, pairs in sets.items() for i, (x, y) in enumerate(pairs)]
    rows += [("one", 90, None, 1.0), ("none", 91, 1.0, None)]
    points = spark.createDataFrame(rows, "dataset string, point_id bigint, x double, y double").repartition(5)
    fits, dropped = OLS.robust_fit(points, ["dataset"], str(tmp_path))
    found = {r["dataset"]: r for r in fits.collect()}
    lost = {r["dataset"]: r["count"] for r in dropped.groupBy("dataset").count().collect()}
    assert set(found) == set(sets) and lost["noisy"] > 0 and lost["exact"] == 1
    for name, pairs in sets.items():
        n, intercept, slope = _robust(pairs)
        row = found[name]
        assert (row["n"], row["n_dropped"], lost.get(name, 0)) == (n, len(pairs) - n, len(pairs) - n)
        assert row["slope"] == (None if slope is None else pytest.approx(slope, rel=1e-9))
        assert row["intercept"] == (None if intercept is None else pytest.approx(intercept, rel=1e-6))
    empty, _ = OLS.robust_fit(points.limit(0), ["dataset"], str(tmp_path / "empty"))
    assert empty.count() == 0
