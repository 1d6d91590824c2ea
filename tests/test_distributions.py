import math

import numpy as np
from pyspark.sql import functions as F

from cardsleuth.operators import distributions
from cardsleuth.operators.ranking import distinct_counts, values_at_ranks, with_buckets


def labelled(spark, values_by_label):
    rows = [(label, float(v)) for label, vs in values_by_label.items() for v in vs]
    return spark.createDataFrame(rows, "Fraud_Label int, value double").withColumnRenamed("value", "x")


def test_box_example(spark):
    df = labelled(spark, {0: [1, 2, 3, 4, 5, 100]})
    (row,) = distributions.box_stats(df, "x").collect()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.5, 5.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["n_outliers"], row["n"]) == (1.0, 5.0, 1, 6)
    assert row["label_name"] == "Non-Fraud"


def brute_quantile(values, p):
    xs = sorted(values)
    n = len(xs)
    pos = min(max(p * n - 0.5, 0), n - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, n - 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_box_matches_brute_force_with_ties_and_two_classes(spark):
    rng = np.random.default_rng(3)
    data = {0: list(rng.integers(0, 20, 501)), 1: list(rng.normal(size=77))}
    df = labelled(spark, data)
    out = {r["label_name"]: r for r in distributions.box_stats(df, "x").collect()}
    for label, name in ((0, "Non-Fraud"), (1, "Fraud")):
        vals = [float(v) for v in data[label]]
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert abs(out[name][key] - brute_quantile(vals, p)) < 1e-12
        q1, q3 = brute_quantile(vals, 0.25), brute_quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert out[name]["n_outliers"] == sum(1 for v in vals if v < lo or v > hi)
        assert out[name]["lower_whisker"] == min(v for v in vals if v >= lo)


def test_rank_selection_across_many_buckets(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 5000, 20000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").withColumn("g", F.lit("a"))
    counts = distinct_counts(df, "g", "v")
    bucketed = with_buckets(counts, rows_per_bucket=300)
    assert bucketed.select("b").distinct().count() > 5
    ranks = [0, 1, 999, 10000, 19999]
    import cardsleuth.operators.ranking as ranking

    old = ranking.ROWS_PER_BUCKET
    ranking.ROWS_PER_BUCKET = 300
    try:
        got = values_at_ranks(counts, {"a": ranks})["a"]
    finally:
        ranking.ROWS_PER_BUCKET = old
    xs = np.sort(vals)
    assert got == {r: float(xs[r]) for r in ranks}


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.random(300))
    df = labelled(spark, {1: vals, 0: [0.5]})
    out = distributions.kernel_density(df, "x").collect()
    flat = [r for r in out if r["label_name"] == "Non-Fraud"]
    assert len(flat) == 1 and flat[0]["density"] is None and flat[0]["x"] == 0.5
    curve = sorted((r for r in out if r["label_name"] == "Fraud"), key=lambda r: r["point"])
    assert len(curve) == 100
    v = np.array(vals)
    n = len(v)
    q1, q3 = brute_quantile(vals, 0.25), brute_quantile(vals, 0.75)
    h = max(1.059 * min(v.std(ddof=1), (q3 - q1) / 1.349) * n ** -0.2, 0.01 * (v.max() - v.min()))
    xs = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["x"] for r in curve], xs, atol=1e-12)
    assert np.allclose([r["density"] for r in curve], dens, rtol=1e-9)


def test_outliers_count_equals_box(spark):
    rng = np.random.default_rng(11)
    rows = [(f"t{i}", int(i % 2), float(x)) for i, x in enumerate(rng.standard_cauchy(400))]
    df = spark.createDataFrame(rows, "Transaction_ID string, Fraud_Label int, x double")
    box = {r["label_name"]: r["n_outliers"] for r in distributions.box_stats(df, "x").collect()}
    outs = distributions.box_outliers(df, "x").groupBy("label_name").count().collect()
    assert {r["label_name"]: r["count"] for r in outs} == box


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(13)
    vals = rng.random(5000)
    df = labelled(spark, {0: list(vals)})
    (row,) = distributions.approx_quantiles(df, "x").collect()
    xs = np.sort(vals)
    n = len(xs)
    for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        rank = np.searchsorted(xs, row[key])
        assert abs(rank - (p * n - 0.5)) <= 0.01 * n + 1


def test_shared_figures_equal_single_figures(spark):
    rng = np.random.default_rng(17)
    rows = [(int(rng.integers(0, 2)), float(rng.random()), float(rng.integers(0, 5)), None if i % 9 == 0 else float(rng.normal()))
            for i in range(600)]
    df = spark.createDataFrame(rows, "Fraud_Label int, a double, b double, c double")
    shared = distributions.figure_numbers(df, ["a", "b", "c"], "a")
    for col in ("a", "b", "c"):
        single = sorted(map(tuple, distributions.box_stats(df, col).collect()))
        together = sorted(map(tuple, shared[col].collect()))
        assert len(single) == len(together) == 2
        for x, y in zip(single, together):
            assert x[:2] == y[:2] and np.allclose(x[2:], y[2:], rtol=1e-12)
    dens_single = sorted(map(tuple, distributions.kernel_density(df, "a").collect()))
    dens_shared = sorted(map(tuple, shared["a_density"].collect()))
    assert [r[:2] for r in dens_single] == [r[:2] for r in dens_shared]
    assert np.allclose([r[2:] for r in dens_single], [r[2:] for r in dens_shared], rtol=1e-9)
