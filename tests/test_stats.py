"""Statistics operators against closed forms and worked examples."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarlens.operators import stats
from cellarlens.plans.inventory import inventory_gini, inventory_lorenz_curve, inventory_top_share


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (None, 9.0, 2.0), (4.0, 4.0, 2.0)],
                               "x double, y double, c double")
    out = {(r.measure_a, r.measure_b): r for r in
           stats.correlation_pairs(df, [("x", "y"), ("x", "c")]).collect()}
    assert out[("x", "y")].n == 3 and out[("x", "y")].corr == pytest.approx(0.928571, abs=1e-6)
    assert out[("x", "c")].corr is None


def test_duplicate_rows_tells_similar_rows_apart(spark):
    texts = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), (None, None), ("-", None),
                                   ("a", "1:b"), ("a1:", "b"), ("A", "bc"), ("a ", "bc"), ("a", "bc")], "x string, y string")
    numbers = spark.createDataFrame([(0.0, 1), (-0.0, 1), (float("nan"), 1), (float("nan"), 1), (None, 1), (1.0, None)], "x double, y int")
    # the second hour from 02:00 to 03:00 on the day that summer time ends
    times = spark.sql("select timestamp_seconds(s) as t, array(s, null) as a from values (1729987200), (1729990800), (1729990800) v(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = stats.duplicate_rows({"texts": texts, "numbers": numbers, "times": times, "none": texts.limit(0)}).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("texts", 12, 10, 2), ("numbers", 6, 4, 2), ("times", 3, 2, 1), ("none", 0, 0, 0)]
    assert texts.distinct().count() == 10 and numbers.distinct().count() == 4


def test_welch_example(spark):
    rows = [(float(v), "High") for v in [30, 32, 34, 36]] + [(float(v), "Low") for v in [20, 25, 33]]
    df = spark.createDataFrame(rows, "m double, g string")
    r = stats.welch_t_test(df, "m", "g", "High", "Low").collect()[0]
    assert r.T == pytest.approx(1.75, abs=1e-6)
    assert r.DF == pytest.approx(2.469895, abs=1e-6)
    assert r.P == pytest.approx(0.197727, abs=1e-6)
    assert r.Significant is False
    few = spark.createDataFrame([(1.0, "High"), (2.0, "Low"), (3.0, "Low")], "m double, g string")
    assert stats.welch_t_test(few, "m", "g", "High", "Low").collect()[0].T is None


def test_gini_and_top_share(spark):
    rows = [(i + 1, "2024-03-01", 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 10])]
    v = spark.createDataFrame(rows, "ProductId long, m string, SalesQuantity long, AvgInventoryValue double")
    lorenz = inventory_lorenz_curve(v)
    last = lorenz.orderBy(F.desc("Rank")).first()
    assert last.RankShare == 1.0 and last.CumValueShare == pytest.approx(1.0)
    assert inventory_gini(lorenz).collect()[0].Gini == 0.4
    assert inventory_top_share(lorenz).collect()[0].TopSharePct == pytest.approx(50.0)


def test_describe_matches_pandas(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    b = np.where(rng.random(200) < 0.2, np.nan, rng.exponential(size=200))
    pdf = pd.DataFrame({"a": a, "b": b, "z": [None] * 200})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, z double")
    got = {r.measure: r for r in stats.describe(df, ["a", "b", "z"]).collect()}
    for col in ["a", "b"]:
        s = pdf[col].dropna()
        assert got[col].n == len(s)
        assert got[col].mean == pytest.approx(s.mean())
        assert got[col].std == pytest.approx(s.std())
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            assert got[col][name] == pytest.approx(s.quantile(q))
    assert got["z"].n == 0 and got["z"].mean is None


def test_histogram_counts_and_edges(spark):
    vals = [0.0, 1.0, 2.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v, 7.0) for v in vals], "x double, c double")
    h = stats.histograms(df, {"x": 4, "c": 3}).collect()
    xs = sorted([r for r in h if r.measure == "x"], key=lambda r: r.bin)
    assert [r["count"] for r in xs] == [2, 1, 0, 2]
    assert xs[-1].bin_hi == 10.0
    cs = [r for r in h if r.measure == "c"]
    assert sorted(r["count"] for r in cs) == [0, 0, 6]  # constant column: every value in bin 1


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("m", "all", v) for v in vals], "measure string, group_name string, value double")
    r = stats.box_stats(df).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.0, 1)


def test_kernel_density_integrates_to_one(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(10, 2, size=300)
    df = spark.createDataFrame([("m", "g", float(v)) for v in vals], "measure string, group_name string, value double")
    out = sorted(stats.kernel_density(df).collect(), key=lambda r: r.i)
    assert len(out) == 200
    xs = np.array([r.x for r in out])
    ys = np.array([r.density for r in out])
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.01)
    h = np.std(vals, ddof=1) * len(vals) ** -0.2
    x = xs[57]
    expected = np.exp(-((x - vals) / h) ** 2 / 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi))
    assert ys[57] == pytest.approx(expected)
