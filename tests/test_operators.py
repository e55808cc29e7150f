"""Generic operators against brute force, numpy and worked examples."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlens.functions.expressions import r2, right_closed_bins
from cellarlens.operators.ranking import interpolated_quantiles, order_statistics, ordered_positions
from cellarlens.operators.shares import min_max_scaled, with_shares
from cellarlens.plans.inventory import gmroi_category
from cellarlens.plans.pricing import negotiation_action, pricing_action
from cellarlens.plans.products import SIZE_EDGES, SIZE_LABELS


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.675,), (None,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [0.12, 1.0, 1.01, 2.68, None]


def test_right_closed_size_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0, 375, 376, 750, 2000, 2001, None]], "v int")
    got = [r[0] for r in df.select(right_closed_bins("v", SIZE_EDGES, SIZE_LABELS)).collect()]
    assert got == [None, "Small", "Standard", "Standard", "Large", "Bulk", None]


def test_class_rules(spark):
    g = spark.createDataFrame([(-0.01,), (0.0,), (1.0,), (3.0,)], "g double")
    assert [r[0] for r in g.select(gmroi_category(F.col("g"))).collect()] == [
        "Negative Return", "Low Return", "Moderate Return", "High Return"]
    p = spark.createDataFrame([(0.8, 50.0), (0.8, 49.99), (0.79, 50.0), (None, 50.0)], "r double, k double")
    assert [r[0] for r in p.select(pricing_action(F.col("r"), F.col("k"))).collect()] == [
        "Maintain Price", "Increase Price", "Reduce Price", "Unknown"]
    n = spark.createDataFrame([(0.0, 0.0), (0.1, -1.0), (0.1, 1.0), (-0.1, -1.0), (None, 1.0)], "c double, g double")
    assert [r[0] for r in n.select(negotiation_action(F.col("c"), F.col("g"))).collect()] == [
        "No Negotiation (Strategic Vendor)", "Immediate Negotiation", "Negotiation Opportunity",
        "No Negotiation (Fix Pricing)", "Unknown"]


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_ordered_positions_match_brute_force(spark, ranges):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, 1.0, 2.0, 2.0, 5.5, -3.0, rnd.random()]), i,
             float(rnd.randint(0, 9))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k double, id int, w double")
    out = ordered_positions(df, "k", descending=True, tiebreak=["id"], partition_by=["g"], running=["w"],
                            ranges=ranges).collect()
    for grp in ["a", "b", None]:
        mine = [r for r in rows if r[0] == grp]
        order = sorted(mine, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        pos = {r[2]: i + 1 for i, r in enumerate(order)}
        cum = {}
        total = 0.0
        for r in order:
            total += r[3]
            cum[r[2]] = total
        for r in out:
            if r.g == grp:
                assert r._pos == pos[r.id] and r._n == len(mine)
                assert r.cum_w == pytest.approx(cum[r.id])


def test_interpolated_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([rnd.gauss(0, 10), 1.0, 1.0, None]) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    qs = [0.0, 0.05, 0.25, 0.3, 0.5, 0.7, 0.95, 1.0]
    got = interpolated_quantiles(df, "v", qs, [f"q{i}" for i in range(len(qs))], ranges=7).collect()[0]
    arr = np.array([v for v in vals if v is not None])
    for i, q in enumerate(qs):
        assert got[i] == pytest.approx(float(np.quantile(arr, q)), abs=1e-12)


def test_quantile_edges_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    got = interpolated_quantiles(df, "v", [0.3, 0.7], ["a", "b"]).collect()[0]
    assert (got.a, got.b) == (pytest.approx(1.9), pytest.approx(4.4))
    stats = order_statistics(df, "v", [(40, 100), (75, 100), (95, 100)], ["s40", "s75", "s95"]).collect()[0]
    assert (stats.s40, stats.s75, stats.s95) == (2.0, 4.0, 4.0)


def test_empty_quantiles_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert interpolated_quantiles(df, "v", [0.5], ["m"]).collect()[0].m is None


def test_shares_and_scaling(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "id int, x double, c double")
    out = min_max_scaled(with_shares(df, {"s": "x"}), {"nx": "x", "nc": "c"}).orderBy("id").collect()
    assert [r.s for r in out] == [25.0, 75.0]
    assert [r.nx for r in out] == [0.0, 1.0]
    assert [r.nc for r in out] == [None, None]  # constant column: undefined, not an error
    zero = spark.createDataFrame([(1, 0.0)], "id int, x double")
    assert with_shares(zero, {"s": "x"}).collect()[0].s is None
    assert not math.isnan(out[0].s)


def test_grouped_quantiles_with_a_hot_value(spark):
    rnd = random.Random(11)
    rows = [(g, 5.0 if rnd.random() < 0.4 else rnd.uniform(0, 10)) for g in ["x", "y", "z"] for _ in range(200)]
    rows += [("w", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in interpolated_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"],
                                                  partition_by=["g"], ranges=4).collect()}
    for g in ["x", "y", "z", "w"]:
        arr = np.array([v for k, v in rows if k == g])
        assert [got[g].a, got[g].b, got[g].c] == pytest.approx(list(np.quantile(arr, [0.25, 0.5, 0.75])))


def test_stable_sums_are_exact_and_order_free(spark):
    from cellarlens.functions.expressions import decimal_mean, stable_mean, stable_sum
    df = spark.createDataFrame([(0.1, "1.10")] * 10 + [(None, None)], "x double, m string").withColumn(
        "m", F.col("m").cast("decimal(10,2)"))
    a = df.repartition(7).agg(stable_sum("x"), stable_mean("x"), decimal_mean("m")).collect()[0]
    b = df.coalesce(1).agg(stable_sum("x"), stable_mean("x"), decimal_mean("m")).collect()[0]
    assert tuple(a) == tuple(b) == (1.0, 0.1, 1.1)
