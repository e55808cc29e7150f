"""Laws that hold whatever the partitioning: identical results, shares summing to 100, Gini bounds."""

import pytest

from cellarlens import jobs
from cellarlens.operators.ranking import ordered_positions


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", ["inventory_kpis", "name_volume_rank", "vendor_summary",
                                  "inventory_lorenz_curve", "monthly_inventory_trend", "price_band_performance"])
def test_results_do_not_depend_on_partition_count(spark, tables, name):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(getattr(jobs, name)(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows(getattr(jobs, name)(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert a == b


def test_running_sums_do_not_depend_on_range_count(spark):
    df = spark.createDataFrame([(i, (i * 7919 % 1000) / 7.0) for i in range(500)], "id int, x double")
    a = rows(ordered_positions(df, "x", tiebreak=["id"], running=["x"], ranges=2))
    b = rows(ordered_positions(df, "x", tiebreak=["id"], running=["x"], ranges=13))
    assert a == b


def test_shares_total_one_hundred_and_gini_bounds(spark, tables):
    packs = jobs.pack_summary(spark, tables).collect()
    for col in ["SalesContribution", "PurchaseContribution", "ProfitContribution"]:
        assert sum(getattr(r, col) for r in packs) == pytest.approx(100.0)
    gini = jobs.inventory_gini(spark, tables).collect()[0].Gini
    assert 0 <= gini < 1
