"""The four-SKU golden year: every figure here can be checked by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarlens import jobs
from cellarlens.functions.expressions import stable_sum
from cellarlens.operators.shares import with_shares
from cellarlens.sources.sinks import EmptyResultError, overwrite_table

from helpers import golden_tables


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return str(golden_tables(spark, scratch / "golden"))


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_product_summary(spark, golden, scratch):
    s = rows_by(jobs.product_summary_refresh(spark, golden, str(scratch / "golden_out")), "ProductId")
    assert sorted(s) == [1, 2, 3]  # SKU 4 never sold
    p1, p2, p3 = s[1], s[2], s[3]
    assert (p1.Volume_ml, p1.TotalQuantityPurchased, float(p1.TotalPurchaseDollars)) == (750, 50, 500.0)
    assert (float(p1.SalesPrice), p1.TotalQuantitySold, float(p1.TotalSalesDollars)) == (14.0, 30, 420.0)
    assert (float(p1.GrossProfit), p1.GrossProfitMargin) == (120.0, 28.57)
    assert (p2.TotalQuantityPurchased, float(p2.SalesPrice), p2.GrossProfitMargin) == (46, 30.0, 33.33)
    assert (p3.Volume_ml, float(p3.GrossProfit), p3.GrossProfitMargin) == (0, -8.0, -25.0)


def test_ledger(spark, golden, scratch):
    led = jobs.monthly_inventory_ledger(spark, golden, str(scratch / "golden_out")).collect()
    assert len(led) == 48
    close = {(r.ProductId, r.month_startdate.month): r.ClosingStock for r in led}
    opening = {(r.ProductId, r.month_startdate.month): r.OpeningStock for r in led}
    assert opening[(1, 1)] == 10 and close[(1, 1)] == 40 and close[(1, 2)] == 45
    assert all(close[(1, m)] == 33 for m in range(9, 13))
    assert all(close[(2, m)] is None and opening[(2, m)] is None for m in range(1, 13))
    assert close[(3, 3)] == 30 and all(close[(3, m)] == 22 for m in range(8, 13))
    assert all(close[(4, m)] == 8 for m in range(1, 13))
    for r in led:
        if r.OpeningStock is not None:
            assert r.ClosingStock == r.OpeningStock + r.PurchaseQuantity - r.SalesQuantity
    for p in range(1, 5):
        for m in range(2, 13):
            assert opening[(p, m)] == close[(p, m - 1)]


def test_streak_and_gmroi(spark, golden):
    streak = rows_by(jobs.unsold_streak(spark, golden), "ProductId")
    assert {k: v.UnsoldMonths for k, v in streak.items()} == {1: 3, 2: 0, 3: 4}
    g = rows_by(jobs.product_gmroi(spark, golden), "ProductId")
    assert round(g[1].GMROI, 3) == 0.323 and g[2].GMROI == 0.0 and round(g[3].GMROI, 3) == -0.064
    assert (g[1].ROI_Category, g[2].ROI_Category, g[3].ROI_Category) == (
        "Low Return", "Low Return", "Negative Return")
    dead = jobs.dead_stock_skus(spark, golden).collect()
    assert [r.ProductId for r in dead] == [3]


def test_inventory_kpis(spark, golden):
    k = jobs.inventory_kpis(spark, golden).collect()[0]
    assert k.Revenue == 632.0 and k.COGS == 480.0
    assert k.TwoPointAvgInventoryValue == 320.0
    assert k.InventoryTurnover == 1.5 and k.DaysOfInventory == 243
    assert round(k.SellThroughPct, 1) == 32.6
    assert k.DeadStockPct == pytest.approx(34.375)
    assert round(k.MeanInventoryValue, 2) == 520.83


def test_order_size_and_vendor_tables(spark, golden):
    orders = rows_by(jobs.order_totals(spark, golden), "PONumber")
    assert orders[101].PurchaseQuantity == 51 and float(orders[101].PurchaseDollars) == 920.0
    v = rows_by(jobs.vendor_summary(spark, golden), "VendorNumber")
    assert v[10].MedianPurchasePrice == 15.0 and v[10].BeginningInv == 10
    assert v[10].SalesSharePct + v[20].SalesSharePct == pytest.approx(100.0)
    tb = jobs.top_bottom_vendors(spark, golden).collect()
    top = [r.VendorNumber for r in sorted(tb, key=lambda r: r.Rank) if r.Side == "top"]
    assert top == [10, 20]


def test_refresh_writes_and_is_repeatable(spark, golden, scratch):
    target = str(scratch / "golden_refresh")
    first = {r.table_name: r.rows_written for r in jobs.derived_tables_refresh(spark, golden, target).collect()}
    again = {r.table_name: r.rows_written for r in jobs.derived_tables_refresh(spark, golden, target).collect()}
    assert first == again == {"product_summary": 3, "product_monthly_inventory": 48}
    assert spark.read.parquet(f"{target}/product_summary").count() == 3


REPORTS = {  # rows of some sections, worked out by hand
    "exploration_report": {"portfolio_kpis": 1, "column_profile": 67, "duplicate_rows": 6, "sku_sell_through": 3, "premium_product": 1},
    "inventory_health_report": {"monthly_inventory_valuation": 36, "inventory_kpis": 1, "monthly_inventory_trend": 12, "product_gmroi": 3, "sku_health_scorecard": 3},
    "vendor_performance_report": {"vendor_summary": 2, "vendor_priority": 2, "margin_welch_test": 1, "vendor_scorecard": 2},
    "product_performance_report": {"pack_summary": 3, "name_volume_rank": 3, "volume_bucket_shares": 5},
    "pricing_strategy_report": {"pack_price_bands": 3, "price_band_performance": 4, "price_band_benchmarks": 4},
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_writes_all_sections(spark, golden, scratch, name):
    report = getattr(jobs, name)(spark, golden, str(scratch / "golden_reports")).collect()
    rows = {r.section: r.rows_written for r in report}
    assert {k: rows.get(k) for k in REPORTS[name]} == REPORTS[name]
    assert all(spark.read.parquet(r.path).count() == r.rows_written for r in report)


def test_empty_result_keeps_the_old_table(spark, scratch):
    path = str(scratch / "kept_table")
    assert overwrite_table(spark.range(3), path, "kept") == 3
    with pytest.raises(EmptyResultError):
        overwrite_table(spark.range(0), path, "kept")
    assert spark.read.parquet(path).count() == 3


def test_class_shares_keep_all_digits(spark):
    # Many tiny shares: the sum of all of them has to come out as exact money gives it.
    money = spark.range(1, 30_001).select(F.col("id"), (F.col("id") % 7 / 100).cast("decimal(20,2)").alias("v")).unionByName(
        spark.createDataFrame([(0, Decimal("90000000000.00"))], "id long, v decimal(20,2)"))
    found = with_shares(money, {"share": "v"}).filter("id > 0").agg(stable_sum("share").alias("s"), F.sum("v").alias("v")).first()
    assert found.s == pytest.approx(float(found.v) * 100 / float(found.v + Decimal("90000000000.00")), rel=1e-12)
