"""Demand forecasts, labels of the inventory figures, and delivered lines that load with loss."""

import datetime as dt

from cellarlens import jobs
from cellarlens.plans.demand import demand_forecast
from cellarlens.plans.inventory import inventory_kpi_labels
from cellarlens.sources.landing import quarantine_lines

from helpers import d


def test_forecast_uses_only_earlier_lines(spark):
    lines = [(1, d("2024-10-07"), 16), (1, d("2024-12-01"), 8), (1, d("2024-12-02"), 5), (1, d("2024-12-29"), 1), (1, d("2024-12-30"), 99),
             (2, d("2024-12-02"), 7), (3, d("2024-02-01"), 2), (3, d("2024-11-30"), -4)]
    rows = demand_forecast(spark.createDataFrame(lines, "ProductId long, SalesDate date, SalesQuantity int")).collect()
    got = {(r.ProductId, r.WeekStart): (r.Phase, r.ActualUnits, r.ForecastUnits) for r in rows}
    assert len(rows) == len(got) == 16  # SKU 2 first sold within the backtest
    assert got[1, dt.date(2024, 12, 2)] == ("backtest", 5, 3.0)
    assert got[1, dt.date(2024, 12, 23)] == ("backtest", 1, 3.0)
    assert got[1, dt.date(2025, 1, 20)] == ("future", None, 14 / 8)
    assert got[3, dt.date(2024, 12, 9)] == ("backtest", 0, 0.0)


def test_inventory_labels(spark):
    kpis = spark.sql("SELECT 451619999D Revenue, 2675000D COGS, 87.05D SellThroughPct, 5D InventoryTurnover, 72L DaysOfInventory, "
                     "6.25D DeadStockPct, CAST(NULL AS DOUBLE) MeanInventoryValue")
    rows = inventory_kpi_labels(kpis).orderBy("MetricOrder").collect()
    assert [r.Label for r in rows] == ["$451.62M", "$2.67M", " 87.0%", "5.0", "72", "6.2%", None]


def test_faulty_lines_are_set_aside(spark, scratch):
    # Made-up deliveries; begin_inventory has nine columns.
    good = '1_A_1,1,A,1,"Gin, dry",750mL,5,9.990,2024-01-01\r'
    bad = 'x,1.5,A,99999999999999999999,NULL,,1e1,9.999,2024-02-30,,"NULL"'
    lines = [("b", "begin_inventory.csv", i, line) for i, line in enumerate(["head", good, bad, "x,1"], start=1)]
    landing = spark.createDataFrame([*lines, lines[2], ("b", "notes.txt", 2, "x")], "batch string, file_name string, line_no long, line string")
    path = str(scratch / "quarantine")
    rows = quarantine_lines(landing, path).orderBy("line_no", "Position").collect()
    assert [(r.Position, r.ColumnName, r.Reason, r.RawValue) for r in rows if r.line_no == 3] == [
        (2, "Store", "rounded", "1.5"), (4, "ProductId", "unreadable", "99999999999999999999"), (8, "Price", "rounded", "9.999"),
        (9, "startDate", "unreadable", "2024-02-30"), (10, None, "surplus", None), (11, None, "surplus", "NULL")]
    assert [(r.Position, r.Reason) for r in rows if r.line_no == 4] == [(i, "missing") for i in range(3, 10)]
    assert {r.line_no for r in rows} == {3, 4}
    assert sorted(r.line for r in spark.read.parquet(path).collect()) == sorted([bad, "x,1"])


def test_delivered_faults_match_the_load(spark, data_dir, scratch):
    """Unreadable fields of the sales files are exactly those that the parser loads as NULL."""
    folder = str(data_dir / "odd")
    faults = jobs.landing_quarantine(spark, folder, str(scratch / "odd_quarantine"))
    assert faults.columns == ["batch", "file_name", "line_no", "Position", "ColumnName", "Reason", "RawValue"]
    dates = faults.filter("file_name = 'sales.csv' and ColumnName = 'SalesDate' and Reason = 'unreadable'")
    parsed = jobs.landing_sales_parse(spark, folder).filter("SalesDate is null")
    assert dates.join(parsed, ["batch", "line_no"], "left_anti").isEmpty()
