"""Catalog set-up, CSV file reading, calendar and segmentation helpers."""

import datetime as dt
from decimal import Decimal

from cellarlens.operators.segments import columns_by_type, quantile_segments, value_counts
from cellarlens.plans.marts import month_calendar
from cellarlens.sources.catalog import create_tables, read_raw_csv


def test_quantile_segments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "v double")
    out = quantile_segments(df, "v", [0.3, 0.7], ["low", "mid", "high"], "seg").collect()
    assert [r.seg for r in out] == ["low", "mid", "mid", "high", None]  # edges 1.9 and 4.4


def test_value_counts_and_columns(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "k string, n int")
    got = [(r.k, r["count"], r.share) for r in value_counts(df, "k", normalize=True).collect()]
    assert got == [("a", 2, 200 / 3), ("b", 1, 100 / 3)]
    assert columns_by_type(df, "numeric").columns == ["n"]
    assert columns_by_type(df, "text", exclude=["k"]).columns == []


def test_month_calendar(spark):
    months = [r.month_startdate for r in month_calendar(spark).collect()]
    assert months == [dt.date(2024, m, 1) for m in range(1, 13)]


def test_read_raw_csv_and_create_tables(spark, scratch):
    folder = scratch / "csv_files"
    folder.mkdir()
    # Made-up delivery file with padded, quoted, blank and malformed fields.
    (folder / "sales.csv").write_text(
        "InventoryId,Store,Brand,Description,Size,SalesQuantity,SalesDollars,SalesPrice,SalesDate\r\n"
        ' 1_A_5 , 1 ,5,"Gin, Dry","12"" Barrel",162.5,10.005,2.00,2024-1-5\r\n'
        "2_B_6,2,6,Rum,,Unknown,,,2024-02-30\r\n")
    rows = sorted(read_raw_csv(spark, str(folder / "sales.csv"), "store_sales").collect(), key=lambda r: r.Store)
    a, b = rows
    assert (a.InventoryId, a.Store, a.Description, a.Size, a.SalesQuantity) == ("1_A_5", 1, "Gin, Dry", '12" Barrel', 163)
    assert (a.SalesDollars, a.SalesDate, a.VendorName) == (Decimal("10.01"), dt.date(2024, 1, 5), None)
    assert (b.Size, b.SalesQuantity, b.SalesDate) == (None, None, None)
    names = create_tables(spark, "cellarlens_test", str(scratch / "catalog"))
    assert "cellarlens_test.product_summary" in names
    assert spark.table("cellarlens_test.purchases").columns[0] == "InventoryId"
    assert create_tables(spark, "cellarlens_test", str(scratch / "catalog")) == names  # idempotent
