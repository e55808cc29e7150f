"""The warehouse load from CSV files: contents, reruns, failed writes. The delivered lines are made up for the test."""

import datetime as dt

import pytest

from cellarlens.plans.warehouse import refresh_warehouse

SALES_HEADER = "InventoryId,Store,Brand,Description,Size,SalesQuantity,SalesDollars,SalesPrice,SalesDate,Volume,Classification,ExciseTax,VendorNo,VendorName"
FILES = {
    "sales.csv": [SALES_HEADER, '1_A_7,1,7,"Gin, dry",750mL,2,30,15,2024-01-05,750,1,1,9,North', "1_A_7,1,7,Gin,750mL,1,15,15,2024-3-9,750,1,1,9,North",
                  "1_A_7,1,7,Gin,750mL,1,15,15,2024-02-30,750,1,1,9,North"],
    "purchases.csv": ["h", "1_A_7,1,7,Gin,750mL,9,North,1,2024-01-01,2024-01-03,2024-01-04,,10,5,50,1"],
    "purchase_prices.csv": ["h", "7,Gin,15,750mL,750,1,10,9,North", "8,Rum,20,750mL,750,1,12,9,North"],
    "begin_inventory.csv": ["h", "1_A_7,1,A,7,Gin,750mL,4,15,2024-01-01\r"],
    "vendor_invoice.csv": ["VendorNumber,VendorName"],
}


def write(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", newline="")
    return {name: str(folder / name) for name in [*files, "end_inventory.csv"]}


def stored(report):
    return {(r.table_name, r.month_startdate): r.rows_stored for r in report.collect()}


@pytest.fixture(scope="module")
def loaded(spark, scratch):
    files, root = write(scratch / "delivered", FILES), str(scratch / "warehouse_load")
    return files, root, stored(refresh_warehouse(spark, files, "test_load", root))


def test_tables_hold_all_lines(spark, loaded):
    files, root, report = loaded
    assert {k: v for k, v in report.items() if k[0] != "product_monthly_inventory"} == {
        ("sales", dt.date(2024, 1, 1)): 1, ("sales", dt.date(2024, 3, 1)): 1, ("sales", None): 1, ("purchases", dt.date(2024, 1, 1)): 1,
        ("purchase_prices", None): 2, ("begin_inventory", None): 1, ("end_inventory", None): 0, ("vendor_invoice", None): 0, ("product_summary", None): 1}
    assert [v for k, v in report.items() if k[0] == "product_monthly_inventory"] == [2] * 12
    assert stored(refresh_warehouse(spark, files, "test_load", root)) == report
    assert spark.table("test_load.product_summary").first().TotalQuantitySold == 4


def test_query_for_one_month_reads_one_partition(spark, loaded):
    march = spark.table("test_load.sales").filter("month_startdate = date'2024-03-01'").select("_metadata.file_path", "SalesQuantity").collect()
    assert len(march) == 1 and "month_startdate=2024-03-01" in march[0].file_path
    plan = spark.table("test_load.sales").filter("month_startdate = date'2024-03-01'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month_startdate" in plan


def test_failed_load_keeps_old_rows_and_stops_no_other(spark, loaded, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from cellarlens.plans import warehouse
    _, root, report = loaded
    more = write(scratch / "delivered_again", FILES | {"purchase_prices.csv": [*FILES["purchase_prices.csv"], "9,Ale,5,Liter,1000,1,3,9,North"]})
    read = warehouse.read_raw_csv

    def breaks_for_sales(session, path, table):
        rows = read(session, path, table)
        return rows.withColumn("Store", F.raise_error(F.lit("made to fail")).cast("long")) if table == "store_sales" else rows

    monkeypatch.setattr(warehouse, "read_raw_csv", breaks_for_sales)
    again = stored(refresh_warehouse(spark, more, "test_load", root))
    assert again[("purchase_prices", None)] == 3
    assert {k: v for k, v in again.items() if k[0] == "sales"} == {k: v for k, v in report.items() if k[0] == "sales"}
    assert spark.table("test_load.sales").count() == 3
