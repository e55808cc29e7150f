"""Merging deliveries into the stored SKU summary: same as a full refresh, in any order, each batch once."""

from decimal import Decimal

import pytest
from helpers import d, golden_tables, money
from pyspark.sql import functions as F

from cellarlens.plans.deliveries import line_totals, merge_delivery, store_summary, stored_summary
from cellarlens.plans.marts import product_summary
from cellarlens.sources.landing import parse_file
from cellarlens.sources.schemas import raw_schema
from cellarlens.sources.tables import RetailTables


@pytest.fixture(scope="module")
def base(spark, scratch):
    folder = scratch / "delivery_base"
    folder.mkdir()
    return RetailTables(spark, str(golden_tables(spark, folder)))


def lines(spark, table, rows):
    schema = raw_schema(table)
    values = [(r["batch"], *(r.get(f.name) for f in schema.fields)) for r in rows]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame(values, f"batch string, {kinds}")


def sold(batch, sku, quantity, price):
    return dict(batch=batch, ProductId=sku, Store=1, SalesQuantity=quantity, SalesPrice=money(price), SalesDollars=money(quantity * price),
                SalesDate=d("2025-01-05"))


def bought(batch, sku, quantity, price):
    return dict(batch=batch, ProductId=sku, Store=1, Quantity=quantity, PurchasePrice=money(price), Dollars=money(quantity * price))


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("order", [["1", "2"], ["2", "1"], ["2", "1", "2"], ["1", "2", "1"]])
def test_merge_equals_full_refresh(spark, scratch, base, order):
    root = str(scratch / f"delivery_{'_'.join(order)}")
    purchases = lines(spark, "purchases", [bought("1", 1, 5, 11), bought("2", 4, 6, 4), bought("1", None, 3, 1), bought("1", 3, 9, 0)])
    sales = lines(spark, "store_sales", [sold("1", 1, 4, 14), sold("1", 4, 2, 7), sold("2", 4, 1, 6), sold("2", 99, 1, 6)])
    store_summary(base.purchase_prices, base.purchases, base.store_sales, root)
    for batch in order:
        told = merge_delivery(base.purchase_prices, purchases.filter(F.col("batch") == batch), sales.filter(F.col("batch") == batch), root)
        assert {(r.ProductId, r.Change) for r in told.collect()} == ({(1, "changed"), (4, "new")} if batch == "1" else {(4, "new")})
    full = product_summary(base.purchase_prices, base.purchases.unionByName(purchases.drop("batch")), base.store_sales.unionByName(sales.drop("batch")))
    assert rows(stored_summary(spark, root)) == rows(full)
    written = spark.read.parquet(f"{root}/product_summary").groupBy("ProductId").count()
    assert {r.ProductId: r["count"] for r in written.collect() if r.ProductId in (2, 3)} == {2: 1, 3: 1}  # untouched SKUs
    assert {r.ProductId: r.TotalSalesDollars for r in stored_summary(spark, root).collect()}[4] == Decimal("20.00")


def test_totals_count_priced_lines_with_a_sku(spark):
    unpriced = dict(sold("1", 1, 50, 1), SalesPrice=None)
    sales = lines(spark, "store_sales", [sold("1", 1, 4, 14), sold("1", 1, 4, 14), unpriced, sold("1", 1, 7, 0), sold("1", None, 3, 1), sold("1", 2, 3, 0)])
    purchases = lines(spark, "purchases", [dict(bought("1", 3, 5, 11), Quantity=None), bought("1", 1, 9, 0), bought("1", None, 3, 1)])
    found = {r.ProductId: (r["_buys"], r["_sells"], r.TotalQuantityPurchased, r.TotalQuantitySold, r.TotalPurchaseDollars, r["_worth"])
             for r in line_totals(purchases, sales).collect()}
    assert found == {1: (None, 2, None, 8, None, Decimal("112.00")), 3: (1, None, None, None, Decimal("55.00"), None)}


def test_totals_split_each_delivered_line_once(spark):
    landed = spark.createDataFrame([("1", "sales.csv", 2, "1_A_5,1,5")], "batch string, file_name string, line_no bigint, line string")
    totals = line_totals(parse_file(landed, "purchases.csv"), parse_file(landed, "sales.csv"))
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 2
