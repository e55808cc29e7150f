"""Small table builders shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from cellarlens.sources.schemas import raw_schema


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_table(spark, folder: Path, table: str, rows: list[dict]) -> None:
    """Write rows (missing columns NULL) as the Parquet raw table ``table`` under ``folder``."""
    schema = raw_schema(table)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{table}.parquet"))


def golden_tables(spark, folder: Path) -> Path:
    """A four-SKU retail year small enough to check by hand."""
    master = [
        dict(ProductId=1, Description="Alpha Gin", VendorNumber=10, VendorName="North", Volume=750,
             Price=money(15), PurchasePrice=money(10)),
        dict(ProductId=2, Description="Beta Rum", VendorNumber=10, VendorName="North", Volume=1750,
             Price=money(30), PurchasePrice=money(20)),
        dict(ProductId=3, Description="Gamma Wine", VendorNumber=20, VendorName="South", Volume=None,
             Price=money(8), PurchasePrice=money(5)),
        dict(ProductId=4, Description="Delta Ale", VendorNumber=20, VendorName="South", Volume=375,
             Price=money(6), PurchasePrice=money(4)),
    ]
    opening = [
        dict(InventoryId="1_A_1", Store=1, ProductId=1, onHand=6, startDate=d("2024-01-01")),
        dict(InventoryId="2_B_1", Store=2, ProductId=1, onHand=4, startDate=d("2024-01-01")),
        dict(InventoryId="1_A_3", Store=1, ProductId=3, onHand=20, startDate=d("2024-01-01")),
        dict(InventoryId="1_A_4", Store=1, ProductId=4, onHand=8, startDate=d("2024-01-01")),
    ]
    bought = [(1, "2024-01-10", 50, 10, 500, 100), (1, "2024-02-05", 5, 0, 0, 101),
              (2, "2024-02-05", 46, 20, 920, 101), (3, "2024-03-01", 10, 5, 50, 102),
              (4, "2025-01-02", 12, 4, 48, 103)]
    purchases = [dict(InventoryId=f"1_A_{p}", Store=1, ProductId=p, VendorNumber=10 if p < 3 else 20,
                      PONumber=po, PODate=d(day), ReceivingDate=d(day), PurchasePrice=money(price),
                      Quantity=q, Dollars=money(dollars)) for p, day, q, price, dollars, po in bought]
    sold = [(1, "2024-01-15", 20, 15, 300), (1, "2024-09-20", 10, 12, 120), (1, "2024-09-21", 2, 0, 0),
            (2, "2024-12-31", 6, 30, 180), (3, "2024-08-08", 8, 4, 32)]
    sales = [dict(InventoryId=f"1_A_{p}", Store=1, ProductId=p, SalesQuantity=q, SalesDollars=money(dollars),
                  SalesPrice=money(price), SalesDate=d(day), VendorNo=10 if p < 3 else 20)
             for p, day, q, price, dollars in sold]
    write_table(spark, folder, "purchase_prices", master)
    write_table(spark, folder, "begin_inventory", opening)
    write_table(spark, folder, "end_inventory", [])
    write_table(spark, folder, "purchases", purchases)
    write_table(spark, folder, "vendor_invoice", [])
    write_table(spark, folder, "store_sales", sales)
    return folder
