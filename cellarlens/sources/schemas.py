"""Typed schemas of the six raw retail tables and the two derived tables.

Column names keep the source system's spelling; fields of delivered CSV files
bind to these columns by position, in the order listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR, _LONG, _INT, _DATE, _DBL = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.DoubleType()
_MONEY = T.DecimalType(10, 2)
_TOTAL = T.DecimalType(20, 2)

_COLUMNS = {
    "begin_inventory": [
        ("InventoryId", _STR), ("Store", _LONG), ("City", _STR), ("ProductId", _LONG),
        ("Description", _STR), ("Size", _STR), ("onHand", _INT), ("Price", _MONEY),
        ("startDate", _DATE)],
    "end_inventory": [
        ("InventoryId", _STR), ("Store", _LONG), ("City", _STR), ("ProductId", _LONG),
        ("Description", _STR), ("Size", _STR), ("onHand", _INT), ("Price", _MONEY),
        ("endDate", _DATE)],
    "purchase_prices": [
        ("ProductId", _LONG), ("Description", _STR), ("Price", _MONEY), ("Size", _STR),
        ("Volume", _INT), ("Classification", _INT), ("PurchasePrice", _MONEY),
        ("VendorNumber", _LONG), ("VendorName", _STR)],
    "vendor_invoice": [
        ("VendorNumber", _LONG), ("VendorName", _STR), ("InvoiceDate", _DATE), ("PONumber", _LONG),
        ("PODate", _DATE), ("PayDate", _DATE), ("Quantity", _INT), ("Dollars", _MONEY),
        ("Freight", _MONEY), ("Approval", _STR)],
    "purchases": [
        ("InventoryId", _STR), ("Store", _LONG), ("ProductId", _LONG), ("Description", _STR),
        ("Size", _STR), ("VendorNumber", _LONG), ("VendorName", _STR), ("PONumber", _LONG),
        ("PODate", _DATE), ("ReceivingDate", _DATE), ("InvoiceDate", _DATE), ("PayDate", _DATE),
        ("PurchasePrice", _MONEY), ("Quantity", _INT), ("Dollars", _MONEY),
        ("Classification", _INT)],
    "store_sales": [
        ("InventoryId", _STR), ("Store", _LONG), ("ProductId", _LONG), ("Description", _STR),
        ("Size", _STR), ("SalesQuantity", _INT), ("SalesDollars", _MONEY), ("SalesPrice", _MONEY),
        ("SalesDate", _DATE), ("Volume", _INT), ("Classification", _INT), ("ExciseTax", _MONEY),
        ("VendorNo", _LONG), ("VendorName", _STR)],
}

_DERIVED = {
    "product_summary": [
        ("ProductId", _LONG), ("Description", _STR), ("VendorNumber", _LONG), ("VendorName", _STR),
        ("Volume_ml", _INT), ("ActualPrice", _MONEY), ("PurchasePrice", _MONEY),
        ("TotalQuantityPurchased", _LONG), ("TotalPurchaseDollars", _TOTAL),
        ("SalesPrice", _MONEY), ("TotalQuantitySold", _LONG), ("TotalSalesDollars", _TOTAL),
        ("GrossProfit", _TOTAL), ("GrossProfitMargin", _DBL)],
    "product_monthly_inventory": [
        ("ProductId", _LONG), ("month_startdate", _DATE), ("OpeningStock", _LONG),
        ("PurchaseQuantity", _LONG), ("SalesQuantity", _LONG), ("ClosingStock", _LONG)],
}

RAW_TABLES = tuple(_COLUMNS)
DERIVED_TABLES = tuple(_DERIVED)

# Delivered CSV file name for each raw table (the sales file loads into store_sales).
LANDING_FILES = {
    "sales.csv": "store_sales",
    "purchases.csv": "purchases",
    "begin_inventory.csv": "begin_inventory",
    "end_inventory.csv": "end_inventory",
    "purchase_prices.csv": "purchase_prices",
    "vendor_invoice.csv": "vendor_invoice",
}


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def raw_schema(table: str) -> T.StructType:
    """The StructType of a raw table; raises KeyError for an unknown table."""
    return _struct(_COLUMNS[table])


def derived_schema(table: str) -> T.StructType:
    return _struct(_DERIVED[table])
