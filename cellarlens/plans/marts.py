"""The two derived tables: per-SKU yearly summary and SKU-by-month stock ledger.

Facts are reduced to SKU (or SKU x month) grain before any join, so a SKU
that carries a large share of all sales lines costs nothing extra: partial
aggregation collapses it on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dbl, r2, strip_ws
from ..sources.sinks import overwrite_table

SUMMARY_COLUMNS = [
    "ProductId", "Description", "VendorNumber", "VendorName", "Volume_ml", "ActualPrice",
    "PurchasePrice", "TotalQuantityPurchased", "TotalPurchaseDollars", "SalesPrice",
    "TotalQuantitySold", "TotalSalesDollars", "GrossProfit", "GrossProfitMargin",
]
LEDGER_COLUMNS = ["ProductId", "month_startdate", "OpeningStock", "PurchaseQuantity",
                  "SalesQuantity", "ClosingStock"]

DEFAULT_PERIOD_START = dt.date(2024, 1, 1)
DEFAULT_PERIOD_MONTHS = 12


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Units and dollars bought per SKU over priced lines (price > 0; NULL price excluded)."""
    return (purchases.filter(F.col("PurchasePrice") > 0)
            .groupBy("ProductId")
            .agg(F.sum("Quantity").alias("TotalQuantityPurchased"),
                 F.sum("Dollars").alias("TotalPurchaseDollars")))


def sales_totals(sales: DataFrame) -> DataFrame:
    """Units and dollars sold per SKU over priced lines, with the unit-weighted average price.

    ``SalesPrice = sum(qty * price) / sum(qty)`` in decimals, rounded half away
    from zero to cents; NULL when the units sum to zero.
    """
    return (sales.filter(F.col("SalesPrice") > 0)
            .groupBy("ProductId")
            .agg(F.count(F.lit(1)).alias("LineCount"),
                 F.sum("SalesQuantity").alias("TotalQuantitySold"),
                 F.sum("SalesDollars").alias("TotalSalesDollars"),
                 F.round(F.try_divide(F.sum(F.col("SalesQuantity") * F.col("SalesPrice")),
                                      F.sum("SalesQuantity")), 2)
                 .cast("decimal(10,2)").alias("SalesPrice")))


def opening_stock(begin_inventory: DataFrame) -> DataFrame:
    """Opening units per SKU summed over stores; NULL when no store row has a count."""
    return begin_inventory.groupBy("ProductId").agg(F.sum("onHand").alias("OpeningStock"))


def product_summary(master: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per master row whose SKU was both bought and sold at a price.

    A repeated master row repeats its summary row; lines of SKUs missing from
    the master are ignored. Profit uses the master unit cost times units sold.
    """
    return summary_rows(master, purchase_totals(purchases).join(sales_totals(sales).drop("LineCount"), "ProductId"))


def summary_rows(master: DataFrame, totals: DataFrame) -> DataFrame:
    """The SKU summary from the yearly totals of the SKUs that were both bought and sold at a price."""
    m = master.select(
        "ProductId", "Description", "VendorNumber", "VendorName",
        F.col("Volume").alias("Volume_ml"), F.col("Price").alias("ActualPrice"), "PurchasePrice")
    joined = m.join(totals, "ProductId", "inner")
    zero_money = F.lit(0).cast("decimal(10,2)")
    zero_total = F.lit(0).cast("decimal(20,2)")
    filled = joined.select(
        "ProductId",
        strip_ws("Description").alias("Description"),
        "VendorNumber",
        strip_ws("VendorName").alias("VendorName"),
        F.coalesce("Volume_ml", F.lit(0)).cast("int").alias("Volume_ml"),
        F.coalesce("ActualPrice", zero_money).alias("ActualPrice"),
        F.coalesce("PurchasePrice", zero_money).alias("PurchasePrice"),
        F.coalesce("TotalQuantityPurchased", F.lit(0)).cast("bigint").alias("TotalQuantityPurchased"),
        F.coalesce("TotalPurchaseDollars", zero_total).cast("decimal(20,2)").alias("TotalPurchaseDollars"),
        F.coalesce("SalesPrice", zero_money).alias("SalesPrice"),
        F.coalesce("TotalQuantitySold", F.lit(0)).cast("bigint").alias("TotalQuantitySold"),
        F.coalesce("TotalSalesDollars", zero_total).cast("decimal(20,2)").alias("TotalSalesDollars"),
    )
    gp = (F.col("TotalSalesDollars") - F.col("PurchasePrice") * F.col("TotalQuantitySold")).cast("decimal(20,2)")
    with_gp = filled.withColumn("GrossProfit", gp)
    margin = F.when(F.col("TotalSalesDollars") != 0,
                    dbl("GrossProfit") * F.lit(100.0) / dbl("TotalSalesDollars")).otherwise(F.lit(0.0))
    return with_gp.withColumn("GrossProfitMargin", r2(margin)).select(*SUMMARY_COLUMNS)


def month_calendar(spark, start: dt.date = DEFAULT_PERIOD_START,
                   months: int = DEFAULT_PERIOD_MONTHS) -> DataFrame:
    """First day of each month of the period, one row per month."""
    first = F.lit(start)
    return spark.range(1).select(F.explode(F.sequence(
        first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month_startdate"))


def _period_index(date_col: str, start: dt.date, months: int):
    first = F.lit(start)
    in_period = (F.col(date_col) >= first) & (F.col(date_col) < F.add_months(first, months))
    idx = F.months_between(F.trunc(F.col(date_col), "month"), first).cast("int")
    return in_period, idx


def monthly_inventory_ledger(master: DataFrame, begin_inventory: DataFrame, purchases: DataFrame,
                             sales: DataFrame, start: dt.date = DEFAULT_PERIOD_START,
                             months: int = DEFAULT_PERIOD_MONTHS) -> DataFrame:
    """Opening stock, units received, units sold and closing stock per master SKU and month.

    Receipts count in the month of ``ReceivingDate``, sales in the month of
    ``SalesDate``, at any price; lines outside the period or with a NULL date
    are ignored. Stock is NULL all period for a SKU without opening stock.

    Plan: both fact tables are reduced in one aggregation keyed by SKU alone,
    with one conditional sum per month. Its output is hash-partitioned by
    SKU, so the joins with the SKU list and opening stock and the running-sum
    window reuse that partitioning instead of shuffling again.
    """
    p_in, p_idx = _period_index("ReceivingDate", start, months)
    s_in, s_idx = _period_index("SalesDate", start, months)
    moves = (purchases.filter(p_in)
             .select("ProductId", p_idx.alias("_m"), F.col("Quantity").cast("bigint").alias("_in"),
                     F.lit(0).cast("bigint").alias("_out"))
             .unionByName(
                 sales.filter(s_in)
                 .select("ProductId", s_idx.alias("_m"), F.lit(0).cast("bigint").alias("_in"),
                         F.col("SalesQuantity").cast("bigint").alias("_out"))))
    return ledger_rows(master, begin_inventory, moves.groupBy("ProductId").agg(*_month_sums(months)), start, months)


def _month_sums(months: int) -> list:
    return [F.sum(F.when(F.col("_m") == i, F.col(f"_{way}"))).alias(f"_{way}{i}") for way in ("in", "out") for i in range(months)]


def sku_movements(purchases: DataFrame, sales: DataFrame, start: dt.date = DEFAULT_PERIOD_START,
                  months: int = DEFAULT_PERIOD_MONTHS) -> DataFrame:
    """Yearly priced totals and monthly units per SKU, for jobs that need both derived tables: each fact table is read once."""
    p_in, p_idx = _period_index("ReceivingDate", start, months)
    s_in, s_idx = _period_index("SalesDate", start, months)
    bought, sold = F.col("PurchasePrice") > 0, F.col("SalesPrice") > 0
    lines = (purchases.select("ProductId", F.when(p_in, p_idx).alias("_m"), F.col("Quantity").cast("bigint").alias("_in"),
                              F.when(bought, 1).alias("_buy"), F.when(bought, F.col("Quantity")).alias("_units_bought"),
                              F.when(bought, F.col("Dollars")).alias("_spent"))
             .unionByName(
                 sales.select("ProductId", F.when(s_in, s_idx).alias("_m"), F.col("SalesQuantity").cast("bigint").alias("_out"),
                              F.when(sold, 1).alias("_sell"), F.when(sold, F.col("SalesQuantity")).alias("_units_sold"),
                              F.when(sold, F.col("SalesDollars")).alias("_earned"),
                              F.when(sold, F.col("SalesQuantity") * F.col("SalesPrice")).alias("_worth")),
                 allowMissingColumns=True))
    return lines.groupBy("ProductId").agg(
        F.count("_buy").alias("_buys"), F.count("_sell").alias("_sells"),
        F.sum("_units_bought").alias("TotalQuantityPurchased"), F.sum("_spent").alias("TotalPurchaseDollars"),
        F.sum("_units_sold").alias("TotalQuantitySold"), F.sum("_earned").alias("TotalSalesDollars"),
        F.round(F.try_divide(F.sum("_worth"), F.sum("_units_sold")), 2).cast("decimal(10,2)").alias("SalesPrice"),
        *_month_sums(months))


def traded(movements: DataFrame) -> DataFrame:
    """Yearly totals of the SKUs that were both bought and sold at a price."""
    return movements.filter("_buys > 0 and _sells > 0").select(
        "ProductId", "TotalQuantityPurchased", "TotalPurchaseDollars", "TotalQuantitySold", "TotalSalesDollars", "SalesPrice")


def ledger_rows(master: DataFrame, begin_inventory: DataFrame, per_sku: DataFrame, start: dt.date, months: int) -> DataFrame:
    """The monthly ledger from units received (``_in0`` and on) and sold (``_out0`` and on) per SKU."""
    skus = master.select("ProductId").distinct()
    wide = (skus.join(per_sku, "ProductId", "left")
            .join(opening_stock(begin_inventory), "ProductId", "left"))
    month_rows = F.array(*[
        F.struct(F.lit(i).alias("_m"),
                 F.coalesce(F.col(f"_in{i}"), F.lit(0)).cast("bigint").alias("PurchaseQuantity"),
                 F.coalesce(F.col(f"_out{i}"), F.lit(0)).cast("bigint").alias("SalesQuantity"))
        for i in range(months)])
    long = wide.select("ProductId", F.col("OpeningStock").alias("_initial"), F.inline(month_rows))
    w = (Window.partitionBy("ProductId").orderBy("_m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    net = F.col("PurchaseQuantity") - F.col("SalesQuantity")
    closing = F.col("_initial") + F.sum(net).over(w)
    return (long.withColumn("ClosingStock", closing.cast("bigint"))
            .select("ProductId",
                    F.add_months(F.lit(start), F.col("_m")).alias("month_startdate"),
                    (F.col("ClosingStock") - net).cast("bigint").alias("OpeningStock"),
                    "PurchaseQuantity", "SalesQuantity", "ClosingStock"))


def monthly_valuation(ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Value each ledger month of each summarised SKU at its unit cost and average price.

    Inner join on SKU: SKUs absent from the summary drop out and a SKU with
    several summary rows repeats its months. NULL stock counts as 0.
    """
    s = summary.select("ProductId", "PurchasePrice", "SalesPrice")
    v = ledger.join(s, "ProductId", "inner")
    opening = F.coalesce("OpeningStock", F.lit(0)).cast("bigint")
    closing = F.coalesce("ClosingStock", F.lit(0)).cast("bigint")
    v = v.select("ProductId", "month_startdate", opening.alias("OpeningStock"), "PurchaseQuantity",
                 "SalesQuantity", closing.alias("ClosingStock"), "PurchasePrice", "SalesPrice")
    pp, sp = dbl("PurchasePrice"), dbl("SalesPrice")
    cogs = dbl("SalesQuantity") * pp
    aiv = dbl(F.col("OpeningStock") + F.col("ClosingStock")) * pp / F.lit(2.0)
    revenue = sp * dbl("SalesQuantity")
    v = v.withColumns({"COGS": cogs, "AvgInventoryValue": aiv, "Revenue": revenue})
    return v.withColumns({
        "Turnover": F.when(F.col("AvgInventoryValue") != 0,
                           F.col("COGS") / F.col("AvgInventoryValue")).otherwise(F.lit(0.0)),
        "GrossProfit": F.col("Revenue") - F.col("COGS"),
    })


def refresh_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Validate, overwrite and read back one derived table."""
    overwrite_table(df, path, name)
    return df.sparkSession.read.parquet(path)


def refresh_derived_tables(summary: DataFrame, ledger: DataFrame, target_dir: str) -> DataFrame:
    """Write both derived tables under ``target_dir`` and report the rows written.

    Each result is checked for rows before its table is replaced, so an empty
    result fails the run and leaves that table's earlier contents in place.
    Writes are full overwrites: a rerun, also after an interrupted run,
    leaves the same two tables.
    """
    spark = summary.sparkSession
    results = []
    for name, df in (("product_summary", summary), ("product_monthly_inventory", ledger)):
        rows = overwrite_table(df, f"{target_dir.rstrip('/')}/{name}", name)
        results.append((name, rows))
    return spark.createDataFrame(results, "table_name string, rows_written bigint")
