"""Store-level analyses: results per store, days without stock, and what to order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dbl

YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
#: Standard deviations of daily demand kept as safety stock; 1.65 covers about 95% of delivery times.
SAFETY_FACTOR = 1.65
PAIR = ["Store", "ProductId"]


def _units(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def store_performance(master: DataFrame, opening: DataFrame, closing: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue, cost of goods, margin, stock value, turnover and days of inventory per store.

    Sales count at a price above 0. A SKU costs its highest purchase price in the master, 0 without one; SKUs that the
    master lacks are ignored. Ratios with a zero denominator are NULL.
    """
    none = F.lit(0).cast("bigint")
    sold = sales.filter("SalesPrice > 0").select(
        *PAIR, _units("SalesQuantity").alias("_sold"), "SalesDollars", none.alias("_open"), none.alias("_close"))
    no_money = F.lit(None).cast("decimal(10,2)").alias("SalesDollars")
    begin = opening.select(*PAIR, none.alias("_sold"), no_money, _units("onHand").alias("_open"), none.alias("_close"))
    end = closing.select(*PAIR, none.alias("_sold"), no_money, none.alias("_open"), _units("onHand").alias("_close"))
    # Reduced to store and SKU before the join with the master, so that hot SKUs and stores cost nothing extra.
    pairs = sold.unionByName(begin).unionByName(end).groupBy(*PAIR).agg(
        F.sum("_sold").alias("_sold"), F.sum("SalesDollars").alias("_revenue"),
        F.sum("_open").alias("_open"), F.sum("_close").alias("_close"))
    cost = master.groupBy("ProductId").agg(F.coalesce(F.max("PurchasePrice"), F.lit(0)).cast("decimal(10,2)").alias("_cost"))

    def value(units: str):
        return F.sum(F.col(units) * F.col("_cost")).cast("decimal(20,2)")

    stores = pairs.join(cost, "ProductId").groupBy("Store").agg(
        F.sum("_sold").alias("UnitsSold"), F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("Revenue"),
        value("_sold").alias("COGS"), value("_open").alias("OpeningValue"), value("_close").alias("ClosingValue"))
    stock = dbl(F.col("OpeningValue") + F.col("ClosingValue")) / 2
    profit = (F.col("Revenue") - F.col("COGS")).cast("decimal(20,2)")
    return stores.select(
        "Store", "UnitsSold", "Revenue", "COGS", profit.alias("GrossProfit"),
        F.try_divide(dbl(profit) * 100, dbl("Revenue")).alias("GrossMarginPct"), "OpeningValue", "ClosingValue",
        F.try_divide(dbl("COGS"), stock).alias("InventoryTurnover"),
        F.try_divide(stock * 365, dbl("COGS")).alias("DaysOfInventory"))


def store_stockouts(opening: DataFrame, purchases: DataFrame, sales: DataFrame,
                    start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Days that ended without stock per store and SKU, in how many unbroken spells, and the longest one.

    Opening stock counts as a movement on the first day. A pair without opening stock is tracked from its first movement.
    """
    received = purchases.select(*PAIR, F.col("ReceivingDate").alias("_day"), _units("Quantity").alias("_net"))
    sold = sales.select(*PAIR, F.col("SalesDate").alias("_day"), (-_units("SalesQuantity")).alias("_net"))
    first = opening.select(*PAIR, F.lit(start).alias("_day"), _units("onHand").alias("_net"))
    # At most one row a day is left per pair, which bounds the windows below.
    days = (received.unionByName(sold).filter(F.col("_day").between(start, end)).unionByName(first)
            .groupBy(*PAIR, "_day").agg(F.sum("_net").alias("_net")))
    by_day = Window.partitionBy(*PAIR).orderBy("_day")
    after = F.lit(end + dt.timedelta(days=1))
    stock = days.select(
        *PAIR, "_day", "_net", F.date_diff(F.lead("_day", 1).over(by_day), "_day").alias("_next"),
        (F.sum("_net").over(by_day) <= 0).alias("_out"))
    spells = (stock.withColumn("_days", F.coalesce("_next", F.date_diff(after, "_day")))
              .withColumn("_begins", F.col("_out") & ~F.lag("_out", 1, False).over(by_day))
              .withColumn("_spell", F.sum(F.col("_begins").cast("int")).over(by_day))
              .groupBy(*PAIR, "_spell").agg(
                  F.sum("_days").alias("_days"), F.sum("_net").alias("_net"),
                  F.sum(F.when(F.col("_out"), F.col("_days")).otherwise(0)).alias("_empty"),
                  F.min(F.when(F.col("_out"), F.col("_day"))).alias("_first")))
    return spells.groupBy(*PAIR).agg(
        F.sum("_days").cast("int").alias("DaysTracked"), F.sum("_empty").cast("int").alias("StockoutDays"),
        F.max("_spell").cast("int").alias("Stockouts"), F.max("_empty").cast("int").alias("LongestStockout"),
        F.min("_first").alias("FirstStockout"), F.sum("_net").alias("ClosingStock"))


def replenishment_plan(closing: DataFrame, purchases: DataFrame, sales: DataFrame,
                       start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Reorder point per store and SKU against the stock at year end, and the units to order.

    The reorder point covers mean demand over the SKU's mean delivery time, plus safety stock. Days without sales count
    as demand of 0. A SKU without a usable delivery has no reorder point and no order.
    """
    n = (end - start).days + 1
    daily = (sales.filter(F.col("SalesDate").between(start, end)).groupBy(*PAIR, "SalesDate")
             .agg(F.sum("SalesQuantity").cast("decimal(18,0)").alias("_units")))
    demand = daily.groupBy(*PAIR).agg(
        F.sum("_units").cast("decimal(18,0)").alias("_sum"), F.sum(F.col("_units") * F.col("_units")).alias("_squares"))
    stock = closing.groupBy(*PAIR).agg(F.sum("onHand").alias("_stock"))
    lead = (purchases.filter("ReceivingDate >= PODate").groupBy("ProductId")
            .agg(F.avg(F.date_diff("ReceivingDate", "PODate")).alias("LeadDays")))
    # Whole numbers up to the root, so that steady demand deviates by exactly 0.
    spread = F.sqrt(dbl(F.col("_squares") * n - F.col("_sum") * F.col("_sum"))) / n
    plan = demand.join(stock, PAIR, "full").join(lead, "ProductId", "left").select(
        *PAIR, F.coalesce(dbl("_sum") / n, F.lit(0.0)).alias("DailyDemand"),
        F.coalesce(spread, F.lit(0.0)).alias("DemandStdDev"), "LeadDays", _units("_stock").alias("StockOnHand"))
    point = F.col("DailyDemand") * F.col("LeadDays") + SAFETY_FACTOR * F.col("DemandStdDev") * F.sqrt("LeadDays")
    short = F.ceil(F.col("ReorderPoint") - F.col("StockOnHand"))
    return plan.withColumn("ReorderPoint", point).select(
        *PAIR, "DailyDemand", "DemandStdDev", "LeadDays", "ReorderPoint", "StockOnHand",
        F.when(short > 0, short).when(short <= 0, 0).cast("bigint").alias("OrderUnits"))


def stock_transfer_plan(plan: DataFrame) -> DataFrame:
    """Which store sends how many units of a SKU to which, so that surplus covers shortages before anything is ordered.

    ``plan`` is the replenishment plan. Per SKU, surplus units stand in one line, largest surplus first, and needed units in
    another, and each unit goes to its counterpart. Both lines are cut where a store begins in either of them, which gives
    one row per pair of stores and no pair that moves nothing.
    """
    point = F.greatest(F.col("ReorderPoint"), F.lit(0.0))
    known = plan.filter("ReorderPoint is not null").select(
        *PAIR, F.floor(F.col("StockOnHand") - point).cast("bigint").alias("_surplus"), F.col("OrderUnits").alias("_need"))
    sides = []
    for units, store in (("_surplus", "FromStore"), ("_need", "ToStore")):
        line = Window.partitionBy("ProductId").orderBy(F.desc(units), "Store").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sides.append(known.filter(F.col(units) > 0).select("ProductId", F.sum(units).over(line).alias("_end"), F.col("Store").alias(store)))
    cuts = sides[0].unionByName(sides[1], allowMissingColumns=True)
    line = Window.partitionBy("ProductId").orderBy("_end", "FromStore", "ToStore")
    rest = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moved = cuts.select(
        "ProductId", F.first("FromStore", ignorenulls=True).over(rest).alias("FromStore"),
        F.first("ToStore", ignorenulls=True).over(rest).alias("ToStore"),
        (F.col("_end") - F.coalesce(F.lag("_end").over(line), F.lit(0))).cast("bigint").alias("Units"))
    return moved.filter("Units > 0 and FromStore is not null and ToStore is not null")
