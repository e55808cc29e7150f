"""Inventory health: valuation KPIs, monthly trend, unsold streaks, dead stock,
GMROI and velocity classes, inventory concentration (Lorenz, Gini) and volatility.

Most per-SKU figures come from one aggregation of the monthly valuation
keyed by SKU (``sku_year_stats``); partial aggregation keeps it cheap however
the rows are spread.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (dbl, decimal_total, right_closed_bins, round_even, stable_mean,
                                     stable_sum)
from ..functions.formatting import count_label, fixed_label, magnitude_label
from ..operators.ranking import ordered_positions
from ..operators.shares import complete_labels, metrics_long

ROI_LABELS = ["High Return", "Moderate Return", "Low Return", "Negative Return"]
VELOCITY_EDGES = [0, 30, 500, float("inf")]
VELOCITY_LABELS = ["Slow Movers", "Medium Movers", "Fast Movers"]
TREND_METRICS = ["TotalPurchaseQty", "TotalSalesQty", "TotalRevenue", "AvgInventoryValue",
                 "InventoryTurnover", "DOI", "StockToSales", "InactiveInvPct"]
# A month is unsold when the SKU opens with more than this many units and sells at most this many.
UNSOLD_STOCK_ABOVE = 5
UNSOLD_SALES_AT_MOST = 5
DEAD_STOCK_MIN_MONTHS = 4


def _month(start: dt.date, offset: int) -> F.Column:
    return F.add_months(F.lit(start), offset)


def sku_year_stats(valuation: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Per SKU over the period: unsold streak, boundary stock values and yearly sums."""
    first, last = _month(start, 0), _month(start, months - 1)
    m = F.col("month_startdate")
    unsold = (F.col("OpeningStock") > UNSOLD_STOCK_ABOVE) & (F.col("SalesQuantity") <= UNSOLD_SALES_AT_MOST)
    pp = dbl("PurchasePrice")
    agg = valuation.groupBy("ProductId").agg(
        F.max(F.when(~unsold, m)).alias("_last_active"),
        F.sum(F.when(m == first, F.col("OpeningStock"))).alias("JanOpening"),
        stable_sum(F.when(m == first, dbl("OpeningStock") * pp)).alias("JanOpeningValue"),
        stable_sum(F.when(m == last, dbl("ClosingStock") * pp)).alias("DecClosingValue"),
        F.max(F.when(m == last, F.col("ClosingStock"))).alias("DecClosingStock"),
        F.max(F.when(m == last, F.col("PurchasePrice"))).alias("DecPurchasePrice"),
        stable_sum(F.when(m == last, F.col("AvgInventoryValue"))).alias("DecAvgInventoryValue"),
        F.sum("SalesQuantity").alias("TotalSalesQty"),
        F.sum("PurchaseQuantity").alias("TotalPurchaseQty"),
        stable_sum("COGS").alias("COGS"),
        stable_sum("Revenue").alias("TotalRevenue"),
        stable_sum("GrossProfit").alias("GrossProfit"),
        stable_sum("AvgInventoryValue").alias("SumAvgInventoryValue"),
        stable_mean("AvgInventoryValue").alias("AvgInventoryValue"))
    streak = F.months_between(last, F.coalesce(F.col("_last_active"), _month(start, -1))).cast("int")
    return agg.withColumn("UnsoldMonths", streak).drop("_last_active")


def unsold_streak(stats: DataFrame) -> DataFrame:
    return stats.select("ProductId", "UnsoldMonths")


def dead_stock_skus(stats: DataFrame, min_months: int = DEAD_STOCK_MIN_MONTHS) -> DataFrame:
    """SKUs unsold for at least ``min_months`` straight months at period end, with December stock."""
    return stats.filter(F.col("UnsoldMonths") >= min_months).select(
        "ProductId", "UnsoldMonths", F.col("DecClosingStock").alias("ClosingStock"),
        F.col("DecPurchasePrice").alias("PurchasePrice"),
        F.col("DecAvgInventoryValue").alias("AvgInventoryValue"))


def inventory_kpis(stats: DataFrame, summary: DataFrame, months: int,
                   min_dead_months: int = DEAD_STOCK_MIN_MONTHS) -> DataFrame:
    """Revenue, COGS, sell-through, turnover, days of inventory, dead-stock share, mean inventory.

    Turnover, days and dead stock use the two-point average of opening and
    closing stock value; the mean inventory value is the mean of the monthly totals.
    """
    revenue = summary.agg(decimal_total("TotalSalesDollars")).scalar()
    g = stats.agg(
        stable_sum("COGS").alias("COGS"),
        F.sum("TotalSalesQty").alias("_sold"), F.sum("TotalPurchaseQty").alias("_bought"),
        F.sum("JanOpening").alias("_jan"),
        ((stable_sum("JanOpeningValue") + stable_sum("DecClosingValue")) / 2).alias("B"),
        stable_sum(F.when(F.col("UnsoldMonths") >= min_dead_months, F.col("DecAvgInventoryValue"))).alias("_dead"),
        stable_sum("SumAvgInventoryValue").alias("_aiv"))
    return g.select(
        revenue.alias("Revenue"),
        "COGS",
        F.try_divide(dbl("_sold") * 100, dbl(F.col("_jan") + F.col("_bought"))).alias("SellThroughPct"),
        F.col("B").alias("TwoPointAvgInventoryValue"),
        round_even(F.try_divide(F.col("COGS"), F.col("B")), 1).alias("InventoryTurnover"),
        F.try_divide(F.col("B") * 365, F.col("COGS")).cast("bigint").alias("DaysOfInventory"),
        F.try_divide(F.coalesce(F.col("_dead"), F.lit(0.0)) * 100, F.col("B")).alias("DeadStockPct"),
        (F.col("_aiv") / F.lit(float(months))).alias("MeanInventoryValue"))


def monthly_inventory_trend(valuation: DataFrame) -> DataFrame:
    """Per month: units, revenue, inventory value, turnover, days of inventory, stock-to-sales, inactive share."""
    stocked = F.col("OpeningStock") > 0
    t = valuation.groupBy("month_startdate").agg(
        F.sum("PurchaseQuantity").alias("TotalPurchaseQty"),
        F.sum("SalesQuantity").alias("TotalSalesQty"),
        stable_sum("Revenue").alias("TotalRevenue"),
        stable_sum("AvgInventoryValue").alias("AvgInventoryValue"),
        stable_sum("COGS").alias("_cogs"),
        stable_sum(dbl("SalesQuantity") * dbl("SalesPrice")).alias("_sales_value"),
        F.countDistinct(F.when(stocked & (F.col("SalesQuantity") == 0), F.col("ProductId"))).alias("_idle"),
        F.countDistinct(F.when(stocked, F.col("ProductId"))).alias("_stocked"))
    return t.select(
        "month_startdate", F.col("TotalPurchaseQty").cast("bigint"), F.col("TotalSalesQty").cast("bigint"),
        "TotalRevenue", "AvgInventoryValue",
        F.try_divide(F.col("_cogs"), F.col("AvgInventoryValue")).alias("InventoryTurnover"),
        F.try_divide(F.col("AvgInventoryValue") * 30, F.col("_cogs")).alias("DOI"),
        F.try_divide(F.col("AvgInventoryValue"), F.col("_sales_value")).alias("StockToSales"),
        F.try_divide(dbl("_idle") * 100, dbl("_stocked")).alias("InactiveInvPct"),
        F.date_format("month_startdate", "MMM").alias("MonthName"))


def monthly_trend_long(trend: DataFrame) -> DataFrame:
    """The monthly trend as one row per month and metric."""
    return metrics_long(trend, ["month_startdate", "MonthName"], TREND_METRICS).select(
        "month_startdate", "MonthName", "Metric", "Value")


def gmroi_category(g: F.Column) -> F.Column:
    return (F.when(g >= 3, "High Return").when(g >= 1, "Moderate Return")
            .when(g >= 0, "Low Return").when(g < 0, "Negative Return").otherwise("Unknown"))


def gmroi_expr() -> F.Column:
    """Summed gross profit over mean inventory value; 0 when the mean is 0."""
    return F.when(F.col("AvgInventoryValue") != 0,
                  F.col("GrossProfit") / F.col("AvgInventoryValue")).otherwise(F.lit(0.0))


def product_gmroi(stats: DataFrame) -> DataFrame:
    """Gross margin return on inventory per SKU and its return class (0 without inventory)."""
    return stats.select("ProductId", "GrossProfit", "AvgInventoryValue", gmroi_expr().alias("GMROI"),
                        gmroi_category(gmroi_expr()).alias("ROI_Category"))


def gmroi_capital_allocation(gmroi: DataFrame) -> DataFrame:
    """Inventory value and its percent share per GMROI class, all four classes in order."""
    total = gmroi.agg(stable_sum("AvgInventoryValue")).scalar()
    agg = gmroi.groupBy("ROI_Category").agg(stable_sum("AvgInventoryValue").alias("InventoryValue"))
    out = complete_labels(agg, ROI_LABELS, "ROI_Category", "LabelOrder")
    return out.select("ROI_Category", "LabelOrder", "InventoryValue",
                      F.try_divide(F.col("InventoryValue") * 100, total).alias("CapitalPct"))


def product_velocity(stats: DataFrame, months: int) -> DataFrame:
    """Units sold per month of the period and the mover class of each SKU."""
    vel = dbl("TotalSalesQty") / F.lit(float(months))
    return stats.select(
        "ProductId", F.col("TotalSalesQty").cast("bigint"), "TotalRevenue", "AvgInventoryValue",
        vel.alias("SalesVelocity"),
        right_closed_bins(vel, VELOCITY_EDGES, VELOCITY_LABELS).alias("VelocitySegment"))


def velocity_class_shares(velocity: DataFrame) -> DataFrame:
    """SKU count, revenue and inventory value per mover class with percent shares, by revenue."""
    v = velocity.filter(F.col("VelocitySegment").isNotNull())
    agg = v.groupBy("VelocitySegment").agg(
        F.count(F.lit(1)).alias("ProductCount"), stable_sum("TotalRevenue").alias("Revenue"),
        stable_sum("AvgInventoryValue").alias("InventoryValue"))
    tot = agg.agg(F.struct(decimal_total("ProductCount").alias("n"), stable_sum("Revenue").alias("r"),
                           stable_sum("InventoryValue").alias("v")).alias("t")).scalar()
    out = agg.select(
        "VelocitySegment", F.col("ProductCount").cast("bigint"), "Revenue", "InventoryValue",
        F.try_divide(dbl("ProductCount") * 100, tot["n"]).alias("ProductShare"),
        F.try_divide(F.col("Revenue") * 100, tot["r"]).alias("RevenueShare"),
        F.try_divide(F.col("InventoryValue") * 100, tot["v"]).alias("InventoryShare"))
    # At most one row per mover class, so this ranking window is tiny.
    rank_w = Window.partitionBy(F.lit(1)).orderBy(F.col("Revenue").desc_nulls_last(),
                                                  F.col("VelocitySegment").asc())
    return out.withColumn("RevenueRank", F.row_number().over(rank_w).cast("int"))


def inventory_volatility(trend: DataFrame) -> DataFrame:
    """Three-month rolling sample deviation of inventory value and its CV against the current month.

    The trend has one row per month of the period, so this window is tiny.
    """
    w = Window.partitionBy(F.lit(1)).orderBy("month_startdate").rowsBetween(-2, 0)
    t = trend.select("month_startdate", "AvgInventoryValue",
                     F.stddev_samp("AvgInventoryValue").over(w).alias("RollingStd"),
                     F.count(F.lit(1)).over(w).alias("_k"))
    return t.filter(F.col("_k") == 3).select(
        "month_startdate", "AvgInventoryValue", "RollingStd",
        F.try_divide(F.col("RollingStd"), F.col("AvgInventoryValue")).alias("CV"))


def inventory_lorenz_curve(valuation: DataFrame) -> DataFrame:
    """Lorenz curve of inventory value across SKUs that sold, ascending, ties by SKU."""
    per_sku = (valuation.filter(F.col("SalesQuantity") > 0)
               .groupBy("ProductId").agg(stable_sum("AvgInventoryValue").alias("InventoryValue"))
               .filter(F.col("InventoryValue") > 0))
    total = per_sku.agg(stable_sum("InventoryValue")).scalar()
    ranked = ordered_positions(per_sku, "InventoryValue", tiebreak=["ProductId"],
                               running=["InventoryValue"])
    return ranked.select(
        "ProductId", "InventoryValue", F.col("_pos").cast("bigint").alias("Rank"),
        (dbl("_pos") / dbl("_n")).alias("RankShare"),
        (F.col("cum_InventoryValue") / total).alias("CumValueShare"))


def inventory_gini(lorenz: DataFrame) -> DataFrame:
    """Gini coefficient of the Lorenz curve, rounded half to even to three places."""
    g = lorenz.agg(F.count(F.lit(1)).alias("n"),
                   stable_sum(dbl("Rank") * F.col("InventoryValue")).alias("_rx"),
                   stable_sum("InventoryValue").alias("_x"))
    n = dbl("n")
    gini = F.when(F.col("n") > 0, F.lit(2.0) * F.col("_rx") / (n * F.col("_x")) - (n + 1) / n)
    return g.select(round_even(gini, 3).alias("Gini"), F.col("n").cast("bigint").alias("SkuCount"))


def inventory_top_share(lorenz: DataFrame, p: float = 0.8) -> DataFrame:
    """Percent of inventory value held above the ``p`` rank share of the Lorenz curve."""
    return lorenz.agg(
        ((F.lit(1.0) - F.min(F.when(F.col("RankShare") >= p, F.col("CumValueShare")))) * 100)
        .alias("TopSharePct"))


def sku_health_scorecard(stats: DataFrame, months: int,
                         min_dead_months: int = DEAD_STOCK_MIN_MONTHS) -> DataFrame:
    """One row per valued SKU: unsold streak, dead-stock flag, GMROI class and mover class."""
    vel = dbl("TotalSalesQty") / F.lit(float(months))
    return stats.select(
        "ProductId", "UnsoldMonths", (F.col("UnsoldMonths") >= min_dead_months).alias("DeadStock"),
        gmroi_expr().alias("GMROI"), gmroi_category(gmroi_expr()).alias("ROI_Category"),
        vel.alias("SalesVelocity"),
        right_closed_bins(vel, VELOCITY_EDGES, VELOCITY_LABELS).alias("VelocitySegment"),
        "AvgInventoryValue")


def count_reconciliation(ledger: DataFrame, counted: DataFrame, master: DataFrame) -> DataFrame:
    """Closing stock of the ledger's last month against the year-end count over all stores, per SKU.

    A shortage is negative; a gap is NULL where either side is. SKUs of the master and of the count are listed.
    """
    last = ledger.groupBy("ProductId").agg(F.max_by("ClosingStock", "month_startdate").cast("bigint").alias("BookStock"))
    shelf = counted.groupBy("ProductId").agg(F.sum("onHand").alias("CountedStock"))
    costs = master.groupBy("ProductId").agg(F.max("PurchasePrice").cast("decimal(10,2)").alias("UnitCost"))
    gap = F.col("CountedStock") - F.col("BookStock")
    return (costs.join(shelf, "ProductId", "full").join(last, "ProductId", "left")
            .select("ProductId", "BookStock", "CountedStock", gap.alias("UnitGap"), "UnitCost",
                    (gap * F.col("UnitCost")).cast("decimal(20,2)").alias("ValueGap")))


def inventory_kpi_labels(kpis: DataFrame) -> DataFrame:
    """The seven headline inventory figures as (Metric, MetricOrder, Value, Label) rows; NULL figures have no label."""
    def money(column):
        return magnitude_label(F.col(column), "$")

    metrics = [
        ("Total Revenue", "Revenue", money("Revenue")),
        ("Cost of Goods Sold (COGS)", "COGS", money("COGS")),
        ("Sell Through Rate", "SellThroughPct", fixed_label(F.col("SellThroughPct"), 1, " ", "%")),
        ("Inventory Turnover Ratio", "InventoryTurnover", fixed_label(F.col("InventoryTurnover"), 1)),
        ("Days of Inventory (DOI)", "DaysOfInventory", count_label(F.col("DaysOfInventory"))),
        ("Dead Stock Value", "DeadStockPct", fixed_label(F.col("DeadStockPct"), 1, suffix="%")),
        ("Average Inventory Value", "MeanInventoryValue", money("MeanInventoryValue")),
    ]
    rows = [F.struct(F.lit(metric).alias("Metric"), F.lit(order).alias("MetricOrder"), dbl(column).alias("Value"), label.alias("Label"))
            for order, (metric, column, label) in enumerate(metrics, start=1)]
    return kpis.select(F.inline(F.array(*rows)))
