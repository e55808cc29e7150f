"""Exploration of the SKU summary: portfolio figures, size classes, premium SKU,
vendor assortment, name frequency, sell-through, measure statistics and correlations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import dbl, decimal_mean, r2, right_closed_bins
from ..functions.formatting import count_label, magnitude_label, percent_label
from ..operators import stats
from ..operators.ranking import ordered_positions
from ..operators.shares import complete_labels
from .vendors import top_fifth_count

MEASURES = ["Volume_ml", "ActualPrice", "PurchasePrice", "TotalQuantityPurchased", "TotalPurchaseDollars",
            "SalesPrice", "TotalQuantitySold", "TotalSalesDollars", "GrossProfit", "GrossProfitMargin",
            "OpeningStock", "SellThroughRatio"]
HISTOGRAM_BINS = {"Volume_ml": 30, "SellThroughRatio": 30, "TotalSalesDollars": 50, "TotalPurchaseDollars": 50}
SKU_PAIRS = [("TotalQuantitySold", "GrossProfit"), ("TotalQuantitySold", "SalesPrice"),
             ("TotalQuantitySold", "TotalQuantityPurchased"), ("PurchasePrice", "GrossProfitMargin")]
VENDOR_PAIRS = [("TotalSalesDollars", "GrossProfitMargin")]
SIZE_CLASS_EDGES = [0, 5000, float("inf")]
SIZE_CLASS_LABELS = ["Regular (<5L)", "Bulk (>5L)"]
KPI_METRICS = [
    ("Total Vendors", "TotalVendors", "count"),
    ("Total Products", "TotalProducts", "count"),
    ("Total Revenue", "TotalRevenue", "money"),
    ("Total Purchase Cost", "TotalPurchaseCost", "money"),
    ("Total Gross Profit", "TotalGrossProfit", "money"),
    ("Average Profit Margin", "AvgProfitMarginPct", "pct2"),
    ("Total Units Sold", "TotalUnitsSold", "units"),
    ("Total Units Purchased", "TotalUnitsPurchased", "units"),
    ("Sell Through Rate", "SellThroughPct", "pct1"),
]


def portfolio_kpis(summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Nine portfolio figures over all summary rows (opening stock 0 when absent)."""
    s = summary.join(opening, "ProductId", "left").withColumn(
        "_O", F.coalesce("OpeningStock", F.lit(0)))
    g = s.agg(
        F.countDistinct("VendorNumber").alias("TotalVendors"),
        F.countDistinct("Description").alias("TotalProducts"),
        F.sum("TotalSalesDollars").alias("TotalRevenue"),
        F.sum("TotalPurchaseDollars").alias("TotalPurchaseCost"),
        F.sum("GrossProfit").alias("TotalGrossProfit"),
        F.sum("TotalQuantitySold").alias("TotalUnitsSold"),
        F.sum("TotalQuantityPurchased").alias("TotalUnitsPurchased"),
        F.sum("_O").alias("_open"))
    return g.select(
        F.col("TotalVendors").cast("bigint"), F.col("TotalProducts").cast("bigint"),
        F.col("TotalRevenue").cast("decimal(20,2)"), F.col("TotalPurchaseCost").cast("decimal(20,2)"),
        F.col("TotalGrossProfit").cast("decimal(20,2)"),
        F.try_divide(dbl("TotalGrossProfit") * 100, dbl("TotalRevenue")).alias("AvgProfitMarginPct"),
        F.col("TotalUnitsSold").cast("bigint"), F.col("TotalUnitsPurchased").cast("bigint"),
        F.try_divide(dbl("TotalUnitsSold") * 100,
                     dbl(F.col("TotalUnitsPurchased") + F.col("_open"))).alias("SellThroughPct"))


def kpi_report_labels(kpis: DataFrame) -> DataFrame:
    """The portfolio figures as (Metric, MetricOrder, Value, Label) rows."""
    rows = []
    for order, (metric, column, kind) in enumerate(KPI_METRICS, start=1):
        v = F.col(column)
        label = {"count": count_label(v), "money": magnitude_label(v, "$"), "units": magnitude_label(v),
                 "pct2": percent_label(v, 2), "pct1": percent_label(v, 1)}[kind]
        rows.append(F.struct(F.lit(metric).alias("Metric"), F.lit(order).alias("MetricOrder"),
                             dbl(v).alias("Value"), label.alias("Label")))
    return kpis.select(F.inline(F.array(*rows)))


def price_by_size_class(summary: DataFrame) -> DataFrame:
    """Rounded mean list, purchase and selling price of regular bottles and bulk containers."""
    agg = summary.withColumn("SizeSegment", right_closed_bins("Volume_ml", SIZE_CLASS_EDGES, SIZE_CLASS_LABELS)) \
        .groupBy("SizeSegment").agg(r2(decimal_mean("ActualPrice")).alias("AvgActualPrice"),
                                    r2(decimal_mean("PurchasePrice")).alias("AvgPurchasePrice"),
                                    r2(decimal_mean("SalesPrice")).alias("AvgSalesPrice"))
    out = complete_labels(agg, SIZE_CLASS_LABELS, "SizeSegment", "_ord")
    return out.select("SizeSegment", "AvgActualPrice", "AvgPurchasePrice", "AvgSalesPrice")


def premium_product(summary: DataFrame) -> DataFrame:
    """The summary row with the highest unit cost (ties: smallest SKU, then list price)."""
    cols = ["ProductId", "Description", "VendorName", "Volume_ml", "ActualPrice", "PurchasePrice",
            "SalesPrice", "TotalQuantitySold", "TotalSalesDollars"]
    return summary.select(*cols).orderBy(F.col("PurchasePrice").desc_nulls_last(), F.col("ProductId").asc(),
                                         F.col("ActualPrice").asc()).limit(1)


def vendor_assortment_share(summary: DataFrame) -> DataFrame:
    """The top fifth of vendor names by their percent of summary rows."""
    named = summary.filter(F.col("VendorName").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    n = top_fifth_count(summary)
    per = named.groupBy("VendorName").agg(F.count(F.lit(1)).alias("SkuRows")).withColumn(
        "SharePct", dbl("SkuRows") * 100 / total)
    ranked = ordered_positions(per, "SharePct", descending=True, tiebreak=["VendorName"])
    return ranked.filter(F.col("_pos") <= n).select(
        "VendorName", F.col("SkuRows").cast("bigint"), "SharePct", F.col("_pos").cast("int").alias("Rank"))


def description_sku_frequency(summary: DataFrame) -> DataFrame:
    """How many product names have 1, 2, 3, ... summary rows."""
    per = summary.filter(F.col("Description").isNotNull()).groupBy("Description").agg(
        F.count(F.lit(1)).alias("SkuCount"))
    return per.groupBy("SkuCount").agg(F.count(F.lit(1)).alias("NameCount")).select(
        F.col("SkuCount").cast("bigint"), F.col("NameCount").cast("bigint"))


def sell_through_frame(summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Summary rows with opening stock (NULL when none) and rounded sell-through."""
    s = summary.join(opening, "ProductId", "left")
    return s.withColumn("SellThroughRatio", r2(F.try_divide(
        dbl("TotalQuantitySold"), dbl(F.col("TotalQuantityPurchased") + F.col("OpeningStock")))))


def sku_sell_through(frame: DataFrame) -> DataFrame:
    return frame.select("ProductId", "Description", "TotalQuantitySold", "TotalQuantityPurchased",
                        F.col("OpeningStock").cast("bigint"), "SellThroughRatio")


def measure_summary_stats(frame: DataFrame) -> DataFrame:
    return stats.describe(frame, MEASURES)


def measure_histograms(frame: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS) -> DataFrame:
    return stats.histograms(frame, bins)


def correlation_matrix(frame: DataFrame) -> DataFrame:
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    return stats.correlation_pairs(frame, pairs)


def correlation_pairs(summary: DataFrame, vendors: DataFrame) -> DataFrame:
    sku = stats.correlation_pairs(summary, SKU_PAIRS, "x", "y").withColumn("grain", F.lit("sku"))
    ven = stats.correlation_pairs(vendors, VENDOR_PAIRS, "x", "y").withColumn("grain", F.lit("vendor"))
    return sku.unionByName(ven).select("grain", "x", "y", "n", "corr")
