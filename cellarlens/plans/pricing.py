"""Pricing analyses: unit prices, price bands, markup, order size unit cost,
pricing actions, band benchmarks, cost and margin gaps, negotiation stances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (dbl, decimal_total, r2, right_closed_bins, round_even, stable_mean,
                                     stable_sum)
from ..operators.ranking import interpolated_quantiles, order_statistics
from ..operators.shares import complete_labels, with_shares
from .products import PACK_KEY, SIZE_LABELS, size_segment

BAND_LABELS = ["Budget", "Mid-range", "Premium", "Luxury"]
# Price band edges as fractions (numerator, denominator) of the sorted price-per-ml positions.
BAND_FRACTIONS = [(40, 100), (75, 100), (95, 100)]
ORDER_EDGES = [0, 50, 500, 5000, 20000, float("inf")]
ORDER_LABELS = ["Very Small", "Small", "Medium", "Large", "Bulk"]
PRICING_LABELS = ["Increase Price", "Maintain Price", "Reduce Price", "Investigate", "Unknown"]
NEGOTIATION_LABELS = ["Immediate Negotiation", "Negotiation Opportunity",
                      "No Negotiation (Fix Pricing)", "No Negotiation (Strategic Vendor)", "Unknown"]


def with_unit_prices(packs: DataFrame) -> DataFrame:
    """Add selling price per ml (NULL for unknown volume) and markup percent."""
    return packs.withColumns({
        "SalesPrice_perml": F.try_divide(dbl("AvgSalesPrice"), dbl("Volume_ml")),
        "Markup_perc": F.try_divide((dbl("AvgSalesPrice") - dbl("AvgPurchasePrice")) * 100,
                                    dbl("AvgPurchasePrice")),
    })


def pack_unit_prices(packs: DataFrame) -> DataFrame:
    return with_unit_prices(packs).select(*PACK_KEY, "SalesPrice_perml", "Markup_perc")


def price_band(df: DataFrame, price: str, volume: str) -> DataFrame:
    """Add ``PriceSegment`` from the order statistics of ``price / volume`` over all rows.

    Unknown volume (0) ranks as +infinity, so such rows land in the top band.
    """
    x = F.when(F.col(volume) == 0, F.lit(float("inf"))).otherwise(F.try_divide(dbl(price), dbl(volume)))
    d = df.withColumn("_x", x)
    e = order_statistics(d, "_x", BAND_FRACTIONS, ["s40", "s75", "s95"]).select(
        F.struct("s40", "s75", "s95")).scalar()
    seg = (F.when(F.col("_x") <= e["s40"], "Budget").when(F.col("_x") <= e["s75"], "Mid-range")
           .when(F.col("_x") <= e["s95"], "Premium").otherwise("Luxury"))
    return d.withColumn("PriceSegment", F.when(F.col("_x").isNotNull(), seg)).drop("_x")


def pack_band_frame(packs: DataFrame) -> DataFrame:
    return price_band(with_unit_prices(packs), "AvgSalesPrice", "Volume_ml")


def pack_price_bands(bands: DataFrame) -> DataFrame:
    return bands.select(*PACK_KEY, "SalesPrice_perml", "PriceSegment")


def price_band_performance(bands: DataFrame) -> DataFrame:
    """Pack count, rounded share sums and margin per pack price band (four rows)."""
    agg = bands.groupBy("PriceSegment").agg(
        F.count(F.lit(1)).alias("PackCount"),
        r2(stable_sum("SalesContribution")).alias("RevenueShare"),
        r2(stable_sum("PurchaseContribution")).alias("ProcurementShare"),
        r2(stable_sum("ProfitContribution")).alias("ProfitShare"),
        F.try_divide(decimal_total("GrossProfit") * 100, decimal_total("TotalSalesDollars")).alias("BandMargin"))
    out = complete_labels(agg, BAND_LABELS, "PriceSegment", "BandOrder",
                          zero_fill=["PackCount", "RevenueShare", "ProcurementShare", "ProfitShare"])
    return out.select("PriceSegment", "BandOrder", F.col("PackCount").cast("bigint"), "RevenueShare",
                      "ProcurementShare", "ProfitShare", "BandMargin")


def regular_price_packs(packs: DataFrame, summary: DataFrame, q: float = 0.95) -> DataFrame:
    """Packs whose mean unit cost is below the SKU-level ``q`` quantile of unit cost."""
    edge = interpolated_quantiles(summary, "PurchasePrice", [q], ["q"]).select("q").scalar()
    return packs.filter(F.col("AvgPurchasePrice") < edge).select(*PACK_KEY, "AvgPurchasePrice",
                                                                  "AvgSalesPrice")


def markup_by_pack_size(packs: DataFrame) -> DataFrame:
    """Markup from summed prices per size class, plus the plain mean pack markup ('All')."""
    p = with_unit_prices(packs).withColumn("SizeSegment", size_segment())
    agg = p.groupBy("SizeSegment").agg(
        round_even(F.try_divide(stable_sum("AvgSalesPrice") - stable_sum("AvgPurchasePrice"),
                                stable_sum("AvgPurchasePrice")) * 100, 1).alias("MarkupPct"))
    sizes = complete_labels(agg, SIZE_LABELS, "SizeSegment", "SegmentOrder").select(
        "SizeSegment", "SegmentOrder", "MarkupPct")
    overall = p.agg(round_even(stable_mean("Markup_perc"), 1).alias("MarkupPct")).select(
        F.lit("All").alias("SizeSegment"), F.lit(len(SIZE_LABELS) + 1).alias("SegmentOrder"), "MarkupPct")
    return sizes.unionByName(overall)


def order_totals(purchases: DataFrame) -> DataFrame:
    """Units, dollars and unit cost per purchase order over all its lines."""
    o = purchases.groupBy("PONumber").agg(F.sum("Quantity").alias("PurchaseQuantity"),
                                           F.sum("Dollars").alias("PurchaseDollars"))
    return o.select("PONumber", F.col("PurchaseQuantity").cast("bigint"),
                    F.col("PurchaseDollars").cast("decimal(20,2)"),
                    F.try_divide(dbl("PurchaseDollars"), dbl("PurchaseQuantity")).alias("UnitCost"))


def order_size(orders: DataFrame) -> DataFrame:
    return orders.withColumn("OrderSize", right_closed_bins("PurchaseQuantity", ORDER_EDGES, ORDER_LABELS))


def order_size_unit_cost(orders: DataFrame) -> DataFrame:
    """Weighted average, median and quartiles of order unit cost per order size class (five rows)."""
    o = order_size(orders).filter(F.col("OrderSize").isNotNull())
    sums = o.groupBy("OrderSize").agg(
        F.count(F.lit(1)).alias("OrderCount"),
        F.try_divide(decimal_total("PurchaseDollars"), decimal_total("PurchaseQuantity")).alias("WeightedAvg"))
    qs = interpolated_quantiles(o, "UnitCost", [0.5, 0.25, 0.75], ["Median", "P25", "P75"],
                                partition_by=["OrderSize"])
    out = complete_labels(sums.join(qs, "OrderSize", "left"), ORDER_LABELS, "OrderSize", "SizeOrder",
                          zero_fill=["OrderCount"])
    return out.select("OrderSize", "SizeOrder", F.col("OrderCount").cast("bigint"), "WeightedAvg",
                      "Median", "P25", "P75")


def pricing_action(r: F.Column, k: F.Column, threshold_r: float = 0.8, threshold_k: float = 50.0) -> F.Column:
    return (F.when(r.isNull() | k.isNull(), "Unknown")
            .when((r >= threshold_r) & (k < threshold_k), "Increase Price")
            .when(r >= threshold_r, "Maintain Price")
            .when(k >= threshold_k, "Reduce Price")
            .otherwise("Investigate"))


def pricing_actions_frame(packs: DataFrame) -> DataFrame:
    p = with_unit_prices(packs)
    return p.withColumn("PricingAction", pricing_action(F.col("SellThroughRatio"), F.col("Markup_perc")))


def pricing_actions(actions: DataFrame) -> DataFrame:
    return actions.select(*PACK_KEY, "SellThroughRatio", "Markup_perc", "PricingAction")


def pricing_action_summary(actions: DataFrame) -> DataFrame:
    """Pack count and unrounded revenue share per pricing action."""
    return actions.groupBy("PricingAction").agg(
        F.count(F.lit(1)).cast("bigint").alias("PackCount"), stable_sum("SalesContribution").alias("RevenueShare"))


def sku_band_frame(summary: DataFrame) -> DataFrame:
    """SKU summary rows with their SKU-level price band (edges over all SKU rows)."""
    return price_band(summary, "SalesPrice", "Volume_ml")


def price_band_benchmarks(sku_bands: DataFrame) -> DataFrame:
    """Cost per ml and gross margin of each SKU-level price band (four rows)."""
    agg = sku_bands.groupBy("PriceSegment").agg(
        F.try_divide(decimal_total("PurchasePrice"), decimal_total("Volume_ml")).alias("BandCostPerml"),
        F.try_divide(decimal_total("GrossProfit") * 100, decimal_total("TotalSalesDollars")).alias("BandMargin"))
    out = complete_labels(agg, BAND_LABELS, "PriceSegment", "BandOrder")
    return out.select("PriceSegment", "BandOrder", "BandCostPerml", "BandMargin")


def sku_gap_frame(sku_bands: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """SKU rows with cost-per-ml gap (a fraction) and margin gap against their band.

    The benchmark table has one row per band label, so broadcasting it is bounded.
    """
    j = sku_bands.join(F.broadcast(benchmarks.select("PriceSegment", "BandCostPerml", "BandMargin")),
                       "PriceSegment", "left")
    pp_ml = F.try_divide(dbl("PurchasePrice"), dbl("Volume_ml"))
    j = j.withColumn("PurchasePrice_perml", pp_ml)
    return j.withColumns({
        "CostGapPerc": F.try_divide(F.col("PurchasePrice_perml") - F.col("BandCostPerml"), F.col("BandCostPerml")),
        "MarginGap": F.col("GrossProfitMargin") - F.col("BandMargin"),
    })


def sku_benchmark_gaps(gaps: DataFrame) -> DataFrame:
    return gaps.select("ProductId", "VendorName", "PriceSegment", "PurchasePrice_perml", "CostGapPerc",
                       "MarginGap")


def vendor_weighted_gaps(gaps: DataFrame) -> DataFrame:
    """Per vendor name: volume-weighted cost gap, sales-weighted margin gap, sales and sales share."""
    g = gaps.filter(F.col("VendorName").isNotNull())
    vol_w = F.col("TotalQuantityPurchased") * F.col("Volume_ml")
    sales_w = dbl("TotalSalesDollars")
    agg = g.groupBy("VendorName").agg(
        F.try_divide(stable_sum(F.when(F.col("CostGapPerc").isNotNull(), F.col("CostGapPerc") * dbl(vol_w))),
                     decimal_total(vol_w)).alias("Weighted_CostGap"),
        F.try_divide(stable_sum(F.when(F.col("MarginGap").isNotNull(), F.col("MarginGap") * sales_w)),
                     decimal_total("TotalSalesDollars")).alias("Weighted_MarginGap"),
        F.sum("TotalSalesDollars").cast("decimal(20,2)").alias("TotalSales"))
    return with_shares(agg, {"SalesContribution": "TotalSales"})


def negotiation_action(c: F.Column, g: F.Column) -> F.Column:
    return (F.when(c.isNull() | g.isNull(), "Unknown")
            .when((c > 0) & (g < 0), "Immediate Negotiation")
            .when(c > 0, "Negotiation Opportunity")
            .when(g < 0, "No Negotiation (Fix Pricing)")
            .otherwise("No Negotiation (Strategic Vendor)"))


def negotiation_frame(weighted: DataFrame) -> DataFrame:
    return weighted.withColumn("NegotiationAction",
                               negotiation_action(F.col("Weighted_CostGap"), F.col("Weighted_MarginGap")))


def negotiation_actions(frame: DataFrame) -> DataFrame:
    return frame.select("VendorName", "Weighted_CostGap", "Weighted_MarginGap", "NegotiationAction")


def negotiation_summary(frame: DataFrame) -> DataFrame:
    return frame.groupBy("NegotiationAction").agg(
        F.count(F.lit(1)).cast("bigint").alias("VendorCount"), stable_sum("SalesContribution").alias("RevenueShare"))
