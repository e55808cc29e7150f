"""Vendor analyses over the SKU summary: totals, rankings, concentration, cohorts and priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import dbl, r2, stable_sum
from ..operators.ranking import interpolated_quantiles, null_safe_join, ordered_positions, top_k
from ..operators.segments import quantile_segments
from ..operators.shares import complete_labels, min_max_scaled, with_shares
from ..operators.stats import welch_t_test

VENDOR_KEY = ["VendorNumber", "VendorName"]
PRIORITY_LABELS = ["At-Risk", "Optimize", "Strategic"]
COHORT_LABELS = ["High", "Low"]
# Efficiency index weights: sales, margin, sell-through, (1 - unsold value).
VEI_WEIGHTS = (0.3, 0.3, 0.2, 0.2)


def with_opening(summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Attach per-SKU opening stock to summary rows, 0 when the SKU has none."""
    return (summary.join(opening, "ProductId", "left")
            .withColumn("_O", F.coalesce(F.col("OpeningStock"), F.lit(0)).cast("bigint"))
            .drop("OpeningStock"))


def vendor_summary(summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Per (VendorNumber, VendorName): median unit cost, totals, margin, sell-through, shares.

    Shares are rounded to two places before any later ranking or summing.
    """
    s = with_opening(summary, opening).filter(
        F.col("VendorNumber").isNotNull() & F.col("VendorName").isNotNull())
    sums = s.groupBy(*VENDOR_KEY).agg(
        F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
        F.sum("GrossProfit").alias("GrossProfit"),
        F.sum("TotalQuantityPurchased").alias("TotalQuantityPurchased"),
        F.sum("TotalQuantitySold").alias("TotalQuantitySold"),
        F.sum("_O").alias("BeginningInv"))
    v = sums.withColumns({
        "GrossProfitMargin": r2(F.try_divide(dbl("GrossProfit") * F.lit(100.0), dbl("TotalSalesDollars"))),
        "SellThroughRatio": r2(F.try_divide(dbl("TotalQuantitySold"),
                                            dbl(F.col("TotalQuantityPurchased") + F.col("BeginningInv")))),
    })
    v = with_shares(v, {"SalesSharePct": "TotalSalesDollars", "PurchaseSharePct": "TotalPurchaseDollars",
                        "ProfitSharePct": "GrossProfit"}, rounded=True)
    medians = interpolated_quantiles(s, "PurchasePrice", [0.5], ["MedianPurchasePrice"],
                                     partition_by=VENDOR_KEY)
    v = v.join(medians, VENDOR_KEY, "left")
    return v.select(*VENDOR_KEY, "MedianPurchasePrice",
                    *[F.col(c).cast("decimal(20,2)").alias(c) for c in ("TotalPurchaseDollars", "TotalSalesDollars", "GrossProfit")],
                    "TotalQuantityPurchased", "TotalQuantitySold", "BeginningInv",
                    "GrossProfitMargin", "SellThroughRatio", "SalesSharePct", "PurchaseSharePct",
                    "ProfitSharePct")


def top_bottom_vendors(vendors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the highest and the ``k`` with the lowest sales."""
    ties = [F.col("VendorNumber").asc(), F.col("VendorName").asc()]
    cols = ["VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfitMargin"]
    top = top_k(vendors.select(*cols), [F.col("TotalSalesDollars").desc_nulls_last(), *ties], k)
    bottom = top_k(vendors.select(*cols), [F.col("TotalSalesDollars").asc_nulls_last(), *ties], k)
    return (top.withColumn("Side", F.lit("top"))
            .unionByName(bottom.withColumn("Side", F.lit("bottom")))
            .select("Side", "Rank", *cols))


def top_fifth_count(summary: DataFrame, fraction_num: int = 1, fraction_den: int = 5):
    """Scalar ``floor(fraction * distinct non-NULL VendorName)`` over the SKU summary."""
    return summary.agg(
        F.expr(f"(count(DISTINCT VendorName) * {fraction_num}) div {fraction_den}").alias("n")).scalar()


def vendor_sales_concentration(vendors: DataFrame, summary: DataFrame) -> DataFrame:
    """Sum of the largest rounded sales shares held by the top fifth of vendor names."""
    n = top_fifth_count(summary)
    ranked = ordered_positions(vendors.select(*VENDOR_KEY, "SalesSharePct"), "SalesSharePct",
                               descending=True, tiebreak=VENDOR_KEY)
    top = ranked.filter(F.col("_pos") <= n)
    return top.agg(r2(F.coalesce(stable_sum("SalesSharePct"), F.lit(0.0))).alias("TopSharePct")).select(
        n.cast("bigint").alias("TopVendorCount"), "TopSharePct")


def vendor_profit_pareto(vendors: DataFrame, summary: DataFrame) -> DataFrame:
    """The top fifth of vendors by rounded profit share, with the running share total."""
    n = top_fifth_count(summary)
    ranked = ordered_positions(vendors.select(*VENDOR_KEY, "ProfitSharePct"), "ProfitSharePct",
                               descending=True, tiebreak=VENDOR_KEY, running=["ProfitSharePct"])
    return ranked.filter(F.col("_pos") <= n).select(
        F.col("_pos").cast("int").alias("Rank"), *VENDOR_KEY, "ProfitSharePct",
        F.col("cum_ProfitSharePct").alias("CumProfitSharePct"))


def procurement_dependency(vendors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest purchase shares plus one 'Other Vendors' row with the rest of 100."""
    top = top_k(vendors.select(*VENDOR_KEY, "PurchaseSharePct"),
                [F.col("PurchaseSharePct").desc_nulls_last(), F.col("VendorNumber").asc(),
                 F.col("VendorName").asc()], k)
    other = top.agg((F.count(F.lit(1)) + 1).cast("int").alias("Rank"),
                    (F.lit(100.0) - F.coalesce(stable_sum("PurchaseSharePct"), F.lit(0.0))).alias("PurchaseSharePct")).select(
        "Rank", F.lit(None).cast("bigint").alias("VendorNumber"),
        F.lit("Other Vendors").alias("VendorName"), "PurchaseSharePct")
    return top.select("Rank", *VENDOR_KEY, "PurchaseSharePct").unionByName(other)


def vendor_expansion_targets(vendors: DataFrame, margin_min: float = 30.0,
                             sell_through_min: float = 0.75) -> DataFrame:
    """Vendors with purchase spend at most the median, high margin and strong sell-through."""
    median = interpolated_quantiles(vendors, "TotalPurchaseDollars", [0.5], ["m"]).select(
        F.col("m")).scalar()
    return vendors.filter(
        (dbl("TotalPurchaseDollars") <= median)
        & (F.col("GrossProfitMargin") >= margin_min)
        & (F.col("SellThroughRatio") >= sell_through_min)).select(
        *VENDOR_KEY, "TotalPurchaseDollars", "GrossProfitMargin", "SellThroughRatio")


def _sales_quartiles(vendors: DataFrame):
    return interpolated_quantiles(vendors, "TotalSalesDollars", [0.25, 0.75], ["p25", "p75"]).select(
        F.struct("p25", "p75")).scalar()


def vendor_cohort_members(vendors: DataFrame) -> DataFrame:
    """One row per (vendor, cohort): 'High' at or above the sales P75, 'Low' at or below P25."""
    q = _sales_quartiles(vendors)
    sales = dbl("TotalSalesDollars")
    tags = F.array(F.when(sales >= q["p75"], F.lit("High")), F.when(sales <= q["p25"], F.lit("Low")))
    return (vendors.select(*VENDOR_KEY, "GrossProfitMargin", F.explode(tags).alias("Cohort"))
            .filter(F.col("Cohort").isNotNull()))


def vendor_sales_cohorts(vendors: DataFrame) -> DataFrame:
    """Size and median margin of the high-sales and low-sales vendor cohorts (always two rows)."""
    members = vendor_cohort_members(vendors)
    counts = members.groupBy("Cohort").agg(F.count(F.lit(1)).alias("VendorCount"))
    medians = interpolated_quantiles(members, "GrossProfitMargin", [0.5], ["MedianMargin"],
                                     partition_by=["Cohort"])
    agg = counts.join(medians, "Cohort", "left")
    out = complete_labels(agg, COHORT_LABELS, "Cohort", "_order", zero_fill=["VendorCount"])
    return out.orderBy("_order").select("Cohort", F.col("VendorCount").cast("bigint"), "MedianMargin")


def margin_welch_test(vendors: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of margin between the high and low sales cohorts."""
    members = vendor_cohort_members(vendors)
    return welch_t_test(members, "GrossProfitMargin", "Cohort", "High", "Low", alpha)


def vendor_priority(vendors: DataFrame) -> DataFrame:
    """Vendor efficiency index (VEI) and its priority segment by the 30th and 70th percentiles."""
    v = vendors.withColumn(
        "UnsoldValue",
        dbl(F.col("TotalQuantityPurchased") + F.col("BeginningInv") - F.col("TotalQuantitySold"))
        * F.col("MedianPurchasePrice"))
    v = min_max_scaled(v, {"_ns": "TotalSalesDollars", "_nm": "GrossProfitMargin",
                           "_nt": "SellThroughRatio", "_nu": "UnsoldValue"})
    ws, wm, wt, wu = VEI_WEIGHTS
    vei = (F.lit(ws) * F.col("_ns") + F.lit(wm) * F.col("_nm") + F.lit(wt) * F.col("_nt")
           + F.lit(wu) * (F.lit(1.0) - F.col("_nu")))
    v = v.withColumn("VEI", vei)
    v = quantile_segments(v, "VEI", [0.3, 0.7], PRIORITY_LABELS, "PrioritySegment")
    return v.select(*VENDOR_KEY, "UnsoldValue", "VEI", "PrioritySegment")


def vendor_segment_shares(vendors: DataFrame, priority: DataFrame) -> DataFrame:
    """Vendor count and summed rounded shares per priority segment (three rows)."""
    j = null_safe_join(priority.select(*VENDOR_KEY, "PrioritySegment"), vendors, VENDOR_KEY)
    agg = j.groupBy("PrioritySegment").agg(
        F.count(F.lit(1)).alias("VendorCount"),
        stable_sum("SalesSharePct").alias("SalesShare"),
        stable_sum("PurchaseSharePct").alias("PurchaseShare"),
        stable_sum("ProfitSharePct").alias("ProfitShare"))
    out = complete_labels(agg, PRIORITY_LABELS, "PrioritySegment", "SegmentOrder",
                          zero_fill=["VendorCount", "SalesShare", "PurchaseShare", "ProfitShare"])
    return out.select("PrioritySegment", "SegmentOrder", F.col("VendorCount").cast("bigint"),
                      "SalesShare", "PurchaseShare", "ProfitShare")


def vendor_scorecard(vendors: DataFrame, priority: DataFrame, negotiation: DataFrame,
                     expansion: DataFrame) -> DataFrame:
    """One row per vendor with totals, VEI and segment, negotiation stance, expansion and cohort flags."""
    members = vendor_cohort_members(vendors)
    cohort = members.groupBy(*VENDOR_KEY).agg(
        F.when(F.count(F.lit(1)) > 1, F.lit("Both")).otherwise(F.first("Cohort")).alias("SalesCohort"))
    base = vendors.select(*VENDOR_KEY, "TotalSalesDollars", "GrossProfitMargin", "SellThroughRatio",
                          "SalesSharePct")
    out = null_safe_join(base, priority.select(*VENDOR_KEY, "VEI", "PrioritySegment"), VENDOR_KEY, "left")
    out = out.join(negotiation.select("VendorName", "NegotiationAction"), "VendorName", "left")
    flag = expansion.select(*VENDOR_KEY).withColumn("ExpansionTarget", F.lit(True))
    out = null_safe_join(out, flag, VENDOR_KEY, "left").withColumn(
        "ExpansionTarget", F.coalesce("ExpansionTarget", F.lit(False)))
    out = null_safe_join(out, cohort, VENDOR_KEY, "left")
    return out.select(*VENDOR_KEY, "TotalSalesDollars", "GrossProfitMargin", "SellThroughRatio",
                      "SalesSharePct", "VEI", "PrioritySegment", "NegotiationAction",
                      "ExpansionTarget", "SalesCohort")
