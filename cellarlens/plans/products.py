"""Product analyses at pack grain (product name and bottle volume) and name grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import dbl, decimal_mean, decimal_total, r2, right_closed_bins, stable_mean, stable_sum
from ..operators.ranking import interpolated_quantiles, ordered_positions, top_k
from ..operators.segments import quantile_segments
from ..operators.shares import complete_labels, min_max_scaled, with_shares
from .vendors import with_opening

PACK_KEY = ["Description", "Volume_ml"]
SIZE_EDGES = [0, 375, 750, 2000, float("inf")]
SIZE_LABELS = ["Small", "Standard", "Large", "Bulk"]
BUCKET_EDGES = [0, 5, 10, 20, 50, 100]
BUCKET_LABELS = ["Top 5%", "5-10%", "10-20%", "20-50%", "Bottom 50%"]
ALLOCATION_LABELS = ["Deprioritize", "Maintain", "Increase"]
# Allocation score weights: sell-through, margin, capital efficiency.
ALLOCATION_WEIGHTS = (0.4, 0.3, 0.3)


def pack_summary(summary: DataFrame, opening: DataFrame) -> DataFrame:
    """Per pack: plain mean prices, yearly totals, rounded margin and sell-through, unrounded shares."""
    s = with_opening(summary, opening).filter(F.col("Description").isNotNull())
    p = s.groupBy(*PACK_KEY).agg(
        decimal_mean("ActualPrice").alias("AvgActualPrice"),
        decimal_mean("PurchasePrice").alias("AvgPurchasePrice"),
        decimal_mean("SalesPrice").alias("AvgSalesPrice"),
        F.sum("TotalQuantityPurchased").alias("TotalQuantityPurchased"),
        F.sum("TotalQuantitySold").alias("TotalQuantitySold"),
        F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
        F.sum("GrossProfit").alias("GrossProfit"),
        F.sum("_O").alias("BeginningInv"))
    p = p.withColumns({
        "GrossProfitMargin": r2(F.try_divide(dbl("GrossProfit") * F.lit(100.0), dbl("TotalSalesDollars"))),
        "SellThroughRatio": r2(F.try_divide(dbl("TotalQuantitySold"),
                                            dbl(F.col("TotalQuantityPurchased") + F.col("BeginningInv")))),
    })
    p = with_shares(p, {"SalesContribution": "TotalSalesDollars",
                        "PurchaseContribution": "TotalPurchaseDollars",
                        "ProfitContribution": "GrossProfit"})
    return p.select(*PACK_KEY, "AvgActualPrice", "AvgPurchasePrice", "AvgSalesPrice",
                    F.col("TotalQuantityPurchased").cast("bigint"), F.col("TotalQuantitySold").cast("bigint"),
                    *[F.col(c).cast("decimal(20,2)").alias(c) for c in ("TotalPurchaseDollars", "TotalSalesDollars", "GrossProfit")],
                    F.col("BeginningInv").cast("bigint"), "GrossProfitMargin", "SellThroughRatio",
                    "SalesContribution", "PurchaseContribution", "ProfitContribution")


def top_products(packs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names with the highest summed sales, ties by name."""
    names = packs.groupBy("Description").agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"))
    out = top_k(names, [F.col("TotalSalesDollars").desc_nulls_last(), F.col("Description").asc()], k)
    return out.select("Rank", "Description", F.col("TotalSalesDollars").cast("decimal(20,2)").alias("TotalSalesDollars"))


def size_segment(volume_col: str = "Volume_ml") -> F.Column:
    return right_closed_bins(volume_col, SIZE_EDGES, SIZE_LABELS)


def pack_size_performance(packs: DataFrame) -> DataFrame:
    """Per size class: pack count, rounded summed shares, class margin and the mean pack margin."""
    mean_margin = packs.agg(stable_mean("GrossProfitMargin")).scalar()
    agg = packs.withColumn("SizeSegment", size_segment()).groupBy("SizeSegment").agg(
        F.count(F.lit(1)).alias("PackCount"),
        r2(stable_sum("SalesContribution")).alias("SalesShare"),
        r2(stable_sum("PurchaseContribution")).alias("PurchaseShare"),
        r2(stable_sum("ProfitContribution")).alias("ProfitShare"),
        F.try_divide(decimal_total("GrossProfit") * 100, decimal_total("TotalSalesDollars")).alias("SegmentMargin"))
    out = complete_labels(agg, SIZE_LABELS, "SizeSegment", "SegmentOrder",
                          zero_fill=["PackCount", "SalesShare", "PurchaseShare", "ProfitShare"])
    return out.select("SizeSegment", "SegmentOrder", F.col("PackCount").cast("bigint"), "SalesShare",
                      "PurchaseShare", "ProfitShare", "SegmentMargin", mean_margin.alias("MeanPackMargin"))


def name_volume_rank(packs: DataFrame) -> DataFrame:
    """Names ranked by units sold with summed shares, running sales share and percentile position."""
    names = packs.groupBy("Description").agg(
        *[F.sum(c).alias(c) for c in ("TotalQuantitySold", "TotalSalesDollars", "TotalPurchaseDollars", "GrossProfit")])
    # Money adds up exactly, so small shares keep all their digits.
    names = with_shares(names, {"SalesContribution": "TotalSalesDollars", "PurchaseContribution": "TotalPurchaseDollars",
                                "ProfitContribution": "GrossProfit"})
    ranked = ordered_positions(names, "TotalQuantitySold", descending=True, tiebreak=["Description"],
                               running=["TotalSalesDollars"])
    return ranked.select(
        "Description", F.col("TotalQuantitySold").cast("bigint"), "SalesContribution",
        "PurchaseContribution", "ProfitContribution", F.col("_pos").cast("bigint").alias("Position"),
        F.try_divide(dbl("cum_TotalSalesDollars") * 100, dbl("tot_TotalSalesDollars")).alias("SalesContributionCum"),
        (dbl("_pos") * 100 / dbl("_n")).alias("PercRank"))


def volume_bucket_shares(ranked: DataFrame) -> DataFrame:
    """Rounded share sums of name buckets by unit-sales rank (five buckets, in order)."""
    agg = ranked.withColumn("ProductBucket", right_closed_bins("PercRank", BUCKET_EDGES, BUCKET_LABELS)) \
        .groupBy("ProductBucket").agg(
            F.count(F.lit(1)).alias("NameCount"),
            r2(stable_sum("SalesContribution")).alias("RevenueShare"),
            r2(stable_sum("PurchaseContribution")).alias("ProcurementShare"),
            r2(stable_sum("ProfitContribution")).alias("ProfitShare"))
    out = complete_labels(agg, BUCKET_LABELS, "ProductBucket", "BucketOrder",
                          zero_fill=["NameCount", "RevenueShare", "ProcurementShare", "ProfitShare"])
    return out.select("ProductBucket", "BucketOrder", F.col("NameCount").cast("bigint"), "RevenueShare",
                      "ProcurementShare", "ProfitShare")


def product_scaling_targets(packs: DataFrame) -> DataFrame:
    """Packs with sales at most P25 but margin and sell-through at least their P75."""
    s25 = interpolated_quantiles(packs, "TotalSalesDollars", [0.25], ["q"]).select("q").scalar()
    m75 = interpolated_quantiles(packs, "GrossProfitMargin", [0.75], ["q"]).select("q").scalar()
    t75 = interpolated_quantiles(packs, "SellThroughRatio", [0.75], ["q"]).select("q").scalar()
    hits = packs.filter((dbl("TotalSalesDollars") <= s25) & (F.col("GrossProfitMargin") >= m75)
                        & (F.col("SellThroughRatio") >= t75)).select(
        *PACK_KEY, "TotalSalesDollars", "GrossProfitMargin", "SellThroughRatio")
    count = hits.agg(F.count(F.lit(1))).scalar()
    return hits.withColumn("TargetCount", count.cast("bigint"))


def allocation_frame(packs: DataFrame) -> DataFrame:
    """Packs with capital efficiency, allocation score and allocation segment added."""
    p = packs.withColumn("CapitalEfficiency", F.try_divide(dbl("GrossProfit"), dbl("TotalPurchaseDollars")))
    p = min_max_scaled(p, {"_nt": "SellThroughRatio", "_nm": "GrossProfitMargin", "_ne": "CapitalEfficiency"})
    wt, wm, we = ALLOCATION_WEIGHTS
    p = p.withColumn("AllocationScore", F.lit(wt) * F.col("_nt") + F.lit(wm) * F.col("_nm")
                     + F.lit(we) * F.col("_ne")).drop("_nt", "_nm", "_ne")
    return quantile_segments(p, "AllocationScore", [0.3, 0.8], ALLOCATION_LABELS, "AllocationSegment")


def procurement_allocation(allocation: DataFrame) -> DataFrame:
    return allocation.select(*PACK_KEY, "CapitalEfficiency", "AllocationScore", "AllocationSegment")


def allocation_class_shares(allocation: DataFrame) -> DataFrame:
    """Pack count and rounded purchase share per allocation segment (three rows)."""
    agg = allocation.groupBy("AllocationSegment").agg(
        F.count(F.lit(1)).alias("PackCount"), r2(stable_sum("PurchaseContribution")).alias("ProcurementShare"))
    out = complete_labels(agg, ALLOCATION_LABELS, "AllocationSegment", "SegmentOrder",
                          zero_fill=["PackCount", "ProcurementShare"])
    return out.select("AllocationSegment", "SegmentOrder", F.col("PackCount").cast("bigint"),
                      "ProcurementShare")


def top_allocation(allocation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` packs with the highest allocation score."""
    scored = allocation.filter(F.col("AllocationScore").isNotNull()).select(*PACK_KEY, "AllocationScore")
    out = top_k(scored, [F.col("AllocationScore").desc(), F.col("Description").asc(),
                         F.col("Volume_ml").asc()], k)
    return out.select("Rank", *PACK_KEY, "AllocationScore")
