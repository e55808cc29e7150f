"""Price quantiles and distinct counts over all sales lines, for review at scale.

Both aggregate partially on the map side (price counts, HyperLogLog++), so a
hot SKU or store costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.5, 0.95)
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def sku_price_quantiles(sales: DataFrame) -> DataFrame:
    """Per SKU: line count and the P05, P50 and P95 of the selling price, each the price of a line.

    Lines are counted by price first. A SKU has few prices, so ranking them is exact and takes less than a sketch would.
    """
    prices = sales.filter("SalesPrice is not null").groupBy("ProductId", "SalesPrice").agg(F.count(F.lit(1)).alias("_lines"))
    sku = Window.partitionBy("ProductId")
    ranked = prices.select("ProductId", "SalesPrice", F.sum("_lines").over(sku).alias("n"),
                           F.sum("_lines").over(sku.orderBy("SalesPrice")).alias("_rank"))
    return ranked.groupBy("ProductId", "n").agg(
        *[F.min(F.when(F.col("_rank") >= F.col("n") * q, F.col("SalesPrice"))).alias(f"P{q * 100:02.0f}") for q in QUANTILES])


def store_assortment(sales: DataFrame, start: dt.date = dt.date(2024, 1, 1), months: int = 12,
                     rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per store and month of the period: exact line count and approximate distinct SKUs."""
    first = F.lit(start)
    dated = sales.filter((F.col("SalesDate") >= first) & (F.col("SalesDate") < F.add_months(first, months)))
    agg = dated.groupBy("Store", F.trunc("SalesDate", "month").alias("month_startdate")).agg(
        F.count(F.lit(1)).alias("LineCount"), F.approx_count_distinct("ProductId", rsd).alias("_d"))
    return agg.select("Store", "month_startdate", F.col("LineCount").cast("bigint"),
                      F.least(F.greatest(F.col("_d"), F.lit(1)), F.col("LineCount")).cast("bigint")
                      .alias("DistinctSkus"))
