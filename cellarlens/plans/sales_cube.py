"""Sales by vendor, bottle size class and month, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Parts of a grouping: how ``GroupedBy`` names them, and their columns.
PARTS = {"vendor": "VendorNo", "size": "SizeClass", "month": "month_startdate"}


def size_class(volume: str = "Volume"):
    v = F.col(volume)
    return (F.when(v.isNull() | (v <= 0), "Unknown").when(v <= 375, "Small").when(v <= 750, "Standard")
            .when(v <= 2000, "Large").otherwise("Bulk"))


def sales_cube(sales: DataFrame) -> DataFrame:
    """Units, revenue and exact numbers of SKUs and stores for every set of vendor, size class and month.

    Priced lines count. They are read once and reduced to one row per store, SKU and month. SKUs and stores are then
    counted apart from each other, each over its own distinct rows, so that no grouping goes through all lines again.
    """
    keys = list(PARTS.values())
    cells = materialize(
        sales.filter("SalesPrice > 0").groupBy("VendorNo", size_class().alias("SizeClass"),
                                               F.trunc("SalesDate", "month").alias("month_startdate"), "ProductId", "Store")
        .agg(F.sum("SalesQuantity").alias("UnitsSold"), F.sum("SalesDollars").alias("Revenue")))
    groupings = [list(some) for n in range(len(PARTS), -1, -1) for some in combinations(PARTS, n)]
    # A row of each grouping that an input row belongs to; columns outside of it are NULL.
    labels = F.explode(F.array(*[F.struct(
        F.lit("+".join(some) or "total").alias("GroupedBy"),
        *[(F.col(c) if part in some else F.lit(None)).alias(c) for part, c in PARTS.items()]) for some in groupings])).alias("_g")
    by = [F.col(f"_g.{c}").alias(c) for c in ("GroupedBy", *keys)]
    key = ["GroupedBy", *keys]

    sums = cells.groupBy(*keys).agg(F.sum("UnitsSold").alias("UnitsSold"), F.sum("Revenue").alias("Revenue"))
    parts = [sums.select(labels, "UnitsSold", "Revenue").groupBy(*by).agg(
        F.sum("UnitsSold").alias("UnitsSold"), F.sum("Revenue").alias("Revenue"))]
    for column, name in (("ProductId", "SkuCount"), ("Store", "StoreCount")):
        different = cells.select(*keys, column).distinct().select(labels, column).groupBy(*by, column).agg(F.lit(1).alias("_one"))
        parts.append(different.groupBy(*key).agg(F.count(column).alias(name)))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part, allowMissingColumns=True)
    return joined.groupBy(*key).agg(
        F.max("UnitsSold").cast("bigint").alias("UnitsSold"), F.coalesce(F.max("Revenue"), F.lit(0)).cast("decimal(20,2)").alias("Revenue"),
        F.max("SkuCount").alias("SkuCount"), F.max("StoreCount").alias("StoreCount"))
