"""Bringing the stored SKU summary up to date with delivered lines, for the SKUs that they touch.

Two tables hold the state. ``totals`` has what each batch adds to the totals of a SKU, in one partition per batch:
applying a batch again replaces its own partition, so no batch counts twice, and their order doesn't matter.
``product_summary`` is only ever appended to: a merge writes new rows for the SKUs it touches under a higher revision, and
the highest revision of a SKU counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import marts

BASE = "base"
_SUMS = {"_buys": "bigint", "_sells": "bigint", "TotalQuantityPurchased": "bigint", "TotalPurchaseDollars": "decimal(20,2)",
         "TotalQuantitySold": "bigint", "TotalSalesDollars": "decimal(20,2)", "_worth": "decimal(30,2)"}


def line_totals(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """What priced lines add to the totals of each batch and SKU.

    Lines are chosen within the sums: a filter on delivered lines would parse each of them again for every test.
    """
    buys = F.col("ProductId").isNotNull() & (F.col("PurchasePrice") > 0)
    bought = purchases.groupBy("batch", "ProductId").agg(
        F.count_if(buys).alias("_buys"), F.sum(F.when(buys, F.col("Quantity"))).alias("TotalQuantityPurchased"),
        F.sum(F.when(buys, F.col("Dollars"))).alias("TotalPurchaseDollars")).filter("_buys > 0")
    sells = F.col("ProductId").isNotNull() & (F.col("SalesPrice") > 0)
    sold = sales.groupBy("batch", "ProductId").agg(
        F.count_if(sells).alias("_sells"), F.sum(F.when(sells, F.col("SalesQuantity"))).alias("TotalQuantitySold"),
        F.sum(F.when(sells, F.col("SalesDollars"))).alias("TotalSalesDollars"),
        F.sum(F.when(sells, F.col("SalesQuantity") * F.col("SalesPrice"))).alias("_worth")).filter("_sells > 0")
    both = bought.unionByName(sold, allowMissingColumns=True)
    return both.groupBy("ProductId", "batch").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()])


def _summary(master: DataFrame, totals: DataFrame) -> DataFrame:
    """Summary rows from totals of any number of batches."""
    sums = totals.groupBy("ProductId").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()])
    price = F.round(F.try_divide("_worth", "TotalQuantitySold"), 2).cast("decimal(10,2)")
    traded = sums.filter("_buys > 0 and _sells > 0").withColumn("SalesPrice", price).drop("_buys", "_sells", "_worth")
    return marts.summary_rows(master, traded)


def _read(spark: SparkSession, path: str) -> DataFrame:
    # Batch names stay text, also where they look like numbers.
    return spark.read.schema("ProductId long, " + ", ".join(f"{c} {kind}" for c, kind in _SUMS.items()) + ", batch string").parquet(path)


def store_summary(master: DataFrame, purchases: DataFrame, sales: DataFrame, root: str) -> None:
    """Start anew: store the totals and the summary of the base tables, and forget all batches."""
    base = F.lit(BASE)
    line_totals(purchases.withColumn("batch", base), sales.withColumn("batch", base)).write.mode("overwrite").partitionBy("batch").parquet(f"{root}/totals")
    summary = _summary(master, _read(master.sparkSession, f"{root}/totals"))
    summary.withColumn("revision", F.lit(0)).write.mode("overwrite").parquet(f"{root}/product_summary")


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary as it stands: of each SKU, the rows of its highest revision."""
    rows = spark.read.parquet(f"{root}/product_summary")
    latest = rows.groupBy("ProductId").agg(F.max("revision").alias("revision"))
    return rows.join(latest, ["ProductId", "revision"], "left_semi").select(*marts.SUMMARY_COLUMNS)


def merge_delivery(master: DataFrame, purchases: DataFrame, sales: DataFrame, root: str) -> DataFrame:
    """Merge delivered lines, which name their ``batch``, into the stored summary; the SKUs they touch, with ``Change``.

    Only SKUs whose totals change get new rows. ``Change`` is 'new' where the base alone gives a SKU no summary row, else
    'changed'. Batches that were applied before change nothing and are told again in the same way.
    """
    spark = master.sparkSession
    delivered = materialize(line_totals(purchases, sales))
    before = _read(spark, f"{root}/totals")
    key, sums = ["ProductId", "batch"], list(_SUMS)
    known = before.select(*key, F.struct(*sums).alias("_known"))
    fresh = delivered.join(known, key, "left").filter(~F.struct(*sums).eqNullSafe(F.col("_known"))).select("ProductId").distinct()
    fresh = materialize(fresh)
    delivered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/totals")
    totals = _read(spark, f"{root}/totals")
    if not fresh.isEmpty():
        last = spark.read.parquet(f"{root}/product_summary").agg(F.max("revision")).first()[0] or 0
        rows = _summary(master, totals.join(fresh, "ProductId", "left_semi"))
        rows.withColumn("revision", F.lit(last + 1)).write.mode("append").parquet(f"{root}/product_summary")
    touched = delivered.select("ProductId").distinct()
    old = totals.filter((F.col("batch") == BASE) & (F.col("_buys") > 0) & (F.col("_sells") > 0)).select("ProductId", F.lit("changed").alias("_change"))
    found = stored_summary(spark, root).join(touched, "ProductId", "left_semi").join(old, "ProductId", "left")
    first, *others = marts.SUMMARY_COLUMNS
    return found.select(first, F.coalesce("_change", F.lit("new")).alias("Change"), *others)
