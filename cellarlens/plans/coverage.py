"""Which purchase and sales lines the SKU summary counts, and which it leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("unpriced", "unknown", "one-sided", "repeated", "counted")
#: Columns of price, units and dollars by table.
LINES = {"purchases": ("PurchasePrice", "Quantity", "Dollars"), "store_sales": ("SalesPrice", "SalesQuantity", "SalesDollars")}


def summary_coverage(master: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines, units and dollars of both tables by what becomes of them in the SKU summary.

    A line is 'unpriced' without a price above 0; 'unknown' if the master lacks its SKU; 'one-sided' if the other table has
    no priced line of it; 'repeated' if the master has it several times, so that the summary counts the line as often; else
    'counted'. ``SummaryDollars`` add up to the summary's own totals. All ten rows are returned, also without lines.

    What becomes of a line depends on its SKU and on whether it is priced, so lines are added up by these before any join.
    """
    facts = None
    for name, (price, units, dollars) in LINES.items():
        lines = (purchases if name == "purchases" else sales).groupBy("ProductId", F.coalesce(F.col(price) > 0, F.lit(False)).alias("_priced")).agg(
            F.count(F.lit(1)).alias("LineCount"), F.sum(units).alias("Units"), F.sum(dollars).alias("Dollars"))
        lines = lines.withColumn("table_name", F.lit(name))
        facts = lines if facts is None else facts.unionByName(lines)
    sides = facts.filter("_priced").groupBy("ProductId").agg((F.count(F.lit(1)) == len(LINES)).alias("_both"))
    rows = master.groupBy("ProductId").agg(F.count(F.lit(1)).alias("_rows"))
    outcome = (F.when(~F.col("_priced"), "unpriced").when(F.col("_rows").isNull(), "unknown").when(~F.col("_both"), "one-sided")
               .when(F.col("_rows") > 1, "repeated").otherwise("counted"))
    told = facts.join(rows, "ProductId", "left").join(sides, "ProductId", "left").withColumn("Outcome", outcome)
    times = F.when(F.col("Outcome").isin("repeated", "counted"), F.col("_rows")).otherwise(0)
    money = "decimal(20,2)"
    every = master.sparkSession.createDataFrame([(t, o) for t in LINES for o in OUTCOMES], "table_name string, Outcome string")
    none = every.select("table_name", "Outcome", *[F.lit(0).alias(c) for c in ("LineCount", "Units", "Dollars", "SummaryDollars")])
    return (told.select("table_name", "Outcome", "LineCount", "Units", "Dollars", (F.col("Dollars") * times).alias("SummaryDollars"))
            .unionByName(none).groupBy("table_name", "Outcome").agg(
                F.sum("LineCount").cast("bigint").alias("LineCount"), F.coalesce(F.sum("Units"), F.lit(0)).cast("bigint").alias("Units"),
                *[F.coalesce(F.sum(c), F.lit(0)).cast(money).alias(c) for c in ("Dollars", "SummaryDollars")]))
