"""Cost of goods sold first in, first out, from ranges of running quantities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .marts import DEFAULT_PERIOD_MONTHS, DEFAULT_PERIOD_START

_COST, _UNITS = "decimal(10,2)", "decimal(18,0)"


def stock_layers(master: DataFrame, opening: DataFrame, purchases: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Units of one SKU that came in together at one cost, with how many units came in before them.

    Opening stock is the first layer, at the SKU's highest cost in the master; then come the received lines by day, on one
    day cheapest first. Lines of one day and cost are one layer, so a SKU that holds most lines has few layers.
    """
    first = F.lit(start)
    cost = master.groupBy("ProductId").agg(F.coalesce(F.max("PurchasePrice"), F.lit(0)).cast(_COST).alias("_cost"))
    held = opening.groupBy("ProductId").agg(F.sum("onHand").cast(_UNITS).alias("_units"))
    initial = held.join(cost, "ProductId").select("ProductId", F.lit(None).cast("date").alias("_day"), "_cost", "_units")
    received = (purchases.filter((F.col("ReceivingDate") >= first) & (F.col("ReceivingDate") < F.add_months(first, months)) & (F.col("Quantity") > 0))
                .groupBy("ProductId", F.col("ReceivingDate").alias("_day"), F.coalesce("PurchasePrice", F.lit(0)).cast(_COST).alias("_cost"))
                .agg(F.sum("Quantity").cast(_UNITS).alias("_units")))
    before = Window.partitionBy("ProductId").orderBy("_day", "_cost").rowsBetween(Window.unboundedPreceding, -1)
    return (initial.filter("_units > 0").unionByName(received)
            .withColumn("_before", F.coalesce(F.sum("_units").over(before), F.lit(0)).cast(_UNITS)))


def fifo_inventory_cost(master: DataFrame, opening: DataFrame, purchases: DataFrame, sales: DataFrame,
                        start: dt.date = DEFAULT_PERIOD_START, months: int = DEFAULT_PERIOD_MONTHS) -> DataFrame:
    """Units sold, their cost first in, first out, and the value of the stock left, per master SKU and month.

    The units sold up to a month's end are taken from the oldest layers; what lies between two month ends is the month's
    cost of goods. ``UncostedUnits`` were sold beyond all units that came in during the period. ``StockValue`` is the cost
    of what came in up to the month's end less the cost of all units sold so far; it is negative where sales ran ahead.

    One aggregation over the layers gives all months, and all steps keep the partitioning by SKU.
    """
    first = F.lit(start)
    until = [F.add_months(first, i + 1) for i in range(months)]
    sold = (sales.filter((F.col("SalesDate") >= first) & (F.col("SalesDate") < until[-1])).groupBy("ProductId")
            .agg(*[F.sum(F.when(F.col("SalesDate") < end, F.col("SalesQuantity"))).alias(f"_s{i}") for i, end in enumerate(until)]))
    skus = master.select("ProductId").distinct().join(sold, "ProductId", "left")
    skus = skus.select("ProductId", *[F.coalesce(f"_s{i}", F.lit(0)).cast(_UNITS).alias(f"_s{i}") for i in range(months)])
    layers = skus.join(stock_layers(master, opening, purchases, start, months), "ProductId", "left")

    def cost_of(units):
        return F.coalesce(F.sum(units * F.col("_cost")), F.lit(0)).cast("decimal(30,2)")

    none = F.lit(0).cast(_UNITS)
    taken = [F.least(F.greatest(F.col(f"_s{i}") - F.col("_before"), none), F.col("_units")) for i in range(months)]
    came = [F.when(F.col("_day").isNull() | (F.col("_day") < end), F.col("_units")) for end in until]
    costs = layers.groupBy("ProductId").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).alias("_all"),
        *[F.first(f"_s{i}").alias(f"_s{i}") for i in range(months)],
        *[cost_of(units).alias(f"_f{i}") for i, units in enumerate(taken)],
        *[cost_of(units).alias(f"_c{i}") for i, units in enumerate(came)])
    rows = [F.struct(
        F.add_months(first, i).alias("month_startdate"),
        (F.col(f"_s{i}") - (F.col(f"_s{i - 1}") if i else 0)).cast("bigint").alias("UnitsSold"),
        (F.col(f"_f{i}") - (F.col(f"_f{i - 1}") if i else 0)).cast("decimal(20,2)").alias("CostOfGoods"),
        F.greatest(F.col(f"_s{i}") - F.col("_all"), F.lit(0)).cast("bigint").alias("UncostedUnits"),
        (F.col(f"_c{i}") - F.col(f"_f{i}")).cast("decimal(20,2)").alias("StockValue")) for i in range(months)]
    return costs.select("ProductId", F.inline(F.array(*rows)))
