"""Weekly demand per SKU: a forecast with its past error, and the response to price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mondays of the first sales week, the first week of the backtest and the first week after the data.
FIRST_WEEK, BACKTEST, FUTURE = dt.date(2024, 1, 1), dt.date(2024, 12, 2), dt.date(2024, 12, 30)


def demand_forecast(sales: DataFrame, start: dt.date = FIRST_WEEK, backtest: dt.date = BACKTEST,
                    future: dt.date = FUTURE, weeks: int = 4, history: int = 8) -> DataFrame:
    """Units per SKU and week, forecast as the mean of the ``history`` weeks before each phase.

    The 'backtest' phase shows what would have been forecast for the last known weeks beside what was sold; it uses no
    line from these weeks. SKUs that sold between ``start`` and ``backtest`` have rows. One aggregation reads the sales once.
    """
    def units(begin: dt.date, count: int):
        until = begin + dt.timedelta(weeks=count)
        inside = (F.col("SalesDate") >= begin) & (F.col("SalesDate") < until)
        return F.coalesce(F.sum(F.when(inside, F.col("SalesQuantity"))), F.lit(0)).cast("bigint")

    phases = {"backtest": backtest, "future": future}
    per_sku = (sales.filter((F.col("SalesDate") >= start) & (F.col("SalesDate") < future)).groupBy("ProductId").agg(
        F.min("SalesDate").alias("_first"),
        *[units(first - dt.timedelta(weeks=history), history).alias(f"_{phase}") for phase, first in phases.items()],
        *[units(backtest + dt.timedelta(weeks=i), 1).alias(f"_sold{i}") for i in range(weeks)])
        .filter(F.col("_first") < backtest))
    rows = [F.struct(F.lit(first + dt.timedelta(weeks=i)).alias("WeekStart"), F.lit(phase).alias("Phase"),
                     (F.col(f"_sold{i}") if phase == "backtest" else F.lit(None).cast("bigint")).alias("ActualUnits"),
                     F.greatest(F.col(f"_{phase}") / F.lit(float(history)), F.lit(0.0)).alias("ForecastUnits"))
            for phase, first in phases.items() for i in range(weeks)]
    return per_sku.select("ProductId", F.inline(F.array(*rows)))


def price_elasticity(sales: DataFrame, start: dt.date = FIRST_WEEK, end: dt.date = FUTURE) -> DataFrame:
    """Least-squares slope of log units on log price over a SKU's weeks, with its squared correlation.

    A week's price is its unit-weighted mean in whole cents. Weeks without positive units and price are left out. With a
    single price there is no slope; with steady units it is 0 and the correlation is NULL.
    """
    week = F.floor(F.date_diff("SalesDate", F.lit(start)) / 7)
    paid = (F.col("SalesQuantity") * F.col("SalesPrice") * 100).cast("bigint")
    weekly = (sales.filter((F.col("SalesDate") >= start) & (F.col("SalesDate") < end) & (F.col("SalesPrice") > 0))
              .groupBy("ProductId", week.alias("_week"))
              .agg(F.sum("SalesQuantity").alias("_units"), F.sum(paid).alias("_paid"))
              .filter("_units > 0")
              .withColumn("_cents", F.expr("(2 * _paid + _units) div (2 * _units)"))  # halves round up
              .filter("_cents > 0"))
    x, y = F.log(F.col("_cents") / F.lit(100.0)), F.log(F.col("_units").cast("double"))
    fit = weekly.groupBy("ProductId").agg(
        F.count(F.lit(1)).cast("int").alias("Weeks"), F.countDistinct("_cents").cast("int").alias("PriceLevels"),
        F.regr_slope(y, x).alias("_slope"), F.regr_r2(y, x).alias("_r2"),
        (F.min("_units") == F.max("_units")).alias("_steady"))
    priced = F.col("PriceLevels") > 1
    return fit.select(
        "ProductId", "Weeks", "PriceLevels",
        F.when(priced & F.col("_steady"), 0.0).when(priced, F.col("_slope")).alias("Elasticity"),
        F.when(priced & ~F.col("_steady"), F.col("_r2")).alias("RSquared"))
