"""Incremental sales aggregates over a stream of sales lines.

Both jobs read sales lines with the file stream source, keep their
aggregation state in Spark's state store and record progress in a
checkpoint folder, so a restart after a stop resumes from the last
committed batch: no line is lost or counted twice.

- ``stream_sales_totals``: per-SKU totals of priced lines, complete output
  mode; after each batch the whole totals table (one row per SKU, bounded
  by the catalogue) is rewritten.
- ``stream_monthly_movements``: units sold per SKU and month, in the same
  way. The state has at most one row per SKU and month of the period, so it
  needs no watermark, and a line counts however late it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import raw_schema


def sales_line_stream(spark: SparkSession, source_dir: str, file_glob: str = "store_sales*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines as a stream from the Parquet files or folders of part files in ``source_dir`` that match ``file_glob``."""
    reader = spark.readStream.schema(raw_schema("store_sales"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def sales_totals_aggregate(lines: DataFrame) -> DataFrame:
    """Per-SKU priced-line count, units, dollars and the unit-weighted average price."""
    agg = lines.filter(F.col("SalesPrice") > 0).groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("LineCount"),
        F.sum("SalesQuantity").alias("TotalQuantitySold"),
        F.sum("SalesDollars").alias("TotalSalesDollars"),
        F.sum(F.col("SalesQuantity") * F.col("SalesPrice")).alias("_value"))
    return agg.select(
        "ProductId", F.col("LineCount").cast("bigint"), F.col("TotalQuantitySold").cast("bigint"),
        F.col("TotalSalesDollars").cast("decimal(20,2)"),
        F.round(F.try_divide(F.col("_value"), F.col("TotalQuantitySold")), 2).cast("decimal(10,2)")
        .alias("SalesPrice"))


def stream_sales_totals(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True):
    """Start the totals query; the totals table at ``table_dir`` is rewritten after each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (sales_totals_aggregate(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_movements_aggregate(lines: DataFrame, start: dt.date = dt.date(2024, 1, 1), months: int = 12) -> DataFrame:
    """Units sold and line count per SKU and month of the period."""
    first = F.lit(start)
    in_period = (F.col("SalesDate") >= first) & (F.col("SalesDate") < F.add_months(first, months))
    month = F.trunc("SalesDate", "month").alias("month_startdate")
    return lines.filter(in_period).groupBy("ProductId", month).agg(
        F.sum("SalesQuantity").cast("bigint").alias("SalesQuantity"), F.count(F.lit(1)).alias("LineCount"))


def stream_monthly_movements(lines: DataFrame, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True, **period):
    """Start the monthly movements query; the table at ``table_dir`` is rewritten after each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (monthly_movements_aggregate(lines, **period).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_movements(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row per SKU and month."""
    return spark.read.parquet(table_dir)
