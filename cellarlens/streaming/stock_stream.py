"""Stock of every store and SKU, kept current from two streams: received purchase lines and sales lines.

Both streams run in one query, with one state and one record of progress, so a restart goes on where both had stopped.
The state has one row per store and SKU; a line counts however late it comes. Each batch writes only the rows that it
changed, into a partition of its own, which a repeated batch replaces. The latest row of a store and SKU counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import raw_schema

PAIR = ["Store", "ProductId"]
_VALUES = "UnitsReceived bigint, UnitsSold bigint, LastReceived date, LastSold date"


def line_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of a raw table as a stream from its Parquet file, or from part files as they arrive."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def stock_movements(purchases: DataFrame, sales: DataFrame, start: dt.date) -> DataFrame:
    """Units in and out, and the latest day of each, per store and SKU from ``start`` on."""
    moves = [lines.filter(F.col(day) >= start).select(*PAIR, F.col(units).cast("bigint").alias(f"_{way}"), F.col(day).alias(f"_{way}_day"))
             for lines, day, units, way in ((purchases, "ReceivingDate", "Quantity", "in"), (sales, "SalesDate", "SalesQuantity", "out"))]
    none = F.lit(0).cast("bigint")
    return moves[0].unionByName(moves[1], allowMissingColumns=True).groupBy(*PAIR).agg(
        F.coalesce(F.sum("_in"), none).alias("UnitsReceived"), F.coalesce(F.sum("_out"), none).alias("UnitsSold"),
        F.max("_in_day").alias("LastReceived"), F.max("_out_day").alias("LastSold"))


def stream_stock(purchases: DataFrame, sales: DataFrame, table_dir: str, checkpoint_dir: str, start: dt.date = dt.date(2024, 1, 1),
                 available_now: bool = True):
    """Start the query; after each batch, the rows that it changed are in the table at ``table_dir``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = (stock_movements(purchases, sales, start).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_stock(spark: SparkSession, table_dir: str, opening: DataFrame) -> DataFrame:
    """Units received, sold and on hand, as of the last batch, of each store and SKU that moved or had opening stock."""
    rows = spark.read.schema(f"Store bigint, ProductId bigint, {_VALUES}, batch bigint").parquet(table_dir)
    columns = [c.split()[0] for c in _VALUES.split(", ")]
    latest = rows.groupBy(*PAIR).agg(F.max_by(F.struct(*columns), "batch").alias("_now")).select(*PAIR, "_now.*")
    held = opening.groupBy(*PAIR).agg(F.coalesce(F.sum("onHand"), F.lit(0)).alias("_opening"))
    none = F.lit(0).cast("bigint")
    full = latest.join(held, PAIR, "full").withColumns({c: F.coalesce(c, none) for c in ("UnitsReceived", "UnitsSold", "_opening")})
    on_hand = (F.col("_opening") + F.col("UnitsReceived") - F.col("UnitsSold")).cast("bigint")
    return full.select(*PAIR, "UnitsReceived", "UnitsSold", on_hand.alias("OnHand"), "LastReceived", "LastSold")
