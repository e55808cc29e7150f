"""Lazy access to the raw retail tables stored as Parquet under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_TABLES


class RetailTables:
    """The six raw tables of one retail year, read lazily from ``base_dir``.

    Each property is a plain Parquet scan; column pruning and filter pushdown
    happen when a job selects from it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir}/{name}.parquet")

    @cached_property
    def purchase_prices(self) -> DataFrame:
        return self.read("purchase_prices")

    @cached_property
    def begin_inventory(self) -> DataFrame:
        return self.read("begin_inventory")

    @cached_property
    def end_inventory(self) -> DataFrame:
        return self.read("end_inventory")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def vendor_invoice(self) -> DataFrame:
        return self.read("vendor_invoice")

    @cached_property
    def store_sales(self) -> DataFrame:
        return self.read("store_sales")

    @cached_property
    def csv_landing(self) -> DataFrame:
        return self.read("csv_landing")

    def raw(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
