"""The whole load: delivered CSV files into catalog tables, and the two derived tables built on them."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.catalog import create_switched_table, read_raw_csv, switch_contents
from ..sources.landing import target_name
from ..sources.schemas import LANDING_FILES, derived_schema, raw_schema
from . import marts

MONTH = "month_startdate"
#: Tables in parts by month, with the date that decides; a query for one month reads its part only.
MONTH_OF = {"sales": "SalesDate", "purchases": "ReceivingDate", "product_monthly_inventory": MONTH}
log = logging.getLogger(__name__)


def _schemas() -> dict[str, T.StructType]:
    """All tables with their columns; the month comes last where the raw columns lack it."""
    out = {target_name(f): raw_schema(table) for f, table in LANDING_FILES.items()}
    out = {name: schema.add(MONTH, T.DateType()) if name in MONTH_OF else schema for name, schema in out.items()}
    return out | {name: derived_schema(name) for name in ("product_summary", "product_monthly_inventory")}


def _delivered(spark: SparkSession, path: str | None, table: str) -> DataFrame:
    """The rows of delivered files, none where nothing was delivered."""
    if path:
        try:
            return read_raw_csv(spark, path, table)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.createDataFrame([], raw_schema(table))


def refresh_warehouse(spark: SparkSession, files: Mapping[str, str], database: str, root: str) -> DataFrame:
    """Load delivered CSV files and rebuild the SKU summary and the monthly ledger from them.

    ``files`` gives the path or pattern of each delivered file by its name, such as ``sales.csv``. The eight typed tables
    of ``database`` are created under ``root`` if absent, and each is replaced whole, so a second run, also after one that
    stopped, leaves the same rows. A table whose load fails is logged and keeps its rows; the others go on.

    Returns ``table_name``, ``month_startdate`` (NULL for tables that aren't parted by month) and ``rows_stored``, counted
    in the tables after the run. A table without rows has one row with 0.
    """
    schemas = _schemas()
    parts = {name: [MONTH] if name in MONTH_OF else [] for name in schemas}
    tables = {name: create_switched_table(spark, database, name, schema, root, parts[name]) for name, schema in schemas.items()}

    def load(name: str, build) -> None:
        try:
            rows = build()
            if name in MONTH_OF:
                rows = rows.withColumn(MONTH, F.trunc(MONTH_OF[name], "month"))
            switch_contents(rows, tables[name], root, parts[name])
        except (PySparkException, Py4JJavaError):
            log.exception("%s keeps its earlier rows", name)

    for file_name, table in LANDING_FILES.items():
        load(target_name(file_name), lambda: _delivered(spark, files.get(file_name), table))
    read = {name: spark.table(table) for name, table in tables.items()}
    load("product_summary", lambda: marts.product_summary(read["purchase_prices"], read["purchases"], read["sales"]))
    load("product_monthly_inventory", lambda: marts.monthly_inventory_ledger(
        read["purchase_prices"], read["begin_inventory"], read["purchases"], read["sales"]))

    counts = None
    for name, table in tables.items():
        month = F.col(MONTH) if name in MONTH_OF else F.lit(None).cast("date")
        found = spark.table(table).groupBy(month.alias(MONTH)).agg(F.count(F.lit(1)).alias("rows_stored"))
        found = found.select(F.lit(name).alias("table_name"), MONTH, "rows_stored")
        counts = found if counts is None else counts.unionByName(found)
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(counts, "table_name", "left").fillna(0, ["rows_stored"]).select("table_name", MONTH, "rows_stored")
