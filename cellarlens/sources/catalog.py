"""Catalog set-up and CSV file reading for the raw and derived tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .landing import field_text, split_fields, typed_value
from .schemas import DERIVED_TABLES, RAW_TABLES, derived_schema, raw_schema


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str,
                  tables: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> list[str]:
    """Create the database and each typed Parquet table at ``location/<table>`` if absent.

    Raw and derived tables get their fixed schemas; with ``partition_by``
    (for example ``['batch']`` for loaded deliveries) those string columns are
    added as partition columns. Existing tables are left as they are.
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name in tables or (*RAW_TABLES, *DERIVED_TABLES):
        schema = derived_schema(name) if name in DERIVED_TABLES else raw_schema(name)
        cols = _columns_ddl(schema)
        if partition_by:
            cols += ", " + ", ".join(f"`{p}` string" for p in partition_by)
        parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{parts} "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        created.append(f"{database}.{name}")
    return created


def create_switched_table(spark: SparkSession, database: str, name: str, schema: T.StructType, root: str,
                          partition_by: Sequence[str] = ()) -> str:
    """Create a typed table, if absent, whose contents ``switch_contents`` replaces; its qualified name.

    Partitions are found in the folder that the table points at, not listed in the catalog, so that one change of this
    folder changes all of them. ``partition_by`` names columns of ``schema``.
    """
    table, setting = f"`{database}`.`{name}`", "spark.sql.hive.manageFilesourcePartitions"
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    given = spark.conf.get(setting)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.conf.set(setting, "false")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(schema)}) USING parquet{parts} "
                  f"LOCATION '{root.rstrip('/')}/{name}/empty'")
    finally:
        spark.conf.set(setting, given)
    return table


def switch_contents(df: DataFrame, table: str, root: str, partition_by: Sequence[str] = ()) -> None:
    """Replace all rows of a table at once: write them to a new folder, then point the table at it.

    Queries see the old or the new rows, never a part. A failed write leaves the table as it is. Old folders stay, as
    running queries may still read them; let the storage expire them.
    """
    folder = f"{root.rstrip('/')}/{table.split('.')[-1].strip('`')}/{uuid.uuid4().hex}"
    # Balanced by partition: few files in each, and a large one is written by several tasks.
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(folder)
    df.sparkSession.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read delivered CSV files of a raw table: header skipped, fields bound by position.

    Lines are split and their fields cleaned and typed by the same rules as landed lines: trimmed, blank or unquoted
    ``NULL`` / ``\\N`` as NULL, numbers rounded half away from zero, strict year-month-day dates. Short rows get NULL
    trailing fields. Raises ``KeyError`` for an unknown table.
    """
    schema = raw_schema(table)
    # One column for the whole line: no separator or quote of the reader's own can occur in it.
    lines = (spark.read.schema("line string")
             .options(header=True, sep="\u0001", quote="\u0000", escape="\u0000", mode="PERMISSIVE", nullValue="\u0000",
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
             .csv(path))
    fields = lines.select(split_fields(F.coalesce("line", F.lit(""))).alias("_f"))
    return fields.select(*[typed_value(field_text(F.try_element_at("_f", F.lit(i))), f.dataType).alias(f.name)
                           for i, f in enumerate(schema.fields, start=1)])
