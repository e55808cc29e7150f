"""Reading the corpus tables and writing intermediates to shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, output_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it back.

    Like a reliable checkpoint, the rows survive lost executors and later plans
    start from them; unlike one, they are compressed, their columns are pruned
    and their size is known when Spark chooses a join.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark, output_root(spark) + "/_checkpoints")
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_own_ids(docs: DataFrame, given: str) -> DataFrame:
    """``docs`` with a unique ``doc_id`` for each row, in the order of the old one, which the new column ``given`` keeps.

    Ids that are unique and not null stay as they are; else all rows are numbered, those without an id last.
    """
    kept = docs.withColumn(given, F.col("doc_id"))
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return kept
    # The second key lets many rows with the same id be sorted by several tasks.
    order = [F.col(given).asc_nulls_last(), F.monotonically_increasing_id()]
    return stored(kept.sort(*order).withColumn("doc_id", F.monotonically_increasing_id()))
