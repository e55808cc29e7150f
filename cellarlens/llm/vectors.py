"""Shared steps of the vector searches: usable vectors, blocks, Arrow conversion, best rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def spread(id_column: Column, blocks: int, seed: int = 3) -> Column:
    """A block number from 0, the same for equal ids."""
    return F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(blocks)).cast("int")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long, non-null lists as a matrix."""
    flat = column.combine_chunks()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.chunk(0)
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def repeats(ids: np.ndarray) -> int:
    """How many rows have an id that an earlier row has too."""
    return len(ids) - len(np.unique(ids))


def top_rows(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of different ids, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -score))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest scores of each query with their rank; ties go to the smaller ``vec_id``.

    A pair that was found several times counts once, with its highest score.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
