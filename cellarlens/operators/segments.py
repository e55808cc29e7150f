"""Segmentation helpers: quantile segments, value counts and column selection by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import dbl
from .ranking import interpolated_quantiles
from .shares import with_shares


def quantile_segments(df: DataFrame, column: str, qs: Sequence[float], labels: Sequence[str],
                      out_col: str) -> DataFrame:
    """Label rows by the interpolated quantile edges of ``column`` (right-closed, lowest included).

    ``qs`` are the inner cut points (for example 0.3 and 0.7 for three
    segments); a value at or below the first edge gets the first label, equal
    values share a segment, and a NULL value gets a NULL label. Edges are
    computed over the non-NULL values of all rows.
    """
    if len(labels) != len(qs) + 1:
        raise ValueError("need one more label than cut points")
    names = [f"e{i}" for i in range(len(qs))]
    edges = interpolated_quantiles(df, column, qs, names).select(F.struct(*names)).scalar()
    x = dbl(column)
    seg = F.when(x.isNull(), F.lit(None).cast("string"))
    for name, label in zip(names, labels):
        seg = seg.when(x <= edges[name], F.lit(label))
    return df.withColumn(out_col, seg.otherwise(F.lit(labels[-1])))


def value_counts(df: DataFrame, column: str, normalize: bool = False) -> DataFrame:
    """Rows per non-NULL value of ``column`` (or their percent share), most frequent first."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        counts = with_shares(counts, {"share": "count"})
    return counts.orderBy(F.col("count").desc(), F.col(column).asc())


def columns_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Project the numeric (``kind='numeric'``) or text (``kind='text'``) columns, minus ``exclude``."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError("kind must be 'numeric' or 'text'")
    return df.select(*[c for c in keep if c not in set(exclude)])
