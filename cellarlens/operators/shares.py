"""Shares of a total, min-max scaling, label completion and wide-to-long reshaping.

Global totals are scalar subqueries over the same frame: one small
aggregate job whose single value is inlined into the row expressions. No
unpartitioned window and no join is needed to attach them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import dbl, decimal_total, r2, stable_sum


def totals(df: DataFrame, columns: Sequence[str]) -> Column:
    """A scalar struct column ``{c: sum(c)}`` over all rows of ``df``."""
    def total(c: str):
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            return stable_sum(c)
        return decimal_total(c)
    return df.agg(F.struct(*[total(c).alias(c) for c in columns]).alias("_t")).scalar()


def with_shares(df: DataFrame, shares: Mapping[str, str], rounded: bool = False) -> DataFrame:
    """Add ``out = value * 100 / total(value)`` for each ``{out: value}``.

    NULL when the total is 0. With ``rounded`` the share is rounded half to
    even to two places.
    """
    tot = totals(df, list(shares.values()))
    cols = {}
    for out, value in shares.items():
        share = F.try_divide(dbl(value) * F.lit(100.0), tot[value])
        cols[out] = r2(share) if rounded else share
    return df.withColumns(cols)


def min_max_scaled(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``out = (x - min x) / (max x - min x)`` for each ``{out: x}``.

    NULL when the column is constant or ``x`` is NULL (never an error).
    """
    stats = df.agg(F.struct(*[F.min(dbl(c)).alias(f"mn_{c}") for c in columns.values()],
                            *[F.max(dbl(c)).alias(f"mx_{c}") for c in columns.values()])
                   .alias("_s")).scalar()
    cols = {}
    for out, c in columns.items():
        lo, hi = stats[f"mn_{c}"], stats[f"mx_{c}"]
        cols[out] = F.try_divide(dbl(c) - lo, hi - lo)
    return df.withColumns(cols)


def label_table(spark, labels: Sequence[str], label_col: str, order_col: str) -> DataFrame:
    """A small ``(label, 1-based order)`` table listing every class of a segmentation."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels, start=1)],
                                 f"{label_col} string, {order_col} int")


def complete_labels(agg: DataFrame, labels: Sequence[str], label_col: str, order_col: str,
                    zero_fill: Sequence[str] = ()) -> DataFrame:
    """Keep every class in label order: classes without rows appear, ``zero_fill`` columns as 0."""
    lt = label_table(agg.sparkSession, labels, label_col, order_col)
    out = lt.join(agg.filter(F.col(label_col).isNotNull()), label_col, "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)))
    return out


def metrics_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                 metric_col: str = "Metric", value_col: str = "Value") -> DataFrame:
    """Wide to long: one row per id and metric, values cast to double."""
    casted = df.select(*ids, *[dbl(m).alias(m) for m in metrics])
    return casted.unpivot(list(ids), list(metrics), metric_col, value_col)
