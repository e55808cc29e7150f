"""Exact global positions, running sums and quantiles without a single-partition window.

A window with no PARTITION BY moves every row to one task. Instead, rows are
assigned to value ranges whose boundaries come from an approximate quantile
sketch (bounded memory). Each range is ordered by its own task; per-range
row counts and sums, a table of (groups x ranges) rows, give the offsets that
turn range-local positions and running sums into global ones. The sketch only
affects balance, never the result: positions and sums are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import EXACT_SUM_TYPE, dbl

_SKETCH_ACCURACY = 200


def _range_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return max(1, int(requested))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8, min(parts, 4096))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def ordered_positions(df: DataFrame, key: str, *, descending: bool = False,
                      tiebreak: Sequence[str] = (), partition_by: Sequence[str] = (),
                      running: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add the exact position of each row in a total order, per group.

    Order: ``key`` ascending (or descending), NULL keys last, then ``tiebreak``
    columns ascending. Adds ``_pos`` (1-based), ``_n`` (rows in the group) and,
    for each column ``c`` in ``running``, ``cum_c`` (the sum of ``c`` over the
    rows up to and including this one) and ``tot_c`` (its group total).
    """
    part = list(partition_by)
    n_ranges = _range_count(df, ranges)
    sk = dbl(key)
    if descending:
        sk = -sk
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    work = df.withColumn("_sk", sk)
    if fractions:
        # The sketch only balances the ranges, so its accuracy follows the range count.
        sketch = F.percentile_approx("_sk", fractions, max(_SKETCH_ACCURACY, 20 * n_ranges))
        if part:
            bounds = work.groupBy(*part).agg(sketch.alias("_bounds"))
            work = null_safe_join(work, bounds, part, "left")
        else:
            work = work.withColumn("_bounds", work.agg(sketch.alias("_bounds")).scalar())
        in_range = F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_sk"))), F.lit(0))
    else:
        in_range = F.lit(0)
    work = work.withColumn("_rng", F.when(F.col("_sk").isNull(), F.lit(n_ranges)).otherwise(in_range))
    if fractions:
        work = work.drop("_bounds")

    floating = {c for c in running
                if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))}
    # Running sums of doubles are accumulated exactly (fixed point), so they do not depend on the
    # range boundaries or on the order in which partial sums are combined.
    work = work.withColumns({c: F.col(c).cast(EXACT_SUM_TYPE) for c in floating})
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(f"_rs_{c}") for c in running]
    per_range = work.groupBy(*part, "_rng").agg(F.count(F.lit(1)).alias("_rc"), *sums)
    before = (Window.partitionBy(*part).orderBy("_rng")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*part)
    offsets = per_range.select(
        *part, "_rng",
        F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_off"),
        F.sum("_rc").over(whole).alias("_n"),
        *[F.coalesce(F.sum(f"_rs_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running],
        *[F.sum(f"_rs_{c}").over(whole).alias(f"tot_{c}") for c in running],
    )
    joined = null_safe_join(work, offsets, part + ["_rng"], "inner")
    order = [F.col("_sk").asc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    w = Window.partitionBy(*part, "_rng").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_pos", F.col("_off") + F.row_number().over(w))
    for c in running:
        cum = F.col(f"_off_{c}") + F.sum(c).over(upto)
        if c in floating:
            # One digit of headroom so the fixed-point addition keeps all decimal places.
            cum = F.col(f"_off_{c}").cast("decimal(37,18)") + F.sum(c).over(upto).cast("decimal(37,18)")
        out = out.withColumn(f"cum_{c}", cum)
    for c in floating:
        out = out.withColumns({c: F.col(c).cast("double"), f"cum_{c}": F.col(f"cum_{c}").cast("double"),
                               f"tot_{c}": F.col(f"tot_{c}").cast("double")})
    drop = ["_sk", "_rng", "_off"] + [f"_off_{c}" for c in running]
    return out.drop(*drop)


def _value_positions(df: DataFrame, value: str, part: list[str], ranges: int | None) -> DataFrame:
    """Distinct non-NULL values per group with the 1-based sorted positions they cover.

    Values are counted first, so partial aggregation collapses a value that
    many rows share before anything is shuffled or sorted. ``_first`` and
    ``_last`` are the positions the value occupies in the sorted rows; ``_n``
    is the group's row count.
    """
    counted = (df.select(*part, dbl(value).alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*part, "_v").agg(F.count(F.lit(1)).alias("_c")))
    pos = ordered_positions(counted, "_v", partition_by=part, running=["_c"], ranges=ranges)
    return pos.select(*part, "_v", (F.col("cum__c") - F.col("_c") + 1).alias("_first"),
                      F.col("cum__c").alias("_last"), F.col("tot__c").alias("_n"))


def _value_at(position: Column) -> Column:
    return F.max(F.when((F.col("_first") <= position) & (position <= F.col("_last")), F.col("_v")))


def interpolated_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                           names: Sequence[str], partition_by: Sequence[str] = (),
                           ranges: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation at position ``q * (n - 1)`` of the sorted values.

    NULL values are ignored. Without ``partition_by`` the result is one row
    (NULLs when there is no value); otherwise one row per group with a value.
    Matches numpy's default ('linear') method, including its formula choice
    on either side of the midpoint.
    """
    part = list(partition_by)
    pos = _value_positions(df, value, part, ranges)
    cols = []
    for i, q in enumerate(qs):
        h = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(h).cast("long") + 1
        hi = F.least(lo + 1, F.col("_n"))
        pos = pos.withColumns({f"_t{i}": h - (lo - 1), f"_lo{i}": lo, f"_hi{i}": hi})
        cols += [_value_at(F.col(f"_lo{i}")).alias(f"_a{i}"), _value_at(F.col(f"_hi{i}")).alias(f"_b{i}"),
                 F.max(f"_t{i}").alias(f"_t{i}")]
    agg = pos.groupBy(*part).agg(*cols) if part else pos.agg(*cols)
    outs = []
    for i, name in enumerate(names):
        a, b, t = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_t{i}")
        diff = b - a
        outs.append(F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t).alias(name))
    return agg.select(*part, *outs)


def order_statistics(df: DataFrame, value: str, fractions: Sequence[tuple[int, int]],
                     names: Sequence[str], ranges: int | None = None) -> DataFrame:
    """One row with ``s[floor(num * (n - 1) / den)]`` for each ``(num, den)``.

    ``s`` is the ascending sort of the non-NULL values (zero-based); the index
    is computed in integer arithmetic. NULLs in the result when there is no value.
    """
    pos = _value_positions(df, value, [], ranges)
    at = [F.expr(f"((_n - 1) * {num}) div {den}") + 1 for num, den in fractions]
    return pos.agg(*[_value_at(p).alias(n) for p, n in zip(at, names)])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "Rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Sort-and-limit runs as a per-partition top-k merged in one small task,
    so only ``k`` rows per partition move. The rank is then numbered over
    those at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))
