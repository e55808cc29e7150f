"""Profiling and statistics as aggregations: profiles, duplicates, descriptive
statistics, histograms, box plots, kernel density, correlation and Welch's t-test.

Each statistic is computed by Spark aggregates over long (measure, value)
frames, so one grouped pass serves every measure.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dbl, row_digest, stable_mean, strip_ws
from ..session import materialize
from .ranking import interpolated_quantiles, null_safe_join
from .segments import columns_by_type
from .shares import label_table


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: declared type, row count, non-NULL and NULL counts."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
        rows = [F.struct(F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col(f"_nn{i}").alias("non_null_count"),
                         F.lit(i).alias("_ord"))
                for i, f in enumerate(fields)]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                   F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type", "row_count", "non_null_count",
                      (F.col("row_count") - F.col("non_null_count")).alias("null_count"))


def text_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How often each value of every text column occurs, with its share and rank in the column.

    Edge white space is cut; NULL is left out. Ties share a rank. Equal values are counted before anything is moved, and
    shares and ranks come from the numbers of values by count, of which even a column without repeats has few.
    """
    values = None
    for name, df in tables.items():
        texts = columns_by_type(df, "text").columns
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), strip_ws(c).alias("Value")) for c in texts])
        part = df.select(F.lit(name).alias("table_name"), F.inline(cells)).filter("Value is not null")
        values = part if values is None else values.unionByName(part)
    column = ["table_name", "column_name"]
    counted = materialize(values.groupBy(*column, "Value").agg(F.count(F.lit(1)).alias("RowCount")))
    alike = counted.groupBy(*column, "RowCount").agg(F.count(F.lit(1)).alias("_values"))
    higher = Window.partitionBy(*column).orderBy(F.desc("RowCount")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = alike.select(
        *column, "RowCount", (F.coalesce(F.sum("_values").over(higher), F.lit(0)) + 1).alias("ValueRank"),
        (F.col("RowCount") * 100.0 / F.sum(F.col("RowCount") * F.col("_values")).over(Window.partitionBy(*column))).alias("SharePct"))
    return counted.join(ranks, [*column, "RowCount"]).select(*column, "Value", "RowCount", "SharePct", "ValueRank")


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL) and rows repeating another row.

    Rows are told apart by a SHA-256 digest of all their columns, so one pass moves 32 bytes a row, however wide the
    rows are and however many of them repeat. No two different inputs with the same digest are known.
    """
    out = None
    for name, df in tables.items():
        alike = df.groupBy(row_digest(df.schema).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
        part = alike.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        part = part.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def long_measures(df: DataFrame, measures: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """``(measure, value)`` rows for the given columns, values as doubles, NULLs kept."""
    casted = df.select(*ids, *[dbl(m).alias(m) for m in measures])
    return casted.unpivot(list(ids), list(measures), "measure", "value")


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure (non-NULL values)."""
    long = long_measures(df, measures).filter(F.col("value").isNotNull())
    moments = long.groupBy("measure").agg(
        F.count("value").alias("n"), stable_mean("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = interpolated_quantiles(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                                    partition_by=["measure"])
    stats = moments.join(quarts, "measure", "left")
    out = label_table(df.sparkSession, measures, "measure", "_ord").join(stats, "measure", "left")
    return out.orderBy("_ord").select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms between each measure's min and max, empty bins included."""
    spark = df.sparkSession
    long = long_measures(df, list(bins)).filter(F.col("value").isNotNull())
    ks = spark.createDataFrame(list(bins.items()), "measure string, k int")
    stats = (long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
             .join(ks, "measure"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k"))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    binned = long.join(stats, "measure").select(
        "measure", F.when(F.col("w") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.col("k"))).alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    out = grid.join(counts, ["measure", "bin"], "left")
    return out.select(
        "measure", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(series: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts per ``(measure, group_name)`` of a ``value`` column."""
    keys = ["measure", "group_name"]
    vals = series.select(*keys, dbl("value").alias("value")).filter(F.col("value").isNotNull())
    quarts = interpolated_quantiles(vals, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                                    partition_by=keys)
    quarts = quarts.withColumns({
        "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))})
    j = null_safe_join(vals, quarts, keys)
    v = F.col("value")
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(1))).alias("outliers"))
    return agg.select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "lower_whisker",
                      "upper_whisker", F.col("outliers").cast("bigint"))


def kernel_density(series: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per ``(measure, group_name)`` on a grid of ``points`` values.

    Bandwidth ``h = sd * n^(-1/5)`` (Scott's rule); the grid runs from
    ``min - 3h`` to ``max + 3h``. Each value contributes to every grid point
    inside its own row and the contributions are summed by a partially
    aggregated ``groupBy``, so only ``points`` partial sums per task and
    series are shuffled. Series with fewer than two values or no spread give
    no rows.
    """
    keys = ["measure", "group_name"]
    vals = series.select(*keys, dbl("value").alias("value")).filter(F.col("value").isNotNull())
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                                    F.min("value").alias("mn"), F.max("value").alias("mx"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({"x0": F.col("mn") - 3 * F.col("h"), "x1": F.col("mx") + 3 * F.col("h")})
    stats = stats.withColumn("step", (F.col("x1") - F.col("x0")) / F.lit(points - 1))
    grid_x = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                         lambda i: F.when(i == points - 1, F.col("x1")).otherwise(F.col("x0") + i * F.col("step")))
    j = null_safe_join(vals, stats.select(*keys, "h", "x0", "x1", "step"), keys)
    contrib = j.select(*keys, F.posexplode(F.transform(
        grid_x, lambda x: F.exp(-F.pow((x - F.col("value")) / F.col("h"), 2) / 2))).alias("i", "k"))
    sums = contrib.groupBy(*keys, "i").agg(F.sum("k").alias("_s"))
    norm = 1.0 / math.sqrt(2 * math.pi)
    out = null_safe_join(sums, stats, keys)
    x = F.when(F.col("i") == points - 1, F.col("x1")).otherwise(F.col("x0") + F.col("i") * F.col("step"))
    return out.select(*keys, F.col("i").cast("int"), x.alias("x"),
                      (F.col("_s") * F.lit(norm) / (F.col("n") * F.col("h"))).alias("density"))


def pearson(x: str, y: str):
    """``(n, corr)`` aggregate columns over rows where both are non-NULL; NULL corr when undefined."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    n = F.count(F.when(both, F.lit(1)))
    r = F.try_divide(F.regr_sxy(dbl(y), dbl(x)),
                     F.sqrt(F.regr_sxx(dbl(y), dbl(x)) * F.regr_syy(dbl(y), dbl(x))))
    # Clamp rounding spill-over to [-1, 1]; least/greatest skip NULLs, so keep NULL explicitly.
    return n, F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], a_col: str = "measure_a",
                      b_col: str = "measure_b") -> DataFrame:
    """Pearson correlation and pair count for each column pair, as long rows.

    Each row is expanded into one ``(pair, x, y)`` row per pair inside its
    own task, and one grouped aggregate keyed by pair computes every
    correlation: four aggregate functions however many pairs there are, with
    partial aggregation before the shuffle.
    """
    pair_rows = F.array(*[F.struct(F.lit(i).alias("_i"), dbl(x).alias("_x"), dbl(y).alias("_y"))
                          for i, (x, y) in enumerate(pairs)])
    n, r = pearson("_x", "_y")
    agg = df.select(F.inline(pair_rows)).groupBy("_i").agg(n.alias("n"), r.alias("corr"))
    labels = df.sparkSession.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)],
                                             f"_i int, {a_col} string, {b_col} string")
    out = labels.join(agg, "_i", "left").orderBy("_i")
    return out.select(a_col, b_col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "corr")


def welch_t_test(df: DataFrame, value: str, group_col: str, first: str, second: str,
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between two groups (one row).

    The p-value is the regularised incomplete beta ``I(df / (df + t^2); df / 2, 1 / 2)``,
    evaluated by the commons-math library that ships with Spark.
    """
    v = dbl(value)
    in_a = F.col(group_col) == first
    in_b = F.col(group_col) == second
    s = df.filter(F.col(value).isNotNull()).agg(
        F.count(F.when(in_a, v)).alias("na"), F.avg(F.when(in_a, v)).alias("ma"),
        F.var_samp(F.when(in_a, v)).alias("va"),
        F.count(F.when(in_b, v)).alias("nb"), F.avg(F.when(in_b, v)).alias("mb"),
        F.var_samp(F.when(in_b, v)).alias("vb"))
    sa = F.col("va") / F.col("na")
    sb = F.col("vb") / F.col("nb")
    valid = (F.col("na") >= 2) & (F.col("nb") >= 2) & ~((F.col("va") == 0) & (F.col("vb") == 0))
    s = s.withColumns({"_sa": sa, "_sb": sb}).withColumn("_valid", valid)
    t = F.when(F.col("_valid"), (F.col("ma") - F.col("mb")) / F.sqrt(F.col("_sa") + F.col("_sb")))
    dof = F.when(F.col("_valid"), F.pow(F.col("_sa") + F.col("_sb"), 2)
                 / (F.pow(F.col("_sa"), 2) / (F.col("na") - 1) + F.pow(F.col("_sb"), 2) / (F.col("nb") - 1)))
    s = s.withColumns({"T": t, "DF": dof})
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     F.col("DF") / (F.col("DF") + F.col("T") * F.col("T")),
                     F.col("DF") / 2, F.lit(0.5)).cast("double")
    s = s.withColumn("P", F.when(F.col("_valid"), beta))
    return s.select("T", "DF", "P", (F.col("P") < F.lit(alpha)).alias("Significant"))
