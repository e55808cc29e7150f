"""Built-in column expressions used across the analyses.

All of these stay on the JVM (no Python UDFs) and inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, TimestampType

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: ColumnOrName) -> Column:
    return col(c).cast("double")


def round_even(c: ColumnOrName, places: int = 2) -> Column:
    """Round a double half to even on its scaled binary value, like pandas' ``round``.

    ``rint(x * 10^p) / 10^p``: 0.125 -> 0.12, 1.005 -> 1.0, 2.675 -> 2.68.
    """
    scale = float(10 ** places)
    return F.rint(dbl(c) * F.lit(scale)) / F.lit(scale)


def r2(c: ColumnOrName) -> Column:
    return round_even(c, 2)


# Fixed-point type in which double sums are accumulated: 18 decimal places, which keep all digits even of small shares.
EXACT_SUM_TYPE = "decimal(38,18)"


def stable_sum(c: ColumnOrName) -> Column:
    """Sum of a double column that does not depend on row or partition order.

    Each value is rounded to 18 decimal places and the values are added
    exactly as decimals; the total is returned as a double. Plain double sums
    change in their last bits with the order partitions are merged in.
    """
    return F.sum(dbl(c).cast(EXACT_SUM_TYPE)).cast("double")


def stable_mean(c: ColumnOrName) -> Column:
    """Mean of the non-NULL values of a double column, order-independent like ``stable_sum``."""
    x = dbl(c).cast(EXACT_SUM_TYPE)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def decimal_mean(c: ColumnOrName) -> Column:
    """Mean of a decimal (money) column: exact decimal sum, divided once as doubles."""
    return F.try_divide(dbl(F.sum(col(c))), F.count(col(c)).cast("double"))


def decimal_total(c: ColumnOrName) -> Column:
    """Exact sum of a decimal or integer column, as a double."""
    return dbl(F.sum(col(c)))


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def row_digest(schema: StructType) -> Column:
    """SHA-256 digest of all columns of a row, the same for rows that grouping by all columns would put together.

    Each value is written after its length in bytes, so neighbouring texts cannot run into each other and NULL differs
    from every text.
    """
    cells = []
    for field in schema.fields:
        value, kind = F.col(field.name), field.dataType
        if isinstance(kind, (FloatType, DoubleType)):
            value = F.when(value == 0, F.lit(0)).otherwise(value)  # -0.0 equals 0.0
        elif isinstance(kind, TimestampType):
            value = F.unix_micros(value)  # the hour that a clock change repeats reads the same as text
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            value = F.to_json(value, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        text = value.cast("string")
        cells.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*cells), 256))


def right_closed_bins(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by right-closed bins ``(edges[i], edges[i+1]]``.

    The last edge may be ``float('inf')``. Values at or below the first edge,
    above the last edge, or NULL get NULL.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = dbl(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x > F.lit(float(lo))
        if hi != float("inf"):
            cond = cond & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
