"""Display labels for report figures, as column expressions.

Money and unit figures are shortened with M (millions) and K (thousands),
rounded to two places and printed as the shortest decimal that reads back
as the same double, keeping at least one decimal place; a minus sign
follows the currency symbol. Percentages print with a fixed number of
places, a leading space in place of a sign when not negative, and ' %'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expressions import dbl


def _rounded(v: Column, places: int) -> Column:
    """Round the exact binary value of a double half to even: 2.675 lies just below the half, so it gives 2.67."""
    scale = F.lit(float(10 ** places))
    scaled = v * scale
    # The rounding error of the product: both halves of ``v`` are short enough to be scaled exactly.
    wide = v * F.lit(134217729.0)
    high = wide - (wide - v)
    error = (high * scale - scaled) + (v - high) * scale
    at_half = (scaled - F.floor(scaled) == 0.5) & (error != 0)
    return F.when(at_half, F.floor(scaled) + F.when(error > 0, 1).otherwise(0)).otherwise(F.rint(scaled)) / scale


def _short_number(v: Column) -> Column:
    return dbl(v).cast("string")


def magnitude_label(value: Column, currency: str = "") -> Column:
    """``$451.62M``-style label: M at or above a million, K at or above a thousand."""
    v = dbl(value)
    a = F.abs(v)
    scaled = (F.when(a >= 1e6, _rounded(v / F.lit(1e6), 2))
              .when(a >= 1e3, _rounded(v / F.lit(1e3), 2))
              .otherwise(_rounded(v, 2)))
    suffix = F.when(a >= 1e6, F.lit("M")).when(a >= 1e3, F.lit("K")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(F.lit(currency), _short_number(scaled), suffix))


def percent_label(value: Column, places: int) -> Column:
    """``' 30.70 %'``-style label with ``places`` decimals and a space for the sign when not negative."""
    return fixed_label(value, places, " ", " %")


def fixed_label(value: Column, places: int, sign: str = "", suffix: str = "") -> Column:
    """``'5.0'``-style label with ``places`` decimals; ``sign`` is a printf flag, such as a space for the sign when not negative."""
    r = _rounded(dbl(value), places)
    return F.when(r.isNotNull(), F.concat(F.format_string(f"%{sign}.{places}f", r), F.lit(suffix)))


def count_label(value: Column) -> Column:
    return dbl(value).cast("bigint").cast("string")
