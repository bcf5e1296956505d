"""Exact integer arithmetic on Columns.

Everything stays integral until the final cast, which keeps halves exact
where floating-point or fixed-scale decimal division could misround them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column | int) -> Column:
    """SQL integral division ``a div b`` (truncates toward zero)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def floor_div(a: Column, b: Column | int) -> Column:
    """Floor of ``a / b`` for an integral ``a`` and a positive integral ``b``."""
    b = b if isinstance(b, Column) else F.lit(b)
    return int_div(a - F.pmod(a, b), b)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero, as DOUBLE.

    Computed as ``sign(n) * ((2 * |n| * 10^p + d) div (2 * d)) / 10^p`` on
    integers with ``d > 0``, so 3.125 gives 3.13 and -60.625 gives -60.63.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    magnitude = int_div(F.abs(n) * (2 * scale) + d, d * 2)
    return (F.signum(n) * magnitude / F.lit(float(scale))).cast("double")


def percent_change(current: Column, previous: Column) -> Column:
    """Unrounded ``(current - previous) / previous * 100`` as the nearest DOUBLE."""
    return ((current - previous) * 100).cast("double") / previous.cast("double")
