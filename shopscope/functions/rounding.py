"""Decimal rounding of double columns with a tolerance for floating-point noise.

Means computed in different partition orders can differ in the last bits, so
a value within ``TIE_TOLERANCE`` of a rounding tie is treated as the tie.
Two tie rules are offered: half away from zero (SQL ``ROUND``) and half to
even (the rule of Python's and NumPy's ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def _round(x: Column, digits: int, half_even: bool) -> Column:
    scale = float(10 ** digits)
    y = x.cast("double") * F.lit(scale)
    low = F.floor(y).cast("double")
    frac = y - low
    is_tie = F.abs(frac - F.lit(0.5)) <= F.lit(TIE_TOLERANCE * scale)
    if half_even:
        tie_value = F.when(F.pmod(low, F.lit(2.0)) == 0, low).otherwise(low + 1)
    else:
        tie_value = F.when(y >= 0, low + 1).otherwise(low)
    nearest = F.when(frac < 0.5, low).otherwise(low + 1)
    scaled = F.when(is_tie, tie_value).otherwise(nearest)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(scaled / F.lit(scale))


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties away from zero (SQL ``ROUND``)."""
    return _round(F.col(x) if isinstance(x, str) else x, digits, half_even=False)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties to the even neighbour."""
    return _round(F.col(x) if isinstance(x, str) else x, digits, half_even=True)
