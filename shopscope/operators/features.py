"""Feature expressions: promo flags, frequency, value, tiers, loyalty and segments.

Whole-table statistics (minima, maxima, cut points, the rating median) are
passed in as Python scalars and become literals, so every feature is a plain
projection inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopscope.defaults import ANNUAL_PURCHASES, TIER_LABELS, YES
from shopscope.functions.lookups import lookup


def yes_flag(col: str, yes: str = YES) -> Column:
    """1 when ``col`` is exactly ``yes`` (case and spaces matter), else 0; null gives 0."""
    return F.col(col).eqNullSafe(F.lit(yes)).cast("int")


def annual_frequency(col: str = "frequency_of_purchases", mapping: Mapping[str, int] = ANNUAL_PURCHASES) -> Column:
    """Purchases per year for a frequency label; unknown labels give null."""
    return lookup(col, mapping, "bigint")


def reason_without_value() -> Column:
    """Why a purchase row has no lifetime value; null if it has one."""
    return F.coalesce(
        F.when(F.col("purchase_amount_usd").isNull(), "no purchase_amount_usd"),
        F.when(F.col("previous_purchases").isNull(), "no previous_purchases"),
        F.when(annual_frequency().isNull(), "unmapped frequency_of_purchases"))


def normalize(col: Column, lo, hi) -> Column:
    """Min-max scaling ``(x - lo) / (hi - lo)`` with precomputed bounds.

    Null when the column had no values or was constant (``hi == lo``).
    """
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (col - F.lit(lo)) / F.lit(hi - lo)


def value_tier(x: Column, cuts: Sequence[float], labels: Sequence[str] = TIER_LABELS) -> Column:
    """Bins closed on the right: ``x <= c1`` is the first label, and so on.

    Null stays null.  Equal cut points are rejected before the plan is built.
    """
    if any(b <= a for a, b in zip(cuts, cuts[1:])):
        raise ValueError(f"tier cut points must increase strictly, got {list(cuts)}")
    expr = None
    for cut, label in zip(cuts, labels):
        cond = x <= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(x.isNotNull(), F.lit(labels[len(cuts)]))


def customer_segment(tier: Column, promo: Column, labels: Sequence[str] = TIER_LABELS) -> Column:
    """``<tier>-Value Organic`` or ``<tier>-Value Promo-Dependent``; else ``Unknown``."""
    known = tier.isin(*labels)
    return (
        F.when(known & (promo == 0), F.concat(tier, F.lit("-Value Organic")))
        .when(known & (promo == 1), F.concat(tier, F.lit("-Value Promo-Dependent")))
        .otherwise(F.lit("Unknown"))
    )
