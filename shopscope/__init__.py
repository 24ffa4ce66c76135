"""Retail customer-segmentation analytics on Spark DataFrames.

The library profiles and cleans purchase exports, derives lifetime-value,
loyalty and promotion-dependence features, splits customers into value tiers
and segments, validates the result and publishes business reports.  Every
operator takes and returns a ``DataFrame``; whole-table statistics are
computed by distributed aggregates and attached to rows as literals.
"""

__version__ = "0.1.0"
