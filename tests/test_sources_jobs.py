"""Jobs over several sources and their bundles, on small tables (all values made up)."""

import logging

import pytest

from shopscope import jobs
from tests.rows import GOLDEN, purchases

LEGACY = ("customer_id long, age long, gender string, item_purchased string, category string, purchase_amount_usd double, location string, "
          "size_fit string, colour string, season string, review_rating double, subscription_status string, promo_code_used string, "
          "previous_purchases long, frequency_of_purchases string")


def test_columns_that_still_hold_nulls(spark, tmp_path):
    purchases(spark, [*GOLDEN, dict(customer_id=8, location=None, age=None), dict(customer_id=9, location="Guam")]).write.parquet(f"{tmp_path}/shopper_purchases.parquet")
    assert {tuple(r) for r in jobs.remaining_nulls(spark, str(tmp_path)).collect()} == {("location", 1), ("age", 1), ("state_abbrev", 2)}
