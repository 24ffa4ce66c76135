"""What is made of landed export files: the profile history, the replay and the scores (all lines made up for the test)."""

import datetime as dt
import itertools
import random

import pytest
from shopscope.plans.enrich import enrich
from shopscope.streaming.scoring import fixed_statistics
from tests.rows import GOLDEN, purchases

DAY = dt.timedelta(days=1)


def profile_line(customer, subscribed, state):
    return f"{customer},30,Male,Scarf,Clothing,54,{state},M,Teal,Winter,4.1,{subscribed},Express,No,No,10,Cash,Weekly"


AMOUNTS = {"$54": 54, "54.00": 54, "$54.000": 54, "54.50": None, "$": None, "$$5": None, "54.": None, "5$4": None, ".00": None, "$NA": None, "$-3.0": -3}


def test_statistics_are_stored_once_and_exactly(spark, tmp_path):
    stats = enrich(purchases(spark, GOLDEN)).stats
    assert fixed_statistics(spark, str(tmp_path), stats) == stats
    other = enrich(purchases(spark, GOLDEN[:3])).stats
    assert other != stats == fixed_statistics(spark, str(tmp_path), other)


def test_pairs_of_no_baskets(spark):
    from shopscope.operators.baskets import cross_sell_pairs
    rows = [dict(customer_id=0, item_purchased="a"), dict(customer_id=0, item_purchased="b"), dict(customer_id=1, item_purchased=None)]
    assert cross_sell_pairs(purchases(spark, rows)).collect() == []
    assert [tuple(r) for r in cross_sell_pairs(purchases(spark, [dict(customer_id=c, item_purchased=i) for c, i in ((1, "b"), (1, "Z"), (1, "b"), (2, "b"))])).collect()] == [
        ("Z", "b", 1, 1, 2, 1.0)]
