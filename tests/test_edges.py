"""Edge cases of cleaning, features, validation and the report thresholds."""

import math

import pytest
from pyspark.sql import functions as F

from shopscope.defaults import FEATURE_COLUMNS
from shopscope.functions.names import ColumnNameCollision, standard_name, standardize_columns
from shopscope.operators import analysis, reports
from shopscope.operators.cleaning import drop_duplicate_rows, duplicate_count, with_copy_counts
from shopscope.operators.features import value_tier
from shopscope.plans.enrich import enrich
from tests.rows import purchases


def test_standard_names():
    assert standard_name(" Amount (USD) ") == "amount_usd"
    assert standard_name("Size/Fit") == "size_fit"
    assert standard_name("A / B") == "a___b"
    assert standard_name("Purchase Amount (USD)") == "purchase_amount_usd"
    assert standard_name("Ünïcode Name") == "Ünïcode_name"  # only ASCII letters change case


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer ID` int, `customer_id` int")
    with pytest.raises(ColumnNameCollision):
        standardize_columns(df)


def test_duplicates_with_nulls_and_shared_ids(spark):
    df = purchases(spark, [dict(gender=None), dict(gender=None), dict(purchase_amount_usd=10), dict(purchase_amount_usd=11)])
    r = duplicate_count(df).first()
    assert (r["rows_before"], r["rows_after"], r["duplicates_dropped"]) == (4, 3, 1)


def test_nan_and_null_ratings_are_imputed(spark):
    rows = [dict(customer_id=i, review_rating=v, previous_purchases=i, purchase_amount_usd=10 * i)
            for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None, float("nan")], start=1)]
    run = enrich(purchases(spark, rows))
    assert run.stats.median_rating == 2.5
    got = {r["customer_id"]: r for r in run.enriched.collect()}
    for cid in (5, 6):
        assert got[cid]["review_rating"] == 2.5
        assert got[cid]["review_rating_was_null"] == 1
        assert got[cid]["satisfaction_flag"] == 1


def test_tier_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.25,), (0.3,), (None,)], "x double")
    got = [r[0] for r in df.select(value_tier(F.col("x"), (0.2, 0.3))).collect()]
    assert got == ["Low", "Low", "Mid", "Mid", None]
    with pytest.raises(ValueError):
        value_tier(F.col("x"), (0.2, 0.2))


def test_equal_correlations_pick_behavior(spark):
    df = spark.createDataFrame([(1.0, 1.0, 10), (2.0, 2.0, 20), (3.0, 3.0, 40)],
                               "loyalty_score_value double, loyalty_score_behavior double, estimated_clv_proxy bigint")
    assert analysis.loyalty_winner(df).first()["winner"] == "loyalty_score_behavior"
    const = spark.createDataFrame([(1.0, 1.0, 10), (1.0, 2.0, 20)],
                                  "loyalty_score_value double, loyalty_score_behavior double, estimated_clv_proxy bigint")
    r = analysis.loyalty_winner(const).first()
    assert r["value_correlation"] is None and r["winner"] == "loyalty_score_behavior"


ENRICHED_COLS = ("location string, purchase_amount_usd double, is_promo_dependent int, estimated_clv_proxy double, "
                 "review_rating double, loyalty_score_value double, loyalty_score_behavior double")


def _geo_rows(state, spend, promo_rows, n=10):
    return [(state, spend, 1 if i < promo_rows else 0, 100.0, 4.0, 0.5, 0.5) for i in range(n)]


def test_geo_thresholds(spark):
    # promo rate 44.9 needs 449 promo rows of 1000; build groups of 1000 rows.
    data = (_geo_rows("A", 64.01, 449, 1000) + _geo_rows("B", 64.00, 449, 1000) + _geo_rows("C", 64.01, 450, 1000)
            + _geo_rows("D", 58.00, 0, 1000) + _geo_rows("E", 70.00, 520, 1000) + _geo_rows("F", 90.0, 0, 4))
    df = spark.createDataFrame(data, ENRICHED_COLS)
    got = {r["state"]: r["geo_classification"] for r in reports.geo_opportunity_report(df).collect()}
    assert got == {"A": "High Opportunity", "B": "Moderate Opportunity", "C": "Moderate Opportunity",
                   "D": "Discount Dependent", "E": "Discount Dependent"}


def test_category_role_uses_rounded_mean(spark):
    rows = [("Hats", 25.496, 10.0), ("Caps", 25.494, 10.0)]
    df = spark.createDataFrame(
        [(c, p, s, 0, 1.0, 4.0, 0.5, 0.5) for c, p, s in rows],
        "category string, previous_purchases double, purchase_amount_usd double, is_promo_dependent int, "
        "estimated_clv_proxy double, review_rating double, loyalty_score_value double, loyalty_score_behavior double")
    got = {r["category"]: (r["avg_prev_purchases"], r["category_role"]) for r in reports.category_role_report(df).collect()}
    assert got == {"Hats": (25.5, "Retention Category"), "Caps": (25.49, "Entry-Point Category")}


def test_segment_rank_has_gaps_and_gender_share(spark):
    data = [("S1", 100.0, "Female"), ("S1", 100.0, "Male"), ("S1", 100.0, None), ("S1", 100.0, None),
            ("S2", 100.0, "Male"), ("S3", 50.0, "Female")]
    df = spark.createDataFrame(
        [(s, c, g, 30, 10.0, 5, 4.0, 12, 0, 0.5, 0.5) for s, c, g in data],
        "customer_segment string, estimated_clv_proxy double, gender string, age int, purchase_amount_usd double, "
        "previous_purchases int, review_rating double, purchase_freq_numeric int, is_subscriber int, "
        "loyalty_score_value double, loyalty_score_behavior double")
    got = {r["customer_segment"]: r for r in reports.segment_profile_report(df).collect()}
    assert [got[s]["clv_rank"] for s in ("S1", "S2", "S3")] == [1, 1, 3]
    assert got["S1"]["pct_female"] == 25.0
    assert got["S1"]["pct_of_total"] == pytest.approx(66.7)


def test_sunset_ties_break_on_group_keys(spark):
    data = [("Cat", f"S{i:02d}", "Weekly", 50.0) for i in range(16)]
    df = spark.createDataFrame(
        [(c, s, f, a, "High-Value Promo-Dependent", 10, 4.0, 0.5, 0.5) for c, s, f, a in data],
        "category string, season string, frequency_of_purchases string, purchase_amount_usd double, "
        "customer_segment string, previous_purchases int, review_rating double, loyalty_score_value double, "
        "loyalty_score_behavior double")
    got = [r["season"] for r in reports.promo_sunset_report(df).collect()]
    assert got == [f"S{i:02d}" for i in range(15)]


def test_rounding_rules(spark):
    from shopscope.functions.rounding import round_half_even, round_half_up
    vals = [0.125, 0.135, 2.5, -2.5, 1.005, 0.1 + 0.2, 2.675, None, 3.7249999999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    up = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert up == [0.13, 0.14, 2.5, -2.5, 1.01, 0.3, 2.68, None, 3.73]  # last: within 1e-9 of a tie
    assert even == [0.12, 0.14, 2.5, -2.5, 1.0, 0.3, 2.68, None, 3.72]
    ints = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,)], "x double")
    assert [r[0] for r in ints.select(round_half_even("x", 0)).collect()] == [0.0, 2.0, 2.0, -0.0]
    assert [r[0] for r in ints.select(round_half_up("x", 0)).collect()] == [1.0, 2.0, 3.0, -1.0]
    assert not any(isinstance(v, float) and math.isnan(v) for v in up if v is not None)


def test_customer_rollup_folds_repeated_ids(spark):
    schema = ("customer_id bigint, purchase_amount_usd bigint, review_rating double, estimated_clv_proxy double, "
              "value_composite double, value_tier string, customer_segment string")
    hot = [(7, 10, 4.0, 1.5, 0.2, "Low", "A")] * 50 + [(7, 30, 2.0, 9.0, 0.9, "High", "B")]
    rows = hot + [
        (8, 5, 3.0, 1.0, 0.5, "Mid", "A"), (8, 5, 3.0, 1.0, 0.5, "Mid", "C"),  # tie on composite
        (9, 1, None, None, None, "Low", "Z"), (9, 2, 5.0, 2.0, 0.1, "Low", "A"),  # a null composite loses
        (None, 3, 1.0, 0.5, 0.3, "Low", "A"),
    ]
    got = {r["customer_id"]: r for r in reports.customer_rollup(spark.createDataFrame(rows, schema).repartition(4)).collect()}
    assert set(got) == {7, 8, 9, None}
    hot_row = got[7]
    assert (hot_row["rows"], hot_row["total_spend"], hot_row["best_clv_proxy"]) == (51, 530, 9.0)
    assert hot_row["avg_spend"] == round(530 / 51, 2)
    assert (hot_row["value_tier"], hot_row["customer_segment"], hot_row["best_composite"]) == ("High", "B", 0.9)
    assert got[8]["customer_segment"] == "C"
    assert (got[9]["customer_segment"], got[9]["avg_rating"]) == ("A", 5.0)
    assert got[None]["rows"] == 1


def test_rows_are_dealt_out_before_equal_ones_are_grouped(spark, capsys):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "a", -0.0), (2, None, None), (2, None, None), (3, "b", 1.5)], "id long, name string, value double")
    for rows in (drop_duplicate_rows(df), with_copy_counts(df)):
        rows.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
        assert sorted(r["id"] for r in rows.collect()) == [1, 2, 3]
    values = spark.createDataFrame([(1.0,), (1.0,), (None,)], "value double")
    assert drop_duplicate_rows(values).count() == 2
