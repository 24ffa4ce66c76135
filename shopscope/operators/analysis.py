"""Loyalty-score analysis and per-segment summaries of the enriched table.

These use half-to-even rounding, the rule of the analysis notebook they
replace; the business reports in :mod:`shopscope.operators.reports` use SQL's
half-away-from-zero rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.rounding import round_half_even as r_even
from shopscope.functions.stats import pair_count, pearson

SCORES = ("loyalty_score_value", "loyalty_score_behavior")
TARGET = "estimated_clv_proxy"


def cohort_means(df: DataFrame) -> DataFrame:
    """Mean value-loyalty of High and Low tiers and mean behavior-loyalty of organic and promo buyers."""
    v, b = F.col("loyalty_score_value"), F.col("loyalty_score_behavior")
    return df.agg(
        r_even(F.avg(F.when(F.col("value_tier") == "High", v)), 4).alias("high_tier_loyalty_value"),
        r_even(F.avg(F.when(F.col("value_tier") == "Low", v)), 4).alias("low_tier_loyalty_value"),
        r_even(F.avg(F.when(F.col("is_promo_dependent") == 0, b)), 4).alias("organic_loyalty_behavior"),
        r_even(F.avg(F.when(F.col("is_promo_dependent") == 1, b)), 4).alias("promo_loyalty_behavior"),
    )


def loyalty_correlation(df: DataFrame, candidates=SCORES, target: str = TARGET) -> DataFrame:
    """Pearson correlation of each candidate score with ``target``, over complete pairs."""
    y = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(candidates):
        x = F.col(c).cast("double")
        aggs += [pair_count(x, y).alias(f"n{i}"), pearson(x, y).alias(f"r{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("score_name"), F.col(f"n{i}").cast("bigint").alias("n_pairs"),
                              F.col(f"r{i}").alias("correlation")) for i, c in enumerate(candidates)])
    return df.agg(*aggs).select(F.inline(rows))


def loyalty_winner(df: DataFrame) -> DataFrame:
    """The score with the strictly larger absolute correlation; ties and undefined pick behavior."""
    y = F.col(TARGET).cast("double")
    rv = pearson(F.col("loyalty_score_value").cast("double"), y)
    rb = pearson(F.col("loyalty_score_behavior").cast("double"), y)
    out = df.agg(rv.alias("value_correlation"), rb.alias("behavior_correlation"))
    wins = (F.col("value_correlation").isNotNull() & F.col("behavior_correlation").isNotNull()
            & (F.abs("value_correlation") > F.abs("behavior_correlation")))
    return out.select("*", F.when(wins, F.lit("loyalty_score_value")).otherwise(F.lit("loyalty_score_behavior")).alias("winner"))


def segment_distribution(df: DataFrame) -> DataFrame:
    """Per segment: size, mean CLV, spend and rating; sorted by unrounded CLV, then rounded."""
    g = df.groupBy("customer_segment").agg(
        F.count("customer_id").alias("count"),
        F.avg("estimated_clv_proxy").alias("avg_clv"),
        F.avg("purchase_amount_usd").alias("avg_spend"),
        F.avg("review_rating").alias("avg_rating"),
    ).orderBy(F.col("avg_clv").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    return g.select("customer_segment", F.col("count").cast("bigint"),
                    r_even("avg_clv", 2).alias("avg_clv"), r_even("avg_spend", 2).alias("avg_spend"),
                    r_even("avg_rating", 2).alias("avg_rating"))


def loyalty_comparison(df: DataFrame) -> DataFrame:
    """Per segment: both loyalty means, CLV, spend (4 places) and promo share; by CLV descending."""
    g = df.groupBy("customer_segment").agg(
        F.count("customer_id").alias("count"),
        r_even(F.avg("loyalty_score_value"), 4).alias("avg_loyalty_value_score"),
        r_even(F.avg("loyalty_score_behavior"), 4).alias("avg_loyalty_behavior_score"),
        r_even(F.avg("estimated_clv_proxy"), 4).alias("avg_clv"),
        r_even(F.avg("purchase_amount_usd"), 4).alias("avg_spend"),
        r_even(r_even(F.avg("is_promo_dependent"), 4) * F.lit(100.0), 1).alias("promo_pct"),
    )
    return g.select("customer_segment", F.col("count").cast("bigint"), "avg_loyalty_value_score",
                    "avg_loyalty_behavior_score", "avg_clv", "avg_spend", "promo_pct").orderBy(
        F.col("avg_clv").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())


def segment_summary(df: DataFrame) -> DataFrame:
    """Publishable per-segment summary (2 places), ordered by segment name."""
    g = df.groupBy("customer_segment").agg(
        F.count("customer_id").alias("count"),
        r_even(F.avg("estimated_clv_proxy"), 2).alias("avg_clv"),
        r_even(F.avg("purchase_amount_usd"), 2).alias("avg_spend"),
        r_even(F.avg("review_rating"), 2).alias("avg_rating"),
        r_even(r_even(F.avg("is_promo_dependent"), 2) * F.lit(100.0), 1).alias("promo_pct"),
    )
    return g.select("customer_segment", F.col("count").cast("bigint"), "avg_clv", "avg_spend", "avg_rating",
                    "promo_pct").orderBy(F.col("customer_segment").asc_nulls_last())


def feature_ranges(df: DataFrame) -> DataFrame:
    """Min, max and mean of the key engineered features, rounded as published."""
    spec = [  # feature, digits for mean, digits for min/max (None = unrounded)
        ("promo_dependency_score", 3, None),
        ("purchase_freq_numeric", 2, None),
        ("estimated_clv_proxy", 2, None),
        ("value_composite", 4, 4),
        ("loyalty_score_value", 4, 4),
        ("loyalty_score_behavior", 4, 4),
    ]
    aggs = []
    rows = []
    for i, (c, dm, dr) in enumerate(spec):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"m{i}")]
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        if dr is not None:
            lo, hi = r_even(lo, dr), r_even(hi, dr)
        rows.append(F.struct(F.lit(c).alias("feature"), lo.alias("min_value"), hi.alias("max_value"),
                             r_even(F.col(f"m{i}"), dm).alias("mean_value")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def flag_rates(df: DataFrame, flags=("satisfaction_flag", "is_subscriber")) -> DataFrame:
    """Sum of each 0/1 flag and its mean as a percentage to 1 place."""
    aggs = []
    rows = []
    for i, c in enumerate(flags):
        aggs += [F.sum(c).alias(f"s{i}"), F.avg(c).alias(f"m{i}")]
        rows.append(F.struct(F.lit(c).alias("flag"), F.col(f"s{i}").cast("bigint").alias("flagged_rows"),
                             r_even(F.col(f"m{i}") * F.lit(100.0), 1).alias("pct")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
