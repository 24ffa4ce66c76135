"""Business reports over the enriched table.

Every report is one grouped aggregate with map-side partial aggregation,
followed by projections over the (small) grouped result.  Means are rounded
half away from zero inside the aggregate step, and every threshold, sort and
rank sees the rounded value.  Sorts add the group keys as tie-breakers so a
limit always picks the same groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope import defaults as D
from shopscope.functions.rounding import round_half_up as r_up


def _rows() -> Column:
    return F.count(F.lit(1))


def _mean(col: str, digits: int) -> Column:
    return r_up(F.avg(col), digits)


def _promo_rate() -> Column:
    return r_up(F.sum("is_promo_dependent") * F.lit(100.0) / _rows(), 1)


MEASURES = {
    "avg_spend": lambda: _mean("purchase_amount_usd", 2),
    "avg_prev_purchases": lambda: _mean("previous_purchases", 2),
    "avg_annual_freq": lambda: _mean("purchase_freq_numeric", 2),
    "avg_clv_proxy": lambda: _mean("estimated_clv_proxy", 2),
    "avg_rating": lambda: _mean("review_rating", 2),
    "subscribers": lambda: F.sum("is_subscriber").cast("bigint"),
    "promo_pct": _promo_rate,
    "promo_rate_pct": _promo_rate,
    "avg_loyalty_value_score": lambda: _mean("loyalty_score_value", 4),
    "avg_loyalty_behavior_score": lambda: _mean("loyalty_score_behavior", 4),
}


def _aggs(*names: str) -> list[Column]:
    return [MEASURES[n]().alias(n) for n in names]


@dataclass(frozen=True)
class GroupedReport:
    """A report made of one aggregate: the group's columns, its measures, and what is done with the few grouped rows."""

    keys: Mapping[str, Column]
    measures: Mapping[str, Column]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, df: DataFrame) -> DataFrame:
        groups = df.groupBy(*[key.alias(name) for name, key in self.keys.items()])
        return self.finish(groups.agg(*[m.alias(name) for name, m in self.measures.items()]))


def _measures(count: str, *names: str, **others: Column) -> dict[str, Column]:
    found = {n: MEASURES[n]() if n in MEASURES else others[n] for n in names}
    return {count: _rows().cast("bigint"), **found}


def _sorted_by(measure: str, *keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda g: g.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def _value_tiers() -> GroupedReport:
    return GroupedReport({"value_tier": F.col("value_tier")}, _measures(
        "customer_count", "avg_spend", "avg_prev_purchases", "avg_annual_freq", "avg_clv_proxy", "avg_rating", "subscribers",
        "promo_pct", "avg_loyalty_value_score", "avg_loyalty_behavior_score"), _sorted_by("avg_clv_proxy", "value_tier"))


def value_tier_report(df: DataFrame) -> DataFrame:
    """Spend, frequency, value, rating, subscription, promo use and loyalty per value tier."""
    return _value_tiers().of(df)


def _buyer_types() -> GroupedReport:
    buyer = F.when(F.col("is_promo_dependent") == 1, "Promo-Dependent").otherwise("Organic")
    return GroupedReport({"buyer_type": buyer}, _measures(
        "customer_count", "avg_spend", "avg_prev_purchases", "avg_clv_proxy", "avg_rating", "avg_annual_freq", "subscribers",
        "avg_loyalty_value_score", "avg_loyalty_behavior_score"), _sorted_by("avg_clv_proxy", "buyer_type"))


def buyer_type_report(df: DataFrame) -> DataFrame:
    """The same measures for promo-dependent against organic buyers."""
    return _buyer_types().of(df)


def _states(min_rows: int = D.GEO_MIN_ROWS, k: int = D.GEO_TOP_K) -> GroupedReport:
    spend, promo = F.col("avg_spend"), F.col("promo_rate_pct")
    label = (F.when((spend > D.GEO_HIGH_SPEND) & (promo < D.GEO_HIGH_PROMO), "High Opportunity")
             .when((spend > D.GEO_MODERATE_SPEND) & (promo < D.GEO_MODERATE_PROMO), "Moderate Opportunity")
             .otherwise("Discount Dependent"))
    return GroupedReport({"state": F.col("location")}, _measures(
        "customers", "avg_spend", "avg_clv_proxy", "avg_rating", "promo_rate_pct", "avg_loyalty_value_score",
        "avg_loyalty_behavior_score"), lambda g: _sorted_by("avg_clv_proxy", "state")(
            g.where(F.col("customers") >= min_rows).select("*", label.alias("geo_classification"))).limit(k))


def geo_opportunity_report(df: DataFrame, min_rows: int = D.GEO_MIN_ROWS, k: int = D.GEO_TOP_K) -> DataFrame:
    """Locations with at least ``min_rows`` rows, classified, top ``k`` by mean CLV."""
    return _states(min_rows, k).of(df)


def _categories(threshold: float = D.RETENTION_THRESHOLD) -> GroupedReport:
    role = F.when(F.col("avg_prev_purchases") >= threshold, "Retention Category").otherwise("Entry-Point Category")
    return GroupedReport({"category": F.col("category")}, _measures(
        "total_customers", "avg_prev_purchases", "avg_spend", "avg_clv_proxy", "promo_rate_pct", "avg_rating",
        "avg_loyalty_value_score", "avg_loyalty_behavior_score"),
        lambda g: _sorted_by("avg_prev_purchases", "category")(g.select("*", role.alias("category_role"))))


def category_role_report(df: DataFrame, threshold: float = D.RETENTION_THRESHOLD) -> DataFrame:
    """Retention or entry-point role of each category by mean previous purchases."""
    return _categories(threshold).of(df)


def _segments() -> GroupedReport:

    def finish(g: DataFrame) -> DataFrame:
        # Neither window has a partition key, but they run over one row per segment.
        by_clv = Window.orderBy(F.col("avg_clv_proxy").desc_nulls_last())
        return g.select(
            "*", r_up(F.col("count") * F.lit(100.0) / F.sum("count").over(Window.partitionBy()), 1).alias("pct_of_total"),
            F.rank().over(by_clv).cast("bigint").alias("clv_rank"),
        ).orderBy("clv_rank", F.col("customer_segment").asc_nulls_last())

    measures = _measures("count", "avg_spend", "avg_prev_purchases", "avg_clv_proxy", "avg_rating", "avg_age", "avg_annual_freq",
                         "subscribers", "pct_female", "avg_loyalty_value_score", "avg_loyalty_behavior_score",
                         avg_age=_mean("age", 1), pct_female=r_up(F.count_if(F.col("gender") == "Female") * F.lit(100.0) / _rows(), 1))
    return GroupedReport({"customer_segment": F.col("customer_segment")},
                         measures | {"avg_annual_freq": _mean("purchase_freq_numeric", 1)}, finish)


def segment_profile_report(df: DataFrame) -> DataFrame:
    """Segment profile with share of rows and CLV rank (with gaps)."""
    return _segments().of(df)


SUNSET_KEYS = ("category", "season", "frequency_of_purchases")


def _sunset_groups(segment: str = D.SUNSET_SEGMENT, k: int = D.SUNSET_TOP_K) -> GroupedReport:
    return GroupedReport({c: F.col(c) for c in ("customer_segment", *SUNSET_KEYS)}, _measures(
        "count", "avg_spend", "avg_prev_purchases", "avg_rating", "avg_loyalty_value_score", "avg_loyalty_behavior_score"),
        lambda g: _sorted_by("avg_spend", *SUNSET_KEYS)(
            g.where(F.col("customer_segment") == segment).drop("customer_segment")).limit(k))


def promo_sunset_report(df: DataFrame, segment: str = D.SUNSET_SEGMENT, k: int = D.SUNSET_TOP_K) -> DataFrame:
    """Top ``k`` (category, season, frequency) groups by spend within one segment."""
    return _sunset_groups(segment, k).of(df)


def _business_reports() -> dict[str, GroupedReport]:
    return {
        "Q1 Value Tier Separation": _value_tiers(), "Q2 Promo vs Organic": _buyer_types(), "Q3 Geographic Signal": _states(),
        "Q4 Category Affinity": _categories(), "Q5 Ideal Customer Profile": _segments(), "Bonus Promo Sunset Target": _sunset_groups(),
    }


def business_report_groups(df: DataFrame) -> DataFrame:
    """The groups of all six business reports from one scan and one aggregate, for :func:`reports_from_groups`.

    Each row belongs to the report numbered in ``report`` and holds that report's measures
    in a column of its own.  A measure that several reports share is computed once.
    """
    reports = _business_reports().values()
    keys = {name: key for report in reports for name, key in report.keys.items()}
    # The groups' columns get names of their own, as measures read columns called the same.
    rows = df.select("*", *[key.alias(f"_by_{name}") for name, key in keys.items()])
    sets = [[f"_by_{name}" for name in report.keys] for report in reports]
    ids = [sum(1 << place for place, name in enumerate(reversed(keys)) if name not in report.keys) for report in reports]
    number = F.element_at(F.create_map(*[F.lit(x) for i, own in enumerate(ids) for x in (own, i)]), F.grouping_id().cast("int"))
    measures = [F.struct(*[m.alias(name) for name, m in report.measures.items()]).alias(f"_of_{i}") for i, report in enumerate(reports)]
    return rows.groupingSets(sets, *[f"_by_{name}" for name in keys]).agg(number.alias("report"), *measures)


def reports_from_groups(groups: DataFrame) -> dict[str, DataFrame]:
    """The six business reports by title, each equal to its own function over the whole table."""
    return {title: report.finish(groups.where(F.col("report") == i).select(
        *[F.col(f"_by_{name}").alias(name) for name in report.keys], f"_of_{i}.*"))
        for i, (title, report) in enumerate(_business_reports().items())}


def promo_sunset_targets(df: DataFrame, segment: str = D.SUNSET_SEGMENT, k: int = D.SUNSET_TOP_K) -> DataFrame:
    """Row-level targets: rows of the segment inside the groups the sunset report picks.

    The report holds at most ``k`` rows, so it is broadcast (size proven by
    the limit) and the row-level side is never shuffled.
    """
    groups = promo_sunset_report(df, segment, k).select(*[F.col(c).alias(f"_g_{c}") for c in SUNSET_KEYS])
    rows = df.where(F.col("customer_segment") == segment)
    cond = None
    for c in SUNSET_KEYS:
        e = rows[c].eqNullSafe(groups[f"_g_{c}"])
        cond = e if cond is None else cond & e
    return rows.join(F.broadcast(groups), cond, "left_semi").select(
        "customer_id", *SUNSET_KEYS, "purchase_amount_usd", "estimated_clv_proxy", "loyalty_score_behavior")


def top_customers_per_state(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest CLV proxy in each mapped state.

    ``row_number() <= k`` becomes a window group limit: each task keeps only
    its top ``k`` rows per state before the shuffle, so a state holding a
    large share of all rows costs no more than any other.
    """
    w = Window.partitionBy("state_abbrev").orderBy(
        F.col("estimated_clv_proxy").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
        F.col("value_composite").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    return df.where(F.col("state_abbrev").isNotNull()).select(
        "state_abbrev", F.row_number().over(w).alias("rank"), "customer_id", "estimated_clv_proxy",
        "value_tier", "customer_segment",
    ).where(F.col("rank") <= k).select("state_abbrev", F.col("rank").cast("int"), "customer_id",
                                       "estimated_clv_proxy", "value_tier", "customer_segment")


def state_tier_mix(df: DataFrame) -> DataFrame:
    """Rows per (state code, tier) and the tier's share of the state's rows."""
    g = df.groupBy("state_abbrev", "value_tier").agg(_rows().cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("state_abbrev"))
    return g.select("state_abbrev", "value_tier", "rows", r_up(F.col("rows") * F.lit(100.0) / total, 2).alias("share_pct"))


def segment_season_matrix(df: DataFrame, seasons=("Winter", "Spring", "Summer", "Fall")) -> DataFrame:
    """Cross-tab of segment by season, with the remaining rows in ``other_season``."""
    season = F.col("season")
    counts = [F.count_if(season == s).cast("bigint").alias(s.lower()) for s in seasons]
    other = F.count_if(season.isNull() | ~season.isin(*seasons)).cast("bigint").alias("other_season")
    return df.groupBy("customer_segment").agg(*counts, other)


def category_tier_revenue(df: DataFrame) -> DataFrame:
    """Spend and CLV per (category, tier), with each tier's share of the category's CLV."""
    g = df.groupBy("category", "value_tier").agg(
        _rows().cast("bigint").alias("rows"),
        F.sum("purchase_amount_usd").alias("total_spend"),
        F.sum("estimated_clv_proxy").alias("total_clv"),
    )
    cat_total = F.sum("total_clv").over(Window.partitionBy("category"))
    share = F.when(cat_total != 0, r_up(F.col("total_clv") * F.lit(100.0) / cat_total, 2))
    return g.select("category", "value_tier", "rows", "total_spend", "total_clv", share.alias("clv_share_pct"))


def customer_rollup(df: DataFrame) -> DataFrame:
    """One row per customer id over the enriched rows.

    Customer ids repeat across rows, so per-customer questions need the rows
    folded first: the row count, total and mean spend, mean rating, the best
    CLV proxy and composite, and the tier and segment of the customer's
    highest-composite row (ties go to the greater segment, then tier).  Every
    measure is a partial aggregate, so a customer holding a large share of all
    rows is folded inside each task before the shuffle.
    """
    best = F.max(F.struct("value_composite", "customer_segment", "value_tier"))
    return df.groupBy("customer_id").agg(
        _rows().cast("bigint").alias("rows"),
        F.sum("purchase_amount_usd").cast("bigint").alias("total_spend"),
        *_aggs("avg_spend", "avg_rating"),
        F.max("estimated_clv_proxy").alias("best_clv_proxy"),
        best.alias("_best"),
    ).select("customer_id", "rows", "total_spend", "avg_spend", "avg_rating", "best_clv_proxy",
             F.col("_best.value_composite").alias("best_composite"),
             F.col("_best.value_tier").alias("value_tier"),
             F.col("_best.customer_segment").alias("customer_segment"))
