"""Runnable jobs: each takes a Spark session and a dataset folder and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet`` (``shopper_purchases``,
``legacy_purchases``, ``purchase_exports``, and any other table for the
schema-generic profilers).  Jobs that publish tables write below
:func:`shopscope.plans.publish.output_root`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope import defaults as D
from shopscope.functions.stats import exact_quantiles
from shopscope.operators import analysis, baskets, profiling, reports, sources_compare
from shopscope.operators.cleaning import duplicate_count as _duplicate_count
from shopscope.operators.cleaning import standardize
from shopscope.operators.clusters import cluster_rows
from shopscope.operators.features import reason_without_value
from shopscope.operators.upsert import parsed_updates, upsert_by_customer
from shopscope.operators.validation import assert_no_nulls, null_check
from shopscope.plans import publish
from shopscope.plans.enrich import Enrichment, cache_bounded, clean, enrich, first_pass, prepare, value_cut_points
from shopscope.plans.history import update_profile_history
from shopscope.plans.replay import replay_quarantine
from shopscope.plans.report_sql import VALUE_TIER_REPORT_SQL
from shopscope.plans.report_sql import run_report_sql as _run_sql
from shopscope.sources import exports
from shopscope.sources.csv_io import CsvScan, scan_csv
from shopscope.sources.tables import read_table

log = logging.getLogger("shopscope.jobs")

CURRENT = "shopper_purchases"
LEGACY = "legacy_purchases"
EXPORTS = "purchase_exports"

APPROX_ACCURACY = 10_000  # rank error at most 1 / 10,000 of the rows
REPORTED_MISFITS = 20  # kinds of values named in the log; the table has all
DISTINCT_SKETCH_BITS = 17  # log2 of the sketch's registers


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CURRENT)


def _run(spark: SparkSession, base: str) -> Enrichment:
    return enrich(_raw(spark, base))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as the new version of table ``name``, read back."""
    return publish.publish_version(spark, {name: df}, f"{publish.output_root(spark)}/{name}")[name]


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).enriched


# ---------------------------------------------------------------- cleaning

def clean_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Standardized, deduplicated rows with imputed ratings and state codes."""
    return clean(_raw(spark, base))


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows before and after exact-duplicate removal."""
    return _duplicate_count(standardize(_raw(spark, base)))


def imputation_report(spark: SparkSession, base: str) -> DataFrame:
    """Ratings missing after deduplication and the exact median used to fill them."""
    rows = cache_bounded(prepare(_raw(spark, base)))
    rating = F.col("review_rating")
    r = rows.agg(F.count_if(rating.isNull()).alias("imputed"), F.count(rating), F.min(rating), F.max(rating)).first()
    median = exact_quantiles(rows, {"r": rating}, {"r": [0.5]}, profile={"r": r[1:]})["r"][0]
    return spark.createDataFrame([(r["imputed"], median)], "imputed_rows bigint, median_used double")


def unmapped_audit(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned rows with no state code and rows with no annual frequency."""
    fp = first_pass(prepare(_raw(spark, base)))
    return spark.createDataFrame([(fp.row["unmapped_loc"], fp.row["unmapped_freq"])],
                                 "unmapped_locations bigint, unmapped_frequencies bigint")


def unmapped_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each location value without a state code, with its row count."""
    cleaned = clean(_raw(spark, base))
    return cleaned.where(F.col("state_abbrev").isNull()).groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def discount_promo_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Cross-tab of discount_applied against promo_code_used."""
    cleaned = clean(_raw(spark, base))
    return cleaned.groupBy("discount_applied", "promo_code_used").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "*", F.col("discount_applied").eqNullSafe(F.col("promo_code_used")).alias("agrees"))


def repeated_customer_ids(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids on more than one cleaned row, with distinct amounts among them."""
    cleaned = clean(_raw(spark, base))
    return cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("purchase_amount_usd").cast("bigint").alias("distinct_amounts"),
    ).where(F.col("rows") >= 2)


# ---------------------------------------------------------------- features

def value_features(spark: SparkSession, base: str) -> DataFrame:
    """Promo flags, annual frequency, CLV proxy, composite and value tier per row."""
    return _enriched(spark, base).select(
        "customer_id", "purchase_amount_usd", "previous_purchases", "frequency_of_purchases", "promo_code_used",
        "promo_dependency_score", "is_promo_dependent", "purchase_freq_numeric", "estimated_clv_proxy",
        "value_composite", "value_tier")


def loyalty_features(spark: SparkSession, base: str) -> DataFrame:
    """Flags, component scores, both loyalty scores and the segment per row."""
    return _enriched(spark, base).select(
        "customer_id", "value_tier", "is_promo_dependent", "satisfaction_flag", "is_subscriber", "tenure_score",
        "spend_score", "satisfaction_score", "frequency_score", "loyalty_score_value", "promo_independence",
        "loyalty_score_behavior", "customer_segment")


def value_cutpoints(spark: SparkSession, base: str) -> DataFrame:
    """Exact 0.33 and 0.66 quantiles of the value composite."""
    n, (q33, q66) = value_cut_points(_raw(spark, base))
    return spark.createDataFrame([(n, q33, q66)], "n_values bigint, q33 double, q66 double")


def _approx_quantile(value: Column, n: int, p: float) -> Column:
    """Approximate quantile of ``n`` values, interpolated between the two ranks around it."""
    if not n:
        return F.lit(None).cast("double")
    at = p * (n - 1)
    below = int(at)
    shares = [(below + 0.5) / n, (min(below + 1, n - 1) + 0.5) / n]
    found = F.percentile_approx(value, F.array(*map(F.lit, shares)), APPROX_ACCURACY)
    return found[0] + (found[1] - found[0]) * F.lit(at - below)


def approx_value_cutpoints(spark: SparkSession, base: str) -> DataFrame:
    """Approximate composite cut points (rank error at most 1e-4) from one sketch aggregate."""
    rows = cache_bounded(prepare(_raw(spark, base)))
    fp = first_pass(rows)
    n = fp.n_composites
    v = fp.composite() if n else F.lit(None).cast("double")
    return rows.agg(F.count(v).cast("bigint").alias("n_values"),
                    *[_approx_quantile(v, n, p).alias(name) for p, name in zip(D.TIER_PROBS, ("q33", "q66"))])


def approx_rating_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median rating (rank error at most 1e-4) over deduplicated rows."""
    rows = cache_bounded(prepare(_raw(spark, base)).select("review_rating"))
    r = F.col("review_rating")
    n = rows.agg(F.count(r)).first()[0]
    return rows.agg(F.count(r).cast("bigint").alias("n_values"), _approx_quantile(r, n, 0.5).alias("median_rating"))


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Row count and a sketch's estimate of distinct customer ids (about 0.3% standard error)."""
    cleaned = prepare(_raw(spark, base))
    return cleaned.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                       F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(DISTINCT_SKETCH_BITS))).cast("bigint").alias("approx_customers"))


# ---------------------------------------------------------------- enrichment and export

def enrich_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: enrich, validate the feature columns, write both tables; return the enriched table."""
    run = _run(spark, base)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    return publish.publish_version(spark, {"enriched": run.enriched, "customer_features": run.features()},
                                   publish.output_root(spark) + "/enrich_purchases")["enriched"]


def customer_features(spark: SparkSession, base: str) -> DataFrame:
    """Validate and write the 17-column feature table; on any null it fails and the earlier table stays."""
    run = _run(spark, base)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    return _written(spark, "customer_features", run.features())


def feature_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Null count per feature column and whether the export may proceed."""
    return null_check(_enriched(spark, base), D.FEATURE_COLUMNS)


def export_features_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write enriched and feature tables as CSV; return the feature CSV read back."""
    run = _run(spark, base)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    root = publish.output_root(spark) + "/export_features_csv"
    return publish.write_csv_pair(run.enriched, run.features(), root)


def publish_enriched_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Write the enriched table partitioned by segment; return rows per partition."""
    run = _run(spark, base)
    return publish.publish_partitioned(run.enriched, publish.output_root(spark) + "/enriched_by_segment",
                                       "customer_segment")


def analysis_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Publish enriched table, features, segment summary and loyalty comparison, with a manifest."""
    run = _run(spark, base)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    tables = [
        ("Cleaned Full Dataset", run.enriched, False),
        ("Customer Features", run.features(), False),
        ("Segment Summary", analysis.segment_summary(run.enriched), True),
        ("Loyalty Score Comparison", analysis.loyalty_comparison(run.enriched), True),
    ]
    return publish.publish_bundle(spark, tables, publish.output_root(spark) + "/analysis_bundle")


def segment_reports_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Publish the six business reports with a manifest; one pass over the enriched rows serves them all."""
    run = _run(spark, base)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    groups = _written(spark, "segment_report_groups", reports.business_report_groups(run.enriched))
    tables = [(title, report, True) for title, report in reports.reports_from_groups(groups).items()]
    return publish.publish_bundle(spark, tables, publish.output_root(spark) + "/segment_reports")


def run_report_sql(spark: SparkSession, base: str) -> DataFrame:
    """Register the enriched table as ``customers`` and run the value-tier report SQL."""
    return _run_sql(_enriched(spark, base), VALUE_TIER_REPORT_SQL)


# ---------------------------------------------------------------- profiling

def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Shape of the raw export and of the cleaned table."""
    raw = _raw(spark, base)
    return profiling.table_shape(raw, "raw").unionByName(profiling.table_shape(clean(_raw(spark, base)), "clean"))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_profile(_raw(spark, base))


def remaining_nulls(spark: SparkSession, base: str) -> DataFrame:
    return profiling.remaining_nulls(clean(_raw(spark, base)))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profiling.describe_numeric(_raw(spark, base))


def top_values(spark: SparkSession, base: str) -> DataFrame:
    return profiling.top_values(_raw(spark, base))


def describe_enriched(spark: SparkSession, base: str) -> DataFrame:
    return profiling.describe_all(_enriched(spark, base))


def feature_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.value_counts(
        _enriched(spark, base), ["is_promo_dependent", "value_tier", "satisfaction_flag", "is_subscriber"],
        domains={"value_tier": D.TIER_LABELS})


def feature_ranges(spark: SparkSession, base: str) -> DataFrame:
    return analysis.feature_ranges(_enriched(spark, base))


def flag_rates(spark: SparkSession, base: str) -> DataFrame:
    return analysis.flag_rates(_enriched(spark, base))


def lineitem_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_profile(read_table(spark, base, "lineitem"))


def orders_describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profiling.describe_numeric(read_table(spark, base, "orders"))


# ---------------------------------------------------------------- analysis

def segment_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Six clusters of the purchases by their scores, beside the rule-based segments."""
    scores = ["tenure_score", "spend_score", "satisfaction_score", "frequency_score", "promo_independence"]
    return cluster_rows(_enriched(spark, base).select("customer_id", "customer_segment", *scores), scores, "customer_segment")


def cohort_means(spark: SparkSession, base: str) -> DataFrame:
    return analysis.cohort_means(_enriched(spark, base))


def loyalty_correlation(spark: SparkSession, base: str) -> DataFrame:
    return analysis.loyalty_correlation(_enriched(spark, base))


def loyalty_winner(spark: SparkSession, base: str) -> DataFrame:
    return analysis.loyalty_winner(_enriched(spark, base))


def loyalty_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of both loyalty scores, rounded for side-by-side reading."""
    scores = ["loyalty_score_value", "loyalty_score_behavior"]
    return profiling.describe_numeric(_enriched(spark, base), scores, digits=4).withColumnRenamed("column_name", "score_name")


def segment_distribution(spark: SparkSession, base: str) -> DataFrame:
    return analysis.segment_distribution(_enriched(spark, base))


def loyalty_comparison(spark: SparkSession, base: str) -> DataFrame:
    return analysis.loyalty_comparison(_enriched(spark, base))


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return analysis.segment_summary(_enriched(spark, base))


# ---------------------------------------------------------------- reports

def value_tier_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.value_tier_report(_enriched(spark, base))


def buyer_type_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.buyer_type_report(_enriched(spark, base))


def geo_opportunity_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.geo_opportunity_report(_enriched(spark, base))


def category_role_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_role_report(_enriched(spark, base))


def segment_profile_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.segment_profile_report(_enriched(spark, base))


def promo_sunset_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.promo_sunset_report(_enriched(spark, base))


def promo_sunset_targets(spark: SparkSession, base: str) -> DataFrame:
    return reports.promo_sunset_targets(_enriched(spark, base))


def customer_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Enriched rows folded to one row per customer id, with the best row's tier and segment."""
    return reports.customer_rollup(_enriched(spark, base))


def top_customers_per_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_per_state(_enriched(spark, base))


def state_tier_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.state_tier_mix(_enriched(spark, base))


def segment_season_matrix(spark: SparkSession, base: str) -> DataFrame:
    return reports.segment_season_matrix(_enriched(spark, base))


def category_tier_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_tier_revenue(_enriched(spark, base))


# ---------------------------------------------------------------- two sources

def column_name_map(spark: SparkSession, base: str) -> DataFrame:
    return sources_compare.column_name_map({CURRENT: _raw(spark, base), LEGACY: read_table(spark, base, LEGACY)})


def combine_purchase_sources(spark: SparkSession, base: str) -> DataFrame:
    return sources_compare.combine_sources(_raw(spark, base), read_table(spark, base, LEGACY))


def cross_sell_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that the same customers bought in either export, with their lift."""
    bought = [df.select("customer_id", "item_purchased") for df in (_raw(spark, base), read_table(spark, base, LEGACY))]
    return baskets.cross_sell_pairs(bought[0].unionByName(bought[1]))


def source_overlap(spark: SparkSession, base: str) -> DataFrame:
    return sources_compare.source_overlap(_raw(spark, base), read_table(spark, base, LEGACY))


def category_spend_drift(spark: SparkSession, base: str) -> DataFrame:
    return sources_compare.category_spend_drift(combine_purchase_sources(spark, base))


def unmapped_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return sources_compare.unmapped_frequencies({"current": _raw(spark, base), "legacy": read_table(spark, base, LEGACY)})


def combined_feature_null_check(spark: SparkSession, base: str) -> DataFrame:
    """Feature null check over the stacked exports, enriched without a second deduplication."""
    combined = combine_purchase_sources(spark, base)
    run = enrich(combined, standardized=True, dedupe=False)
    return null_check(run.enriched, D.FEATURE_COLUMNS)


# ---------------------------------------------------------------- landed exports

def scan_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed purchase rows of the CSV files in ``path``.

    Records with values that don't fit their column are reported in the log and
    kept whole, as text, in the table ``scanned_purchases`` (see :class:`CsvScan`).
    """
    scan = CsvScan(_written(spark, "scanned_purchases", scan_csv(spark, path).records))
    for fault in scan.report().orderBy(F.desc("count"), "column_name", "value").limit(REPORTED_MISFITS).collect():
        log.warning("%d values %r don't fit column %s (%s)", fault["count"], fault["value"], fault["column_name"], fault["data_type"])
    return scan.rows


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EXPORTS, exports.LINE_SCHEMA)


def ingest_export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed purchase rows from the first delivery of every landed export file; rejected lines go to a quarantine table."""
    parsed = exports.parse_exports(_lines(spark, base))
    return publish.publish_version(spark, {"accepted": exports.accepted_rows(parsed), "quarantine": exports.rejected_lines(parsed)},
                                   publish.output_root(spark) + "/export_ingest")["accepted"]


def replay_quarantined_exports(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the exports, then recover the quarantined lines whose amount is only written differently; returns these rows."""
    ingest_export_csv(spark, base)
    return replay_quarantine(spark, _lines(spark, base), publish.output_root(spark) + "/export_ingest")


def customer_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of equal subscription and location per customer; files that landed since the last run are merged in."""
    return update_profile_history(spark, _lines(spark, base), f"{publish.output_root(spark)}/customer_profiles/{publish.slug(base)}")


def export_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Export lines rejected by the ingest, with the reason."""
    return exports.rejected_lines(exports.parse_exports(_lines(spark, base)))


def redelivered_exports(spark: SparkSession, base: str) -> DataFrame:
    return exports.redelivered_exports(_lines(spark, base))


def _upserted(spark: SparkSession, base: str) -> DataFrame:
    current = cache_bounded(prepare(_raw(spark, base))).drop("_copies")
    return upsert_by_customer(current, parsed_updates(_lines(spark, base)))


def upsert_export_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the purchase table after merging each customer's rows from their latest export file."""
    return _written(spark, "merged_purchases", _upserted(spark, base))


def enrich_after_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment re-run over the merged purchase table, validated before any write.

    Rows without a lifetime value take no part in it; they go to a quarantine table with the reason.
    """
    merged = prepare(_upserted(spark, base).drop("source"), standardized=True).drop("_copies")
    rows = cache_bounded(merged.withColumn("reason", reason_without_value()))
    run = enrich(rows.where("reason IS NULL").drop("reason"), standardized=True, dedupe=False, persist=False)
    assert_no_nulls(run.enriched, D.FEATURE_COLUMNS)
    tables = {"quarantine": rows.where("reason IS NOT NULL"), "enriched": run.enriched, "customer_features": run.features()}
    return publish.publish_version(spark, tables,
                                   publish.output_root(spark) + "/enrich_after_upsert")["enriched"]


def tier_migration_after_upsert(spark: SparkSession, base: str) -> DataFrame:
    """How customers moved between tiers and segments when the merge was enriched again.

    Each customer is represented by their highest-composite row before and
    after; the result counts customers per (before, after) pair, with
    ``None`` on the before side for customers new to the table.
    """
    before = _run(spark, base).enriched
    # Merged rows differ already: a customer's rows come from one source, without equal ones.
    merged = _upserted(spark, base).select("customer_id", *D.DERIVED_FROM)
    after = enrich(merged, standardized=True, dedupe=False).enriched

    def pick(df: DataFrame, tag: str) -> DataFrame:
        best = F.max(F.struct(F.col("value_composite"), F.col("customer_segment"), F.col("value_tier")))
        return df.groupBy("customer_id").agg(best.alias("b")).select(
            "customer_id", F.col("b.value_tier").alias(f"{tag}_tier"), F.col("b.customer_segment").alias(f"{tag}_segment"))

    moved = pick(before, "before").join(pick(after, "after"), "customer_id", "full_outer")
    return moved.groupBy("before_tier", "after_tier", "before_segment", "after_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")).select(
        "*", F.col("before_segment").eqNullSafe(F.col("after_segment")).alias("unchanged"))
