"""DuckDB SQL stating what many of the queries return, used to test them.

Each entry of ``ORACLE`` is named for the query it checks and reads the input
tables as views under their own names (``shopper_purchases``, ...).  The SQL
is written independently of the Spark code: it rounds through DECIMAL casts,
takes quantiles with ``quantile_cont`` and deduplicates with ``DISTINCT``.
"""

from __future__ import annotations

from shopscope.defaults import ANNUAL_PURCHASES, STATE_CODES


def _case(col: str, mapping: dict, quote_values: bool) -> str:
    def lit(v):
        return "'" + str(v).replace("'", "''") + "'" if quote_values else str(v)
    arms = " ".join(f"WHEN '{k}' THEN {lit(v)}" for k, v in mapping.items())
    return f"CASE {col} {arms} END"


def r_up(x: str, d: int) -> str:
    """Half away from zero, after snapping float noise with a DECIMAL cast."""
    return f"CAST(ROUND(CAST({x} AS DECIMAL(38, 10)), {d}) AS DOUBLE)"


def r_even(x: str, d: int) -> str:
    """Half to even, after snapping float noise with a DECIMAL cast."""
    s = f"1{'0' * d}"
    return f"(round_even(CAST(CAST(({x}) * {s} AS DECIMAL(38, 6)) AS DOUBLE), 0) / {s})"


FREQ = _case("frequency_of_purchases", ANNUAL_PURCHASES, False)
STATE = _case("location", STATE_CODES, True)
PROMO = "(CASE WHEN promo_code_used IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END)"

# Cleaned, deduplicated purchase rows (NaN ratings as null), before imputation.
DEDUPED = """
src AS (
  SELECT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating)
  FROM shopper_purchases
),
dedup AS (SELECT DISTINCT * FROM src)"""

ENRICHED = f"""WITH {DEDUPED},
base AS (SELECT *, CAST({FREQ} AS BIGINT) AS _freq, {STATE} AS _state FROM dedup),
st AS (
  SELECT median(review_rating) AS med, min(review_rating) AS r0, max(review_rating) AS r1,
         min(purchase_amount_usd) AS a0, max(purchase_amount_usd) AS a1,
         min(_freq) AS f0, max(_freq) AS f1, min(previous_purchases) AS p0, max(previous_purchases) AS p1
  FROM base
),
comp AS (
  SELECT base.*, st.*,
         (purchase_amount_usd - a0) / NULLIF(a1 - a0, 0) AS _spend,
         (_freq - f0) / NULLIF(f1 - f0, 0) AS _fs,
         (previous_purchases - p0) / NULLIF(p1 - p0, 0) AS _tenure,
         (COALESCE(review_rating, med) - r0) / NULLIF(r1 - r0, 0) AS _sat
  FROM base, st
),
comp2 AS (SELECT *, (_spend + _fs + _tenure) / 3 AS _vc FROM comp),
cuts AS (SELECT quantile_cont(_vc, 0.33) AS q33, quantile_cont(_vc, 0.66) AS q66, count(_vc) AS n_vc FROM comp2),
tiered AS (
  SELECT comp2.*, cuts.*,
         CASE WHEN _vc <= q33 THEN 'Low' WHEN _vc <= q66 THEN 'Mid' WHEN _vc IS NOT NULL THEN 'High' END AS _tier
  FROM comp2, cuts
),
enriched AS (
  SELECT customer_id, age, gender, item_purchased, category, purchase_amount_usd, location, size, color, season,
         COALESCE(review_rating, med) AS review_rating, subscription_status, shipping_type, discount_applied,
         promo_code_used, previous_purchases, payment_method, frequency_of_purchases,
         CAST(review_rating IS NULL AS INTEGER) AS review_rating_was_null,
         _state AS state_abbrev,
         CAST({PROMO} AS DOUBLE) AS promo_dependency_score,
         {PROMO} AS is_promo_dependent,
         _freq AS purchase_freq_numeric,
         purchase_amount_usd * _freq AS estimated_clv_proxy,
         _vc AS value_composite,
         _tier AS value_tier,
         CASE WHEN COALESCE(review_rating, med) >= med THEN 1 ELSE 0 END AS satisfaction_flag,
         CASE WHEN subscription_status IS NOT DISTINCT FROM 'Yes' THEN 1 ELSE 0 END AS is_subscriber,
         _tenure AS tenure_score, _spend AS spend_score, _sat AS satisfaction_score,
         (_tenure + _spend + _sat) / 3 AS loyalty_score_value,
         _fs AS frequency_score,
         1 - {PROMO} AS promo_independence,
         (_fs + _tenure + (1 - {PROMO})) / 3 AS loyalty_score_behavior,
         CASE WHEN _tier IS NOT NULL AND {PROMO} = 0 THEN _tier || '-Value Organic'
              WHEN _tier IS NOT NULL AND {PROMO} = 1 THEN _tier || '-Value Promo-Dependent'
              ELSE 'Unknown' END AS customer_segment
  FROM tiered
)
"""

FEATURES = ("customer_id, promo_dependency_score, is_promo_dependent, purchase_freq_numeric, estimated_clv_proxy, "
            "value_composite, value_tier, tenure_score, spend_score, satisfaction_score, loyalty_score_value, "
            "frequency_score, promo_independence, loyalty_score_behavior, satisfaction_flag, is_subscriber, "
            "customer_segment")


def _measure(name: str) -> str:
    defs = {
        "avg_spend": r_up("AVG(purchase_amount_usd)", 2),
        "avg_prev_purchases": r_up("AVG(previous_purchases)", 2),
        "avg_annual_freq": r_up("AVG(purchase_freq_numeric)", 2),
        "avg_clv_proxy": r_up("AVG(estimated_clv_proxy)", 2),
        "avg_rating": r_up("AVG(review_rating)", 2),
        "subscribers": "CAST(SUM(is_subscriber) AS BIGINT)",
        "promo_pct": r_up("SUM(is_promo_dependent) * 100e0 / COUNT(*)", 1),
        "promo_rate_pct": r_up("SUM(is_promo_dependent) * 100e0 / COUNT(*)", 1),
        "avg_loyalty_value_score": r_up("AVG(loyalty_score_value)", 4),
        "avg_loyalty_behavior_score": r_up("AVG(loyalty_score_behavior)", 4),
    }
    return f"{defs[name]} AS {name}"


def _measures(*names: str) -> str:
    return ", ".join(_measure(n) for n in names)


VALUE_TIER_REPORT = ENRICHED + f"""
SELECT value_tier, CAST(COUNT(*) AS BIGINT) AS customer_count,
       {_measures("avg_spend", "avg_prev_purchases", "avg_annual_freq", "avg_clv_proxy", "avg_rating", "subscribers",
                  "promo_pct", "avg_loyalty_value_score", "avg_loyalty_behavior_score")}
FROM enriched GROUP BY value_tier"""

BUYER_TYPE_REPORT = ENRICHED + f"""
SELECT CASE WHEN is_promo_dependent = 1 THEN 'Promo-Dependent' ELSE 'Organic' END AS buyer_type,
       CAST(COUNT(*) AS BIGINT) AS customer_count,
       {_measures("avg_spend", "avg_prev_purchases", "avg_clv_proxy", "avg_rating", "avg_annual_freq", "subscribers",
                  "avg_loyalty_value_score", "avg_loyalty_behavior_score")}
FROM enriched GROUP BY 1"""

GEO_OPPORTUNITY_REPORT = ENRICHED + f""",
g AS (
  SELECT location AS state, CAST(COUNT(*) AS BIGINT) AS customers,
         {_measures("avg_spend", "avg_clv_proxy", "avg_rating", "promo_rate_pct", "avg_loyalty_value_score",
                    "avg_loyalty_behavior_score")}
  FROM enriched GROUP BY location HAVING COUNT(*) >= 5
)
SELECT *, CASE WHEN avg_spend > 64 AND promo_rate_pct < 45 THEN 'High Opportunity'
               WHEN avg_spend > 58 AND promo_rate_pct < 52 THEN 'Moderate Opportunity'
               ELSE 'Discount Dependent' END AS geo_classification
FROM g ORDER BY avg_clv_proxy DESC, state ASC NULLS LAST LIMIT 15"""

CATEGORY_ROLE_REPORT = ENRICHED + f""",
g AS (
  SELECT category, CAST(COUNT(*) AS BIGINT) AS total_customers,
         {_measures("avg_prev_purchases", "avg_spend", "avg_clv_proxy", "promo_rate_pct", "avg_rating",
                    "avg_loyalty_value_score", "avg_loyalty_behavior_score")}
  FROM enriched GROUP BY category
)
SELECT *, CASE WHEN avg_prev_purchases >= 25.5 THEN 'Retention Category' ELSE 'Entry-Point Category' END AS category_role
FROM g"""

SEGMENT_PROFILE_REPORT = ENRICHED + f""",
g AS (
  SELECT customer_segment, CAST(COUNT(*) AS BIGINT) AS count,
         {_measures("avg_spend", "avg_prev_purchases", "avg_clv_proxy", "avg_rating")},
         {r_up("AVG(age)", 1)} AS avg_age, {r_up("AVG(purchase_freq_numeric)", 1)} AS avg_annual_freq,
         {_measures("subscribers")},
         {r_up("SUM(CASE WHEN gender = 'Female' THEN 1 ELSE 0 END) * 100e0 / COUNT(*)", 1)} AS pct_female,
         {_measures("avg_loyalty_value_score", "avg_loyalty_behavior_score")}
  FROM enriched GROUP BY customer_segment
)
SELECT *, {r_up("count * 100e0 / SUM(count) OVER ()", 1)} AS pct_of_total,
       CAST(RANK() OVER (ORDER BY avg_clv_proxy DESC) AS BIGINT) AS clv_rank
FROM g"""

PROMO_SUNSET_REPORT = ENRICHED + f"""
SELECT category, season, frequency_of_purchases, CAST(COUNT(*) AS BIGINT) AS count,
       {_measures("avg_spend", "avg_prev_purchases", "avg_rating", "avg_loyalty_value_score", "avg_loyalty_behavior_score")}
FROM enriched WHERE customer_segment = 'High-Value Promo-Dependent'
GROUP BY category, season, frequency_of_purchases
ORDER BY avg_spend DESC, category ASC NULLS LAST, season ASC NULLS LAST, frequency_of_purchases ASC NULLS LAST
LIMIT 15"""

SEGMENT_DISTRIBUTION = ENRICHED + f"""
SELECT customer_segment, CAST(COUNT(customer_id) AS BIGINT) AS count,
       {r_even("AVG(estimated_clv_proxy)", 2)} AS avg_clv, {r_even("AVG(purchase_amount_usd)", 2)} AS avg_spend,
       {r_even("AVG(review_rating)", 2)} AS avg_rating
FROM enriched GROUP BY customer_segment"""

LOYALTY_COMPARISON = ENRICHED + f"""
SELECT customer_segment, CAST(COUNT(customer_id) AS BIGINT) AS count,
       {r_even("AVG(loyalty_score_value)", 4)} AS avg_loyalty_value_score,
       {r_even("AVG(loyalty_score_behavior)", 4)} AS avg_loyalty_behavior_score,
       {r_even("AVG(estimated_clv_proxy)", 4)} AS avg_clv, {r_even("AVG(purchase_amount_usd)", 4)} AS avg_spend,
       {r_even(r_even("AVG(is_promo_dependent)", 4) + " * 100", 1)} AS promo_pct
FROM enriched GROUP BY customer_segment"""

LOYALTY_SCORE_SUMMARY = ENRICHED + " UNION ALL ".join(f"""
SELECT '{c}' AS score_name, COUNT({c}) AS count, {r_even(f"AVG({c})", 4)} AS mean, {r_even(f"STDDEV_SAMP({c})", 4)} AS std,
       {r_even(f"MIN({c})", 4)} AS min, {r_even(f"QUANTILE_CONT({c}, 0.25)", 4)} AS p25, {r_even(f"QUANTILE_CONT({c}, 0.5)", 4)} AS p50,
       {r_even(f"QUANTILE_CONT({c}, 0.75)", 4)} AS p75, {r_even(f"MAX({c})", 4)} AS max
FROM enriched""" for c in ("loyalty_score_value", "loyalty_score_behavior"))

SEGMENT_SUMMARY = ENRICHED + f"""
SELECT customer_segment, CAST(COUNT(customer_id) AS BIGINT) AS count,
       {r_even("AVG(estimated_clv_proxy)", 2)} AS avg_clv, {r_even("AVG(purchase_amount_usd)", 2)} AS avg_spend,
       {r_even("AVG(review_rating)", 2)} AS avg_rating,
       {r_even(r_even("AVG(is_promo_dependent)", 2) + " * 100", 1)} AS promo_pct
FROM enriched GROUP BY customer_segment"""

COHORT_MEANS = ENRICHED + f"""
SELECT {r_even("AVG(CASE WHEN value_tier = 'High' THEN loyalty_score_value END)", 4)} AS high_tier_loyalty_value,
       {r_even("AVG(CASE WHEN value_tier = 'Low' THEN loyalty_score_value END)", 4)} AS low_tier_loyalty_value,
       {r_even("AVG(CASE WHEN is_promo_dependent = 0 THEN loyalty_score_behavior END)", 4)} AS organic_loyalty_behavior,
       {r_even("AVG(CASE WHEN is_promo_dependent = 1 THEN loyalty_score_behavior END)", 4)} AS promo_loyalty_behavior
FROM enriched"""

LOYALTY_CORRELATION = ENRICHED + """
SELECT 'loyalty_score_value' AS score_name,
       CAST(COUNT(*) FILTER (WHERE loyalty_score_value IS NOT NULL AND estimated_clv_proxy IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN isnan(corr(estimated_clv_proxy, loyalty_score_value)) THEN NULL
            ELSE corr(estimated_clv_proxy, loyalty_score_value) END AS correlation
FROM enriched
UNION ALL
SELECT 'loyalty_score_behavior',
       CAST(COUNT(*) FILTER (WHERE loyalty_score_behavior IS NOT NULL AND estimated_clv_proxy IS NOT NULL) AS BIGINT),
       CASE WHEN isnan(corr(estimated_clv_proxy, loyalty_score_behavior)) THEN NULL
            ELSE corr(estimated_clv_proxy, loyalty_score_behavior) END
FROM enriched"""

LOYALTY_WINNER = ENRICHED + """,
c AS (
  SELECT CASE WHEN isnan(corr(estimated_clv_proxy, loyalty_score_value)) THEN NULL
              ELSE corr(estimated_clv_proxy, loyalty_score_value) END AS value_correlation,
         CASE WHEN isnan(corr(estimated_clv_proxy, loyalty_score_behavior)) THEN NULL
              ELSE corr(estimated_clv_proxy, loyalty_score_behavior) END AS behavior_correlation
  FROM enriched
)
SELECT *, CASE WHEN value_correlation IS NOT NULL AND behavior_correlation IS NOT NULL
                    AND abs(value_correlation) > abs(behavior_correlation) THEN 'loyalty_score_value'
               ELSE 'loyalty_score_behavior' END AS winner
FROM c"""

VALUE_CUTPOINTS = ENRICHED + """
SELECT CAST(n_vc AS BIGINT) AS n_values, q33, q66 FROM cuts"""

IMPUTATION_REPORT = f"""WITH {DEDUPED}
SELECT CAST(COUNT(*) FILTER (WHERE review_rating IS NULL) AS BIGINT) AS imputed_rows,
       median(review_rating) AS median_used
FROM dedup"""

DUPLICATE_COUNT = f"""WITH {DEDUPED}
SELECT CAST((SELECT COUNT(*) FROM src) AS BIGINT) AS rows_before,
       CAST((SELECT COUNT(*) FROM dedup) AS BIGINT) AS rows_after,
       CAST((SELECT COUNT(*) FROM src) - (SELECT COUNT(*) FROM dedup) AS BIGINT) AS duplicates_dropped"""

UNMAPPED_AUDIT = ENRICHED + """
SELECT CAST(COUNT(*) FILTER (WHERE state_abbrev IS NULL) AS BIGINT) AS unmapped_locations,
       CAST(COUNT(*) FILTER (WHERE purchase_freq_numeric IS NULL) AS BIGINT) AS unmapped_frequencies
FROM enriched"""

FLAG_RATES = ENRICHED + f"""
SELECT 'satisfaction_flag' AS flag, CAST(SUM(satisfaction_flag) AS BIGINT) AS flagged_rows,
       {r_even("AVG(satisfaction_flag) * 100", 1)} AS pct FROM enriched
UNION ALL
SELECT 'is_subscriber', CAST(SUM(is_subscriber) AS BIGINT), {r_even("AVG(is_subscriber) * 100", 1)} FROM enriched"""


def _range_row(feature: str, mean_digits: int, minmax_digits: int | None) -> str:
    lo, hi = f"MIN({feature})", f"MAX({feature})"
    if minmax_digits is not None:
        lo, hi = r_even(lo, minmax_digits), r_even(hi, minmax_digits)
    return (f"SELECT '{feature}' AS feature, CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value, "
            f"{r_even(f'AVG({feature})', mean_digits)} AS mean_value FROM enriched")


FEATURE_RANGES = ENRICHED + "\n" + "\nUNION ALL\n".join([
    _range_row("promo_dependency_score", 3, None),
    _range_row("purchase_freq_numeric", 2, None),
    _range_row("estimated_clv_proxy", 2, None),
    _range_row("value_composite", 4, 4),
    _range_row("loyalty_score_value", 4, 4),
    _range_row("loyalty_score_behavior", 4, 4),
])

STATE_TIER_MIX = ENRICHED + f""",
g AS (SELECT state_abbrev, value_tier, CAST(COUNT(*) AS BIGINT) AS rows FROM enriched GROUP BY state_abbrev, value_tier)
SELECT state_abbrev, value_tier, rows,
       {r_up("rows * 100e0 / SUM(rows) OVER (PARTITION BY state_abbrev)", 2)} AS share_pct
FROM g"""

SEGMENT_SEASON_MATRIX = ENRICHED + """
SELECT customer_segment,
       CAST(COUNT(*) FILTER (WHERE season = 'Winter') AS BIGINT) AS winter,
       CAST(COUNT(*) FILTER (WHERE season = 'Spring') AS BIGINT) AS spring,
       CAST(COUNT(*) FILTER (WHERE season = 'Summer') AS BIGINT) AS summer,
       CAST(COUNT(*) FILTER (WHERE season = 'Fall') AS BIGINT) AS fall,
       CAST(COUNT(*) FILTER (WHERE season IS NULL OR season NOT IN ('Winter', 'Spring', 'Summer', 'Fall')) AS BIGINT) AS other_season
FROM enriched GROUP BY customer_segment"""

CATEGORY_TIER_REVENUE = ENRICHED + f""",
g AS (
  SELECT category, value_tier, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(SUM(purchase_amount_usd) AS BIGINT) AS total_spend, CAST(SUM(estimated_clv_proxy) AS BIGINT) AS total_clv
  FROM enriched GROUP BY category, value_tier
)
SELECT *, CASE WHEN SUM(total_clv) OVER (PARTITION BY category) <> 0 THEN
         {r_up("total_clv * 100e0 / SUM(total_clv) OVER (PARTITION BY category)", 2)} END AS clv_share_pct
FROM g"""

CUSTOMER_ROLLUP = ENRICHED + f""",
g AS (
  SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(purchase_amount_usd) AS BIGINT) AS total_spend,
         {_measures("avg_spend", "avg_rating")}, MAX(estimated_clv_proxy) AS best_clv_proxy
  FROM enriched GROUP BY customer_id
),
b AS (
  SELECT customer_id, value_composite AS best_composite, value_tier, customer_segment,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY value_composite DESC NULLS LAST,
                            customer_segment DESC NULLS LAST, value_tier DESC NULLS LAST) AS rn
  FROM enriched
)
SELECT g.*, b.best_composite, b.value_tier, b.customer_segment
FROM g JOIN b ON g.customer_id IS NOT DISTINCT FROM b.customer_id AND b.rn = 1"""

TOP_CUSTOMERS_PER_STATE = ENRICHED + """,
r AS (
  SELECT state_abbrev, CAST(ROW_NUMBER() OVER (PARTITION BY state_abbrev ORDER BY estimated_clv_proxy DESC NULLS LAST,
         customer_id ASC, value_composite DESC NULLS LAST, customer_segment ASC) AS INTEGER) AS rank,
         customer_id, estimated_clv_proxy, value_tier, customer_segment
  FROM enriched WHERE state_abbrev IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10"""

PROMO_SUNSET_TARGETS = PROMO_SUNSET_REPORT.replace(ENRICHED, ENRICHED + ", top AS (", 1) + """)
SELECT e.customer_id, e.category, e.season, e.frequency_of_purchases, e.purchase_amount_usd, e.estimated_clv_proxy,
       e.loyalty_score_behavior
FROM enriched e SEMI JOIN top t
  ON e.category IS NOT DISTINCT FROM t.category AND e.season IS NOT DISTINCT FROM t.season
 AND e.frequency_of_purchases IS NOT DISTINCT FROM t.frequency_of_purchases
WHERE e.customer_segment = 'High-Value Promo-Dependent'"""

CLEAN_PURCHASES = ENRICHED + """
SELECT customer_id, age, gender, item_purchased, category, purchase_amount_usd, location, size, color, season,
       review_rating, subscription_status, shipping_type, discount_applied, promo_code_used, previous_purchases,
       payment_method, frequency_of_purchases, review_rating_was_null, state_abbrev
FROM enriched"""

VALUE_FEATURES = ENRICHED + """
SELECT customer_id, purchase_amount_usd, previous_purchases, frequency_of_purchases, promo_code_used,
       promo_dependency_score, is_promo_dependent, purchase_freq_numeric, estimated_clv_proxy, value_composite, value_tier
FROM enriched"""

LOYALTY_FEATURES = ENRICHED + """
SELECT customer_id, value_tier, is_promo_dependent, satisfaction_flag, is_subscriber, tenure_score, spend_score,
       satisfaction_score, frequency_score, loyalty_score_value, promo_independence, loyalty_score_behavior,
       customer_segment
FROM enriched"""

CUSTOMER_FEATURES = ENRICHED + f"SELECT {FEATURES} FROM enriched"

FEATURE_NULL_CHECK = ENRICHED + ",\nn AS (SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FEATURES.split(", ")) + " FROM enriched)\n" + \
    "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS null_count, {c} = 0 AS passed FROM n"
                         for c in FEATURES.split(", "))

UNMAPPED_LOCATIONS = ENRICHED + """
SELECT location, CAST(COUNT(*) AS BIGINT) AS rows FROM enriched WHERE state_abbrev IS NULL GROUP BY location"""

DISCOUNT_PROMO_MISMATCH = ENRICHED + """
SELECT discount_applied, promo_code_used, CAST(COUNT(*) AS BIGINT) AS rows,
       discount_applied IS NOT DISTINCT FROM promo_code_used AS agrees
FROM enriched GROUP BY discount_applied, promo_code_used"""

REPEATED_CUSTOMER_IDS = f"""WITH {DEDUPED}
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT purchase_amount_usd) AS BIGINT) AS distinct_amounts
FROM dedup GROUP BY customer_id HAVING COUNT(*) >= 2"""

CROSS_SELL_PAIRS = """WITH b AS (
  SELECT customer_id, item_purchased AS item FROM shopper_purchases WHERE item_purchased IS NOT NULL AND customer_id <> 0
  UNION SELECT customer_id, item_purchased FROM legacy_purchases WHERE item_purchased IS NOT NULL AND customer_id <> 0
), each AS (SELECT item, COUNT(*) AS customers FROM b GROUP BY item),
pairs AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS customers_both
          FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, customers_both, ea.customers AS customers_a, eb.customers AS customers_b,
       customers_both * (SELECT COUNT(DISTINCT customer_id) FROM b)::DOUBLE / (ea.customers * eb.customers) AS lift
FROM pairs JOIN each ea ON ea.item = item_a JOIN each eb ON eb.item = item_b"""

SOURCE_OVERLAP = """WITH c AS (SELECT DISTINCT customer_id FROM shopper_purchases WHERE customer_id IS NOT NULL),
l AS (SELECT DISTINCT customer_id FROM legacy_purchases WHERE customer_id IS NOT NULL)
SELECT 'current_only' AS membership, CAST(COUNT(*) AS BIGINT) AS customers FROM c ANTI JOIN l USING (customer_id)
UNION ALL SELECT 'legacy_only', CAST(COUNT(*) AS BIGINT) FROM l ANTI JOIN c USING (customer_id)
UNION ALL SELECT 'both', CAST(COUNT(*) AS BIGINT) FROM c SEMI JOIN l USING (customer_id)"""

UNMAPPED_FREQUENCIES = f"""WITH cur AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating) FROM shopper_purchases),
leg AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating) FROM legacy_purchases),
u AS (
  SELECT 'current' AS source, frequency_of_purchases FROM cur WHERE {FREQ} IS NULL
  UNION ALL SELECT 'legacy', frequency_of_purchases FROM leg WHERE {FREQ} IS NULL
)
SELECT source, frequency_of_purchases, CAST(COUNT(*) AS BIGINT) AS rows FROM u GROUP BY ALL"""

CATEGORY_SPEND_DRIFT = f"""WITH cur AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating) FROM shopper_purchases),
leg AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(review_rating) THEN NULL ELSE review_rating END AS review_rating) FROM legacy_purchases),
u AS (SELECT 'current' AS source, category, CAST(purchase_amount_usd AS DOUBLE) AS amt FROM cur
      UNION ALL SELECT 'legacy', category, purchase_amount_usd FROM leg)
SELECT category, CAST(COUNT(*) FILTER (WHERE source = 'current') AS BIGINT) AS current_rows,
       CAST(COUNT(*) FILTER (WHERE source = 'legacy') AS BIGINT) AS legacy_rows,
       {r_up("AVG(amt) FILTER (WHERE source = 'current')", 2)} AS current_avg_spend,
       {r_up("AVG(amt) FILTER (WHERE source = 'legacy')", 2)} AS legacy_avg_spend
FROM u GROUP BY category"""

REDELIVERED_EXPORTS = """WITH d AS (
  SELECT file_name, COUNT(DISTINCT landed_at) AS deliveries, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
  FROM purchase_exports GROUP BY file_name HAVING COUNT(DISTINCT landed_at) >= 2
),
p AS (SELECT file_name, line_no, line, COUNT(DISTINCT landed_at) AS holders FROM purchase_exports GROUP BY ALL)
SELECT d.file_name, CAST(deliveries AS BIGINT) AS deliveries, first_landed_at, last_landed_at,
       MIN(holders) = deliveries AS identical
FROM d JOIN p USING (file_name) GROUP BY d.file_name, deliveries, first_landed_at, last_landed_at"""


ENRICH_PURCHASES = ENRICHED + "SELECT * FROM enriched"

ORACLE: dict[str, str] = {
    "enrich_purchases": ENRICH_PURCHASES,
    "export_features_csv": CUSTOMER_FEATURES,
    "value_tier_report": VALUE_TIER_REPORT,
    "buyer_type_report": BUYER_TYPE_REPORT,
    "geo_opportunity_report": GEO_OPPORTUNITY_REPORT,
    "category_role_report": CATEGORY_ROLE_REPORT,
    "segment_profile_report": SEGMENT_PROFILE_REPORT,
    "promo_sunset_report": PROMO_SUNSET_REPORT,
    "segment_distribution": SEGMENT_DISTRIBUTION,
    "loyalty_comparison": LOYALTY_COMPARISON,
    "loyalty_score_summary": LOYALTY_SCORE_SUMMARY,
    "segment_summary": SEGMENT_SUMMARY,
    "cohort_means": COHORT_MEANS,
    "loyalty_correlation": LOYALTY_CORRELATION,
    "value_cutpoints": VALUE_CUTPOINTS,
    "imputation_report": IMPUTATION_REPORT,
    "duplicate_count": DUPLICATE_COUNT,
    "unmapped_audit": UNMAPPED_AUDIT,
    "flag_rates": FLAG_RATES,
    "feature_ranges": FEATURE_RANGES,
    "state_tier_mix": STATE_TIER_MIX,
    "segment_season_matrix": SEGMENT_SEASON_MATRIX,
    "category_tier_revenue": CATEGORY_TIER_REVENUE,
    "top_customers_per_state": TOP_CUSTOMERS_PER_STATE,
    "customer_rollup": CUSTOMER_ROLLUP,
    "loyalty_winner": LOYALTY_WINNER,
    "run_report_sql": VALUE_TIER_REPORT,
    "promo_sunset_targets": PROMO_SUNSET_TARGETS,
    "clean_purchases": CLEAN_PURCHASES,
    "value_features": VALUE_FEATURES,
    "loyalty_features": LOYALTY_FEATURES,
    "customer_features": CUSTOMER_FEATURES,
    "feature_null_check": FEATURE_NULL_CHECK,
    "unmapped_locations": UNMAPPED_LOCATIONS,
    "discount_promo_mismatch": DISCOUNT_PROMO_MISMATCH,
    "repeated_customer_ids": REPEATED_CUSTOMER_IDS,
    "cross_sell_pairs": CROSS_SELL_PAIRS,
    "source_overlap": SOURCE_OVERLAP,
    "unmapped_frequencies": UNMAPPED_FREQUENCIES,
    "category_spend_drift": CATEGORY_SPEND_DRIFT,
    "redelivered_exports": REDELIVERED_EXPORTS,
}
