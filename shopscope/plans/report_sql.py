"""Report SQL over the enriched table, registered as ``customers``.

Analysts keep reports as SQL; :func:`run_report_sql` runs such text through
Catalyst.  The value-tier report is written out as an example; it rounds with SQL
``ROUND`` on a decimal (half away from zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TABLE = "customers"

VALUE_TIER_REPORT_SQL = """
WITH tier_stats AS (
  SELECT value_tier,
         COUNT(*) AS customer_count,
         ROUND(CAST(AVG(purchase_amount_usd) AS DECIMAL(38, 10)), 2) AS avg_spend,
         ROUND(CAST(AVG(previous_purchases) AS DECIMAL(38, 10)), 2) AS avg_prev_purchases,
         ROUND(CAST(AVG(purchase_freq_numeric) AS DECIMAL(38, 10)), 2) AS avg_annual_freq,
         ROUND(CAST(AVG(estimated_clv_proxy) AS DECIMAL(38, 10)), 2) AS avg_clv_proxy,
         ROUND(CAST(AVG(review_rating) AS DECIMAL(38, 10)), 2) AS avg_rating,
         SUM(is_subscriber) AS subscribers,
         ROUND(CAST(SUM(is_promo_dependent) * 100e0 / COUNT(*) AS DECIMAL(38, 10)), 1) AS promo_pct,
         ROUND(CAST(AVG(loyalty_score_value) AS DECIMAL(38, 10)), 4) AS avg_loyalty_value_score,
         ROUND(CAST(AVG(loyalty_score_behavior) AS DECIMAL(38, 10)), 4) AS avg_loyalty_behavior_score
  FROM customers
  GROUP BY value_tier
)
SELECT value_tier, CAST(customer_count AS BIGINT) AS customer_count,
       CAST(avg_spend AS DOUBLE) AS avg_spend, CAST(avg_prev_purchases AS DOUBLE) AS avg_prev_purchases,
       CAST(avg_annual_freq AS DOUBLE) AS avg_annual_freq, CAST(avg_clv_proxy AS DOUBLE) AS avg_clv_proxy,
       CAST(avg_rating AS DOUBLE) AS avg_rating, CAST(subscribers AS BIGINT) AS subscribers,
       CAST(promo_pct AS DOUBLE) AS promo_pct,
       CAST(avg_loyalty_value_score AS DOUBLE) AS avg_loyalty_value_score,
       CAST(avg_loyalty_behavior_score AS DOUBLE) AS avg_loyalty_behavior_score
FROM tier_stats
ORDER BY avg_clv_proxy DESC, value_tier
"""


def run_report_sql(enriched: DataFrame, sql: str, table: str = TABLE) -> DataFrame:
    """Register ``enriched`` as ``table`` (replacing any view of that name) and run ``sql``."""
    enriched.createOrReplaceTempView(table)
    return enriched.sparkSession.sql(sql)
