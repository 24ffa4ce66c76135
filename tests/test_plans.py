"""Plan shape: native expressions only, pushed-down scans, no single-task windows on rows."""

import os

import pytest
from pyspark.sql import functions as F

from shopscope import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["value_tier_report", "segment_profile_report", "top_customers_per_state",
                                  "promo_sunset_targets", "ingest_export_csv", "source_overlap",
                                  "customer_rollup"])
def test_no_python_udfs(spark, sf, name):
    p = plan(getattr(jobs, name)(spark, sf))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_row_windows_are_partitioned(spark, sf):
    p = plan(jobs.top_customers_per_state(spark, sf))
    assert "SinglePartition" not in p
    assert "WindowGroupLimit" in p


def test_profiling_prunes_columns(spark, sf):
    df = jobs.source_overlap(spark, sf)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint>" in p or "struct<customer_id:bigint>" in p


def test_repartitioning_changes_nothing(spark, sf):
    from shopscope.plans.enrich import enrich
    raw = spark.read.parquet(os.path.join(sf, "shopper_purchases.parquet"))
    a = enrich(raw).enriched
    b = enrich(raw.repartition(13, "location").sortWithinPartitions(F.rand(3))).enriched
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scores_and_segments(spark, sf):
    e = jobs._enriched(spark, sf)
    scores = ["tenure_score", "spend_score", "satisfaction_score", "frequency_score", "loyalty_score_value",
              "loyalty_score_behavior", "value_composite"]
    bad = e.where(" OR ".join(f"({c} < 0 OR {c} > 1)" for c in scores)).count()
    assert bad == 0
    seg = e.groupBy("customer_segment").count().agg(F.sum("count")).first()[0]
    assert seg == e.count()
    # Tiers are monotone in the composite.
    r = e.groupBy("value_tier").agg(F.min("value_composite").alias("lo"), F.max("value_composite").alias("hi")).collect()
    t = {x["value_tier"]: x for x in r}
    assert t["Low"]["hi"] < t["Mid"]["lo"] and t["Mid"]["hi"] < t["High"]["lo"]


def test_customer_rollup_folds_before_the_shuffle(spark, sf):
    p = plan(jobs.customer_rollup(spark, sf))
    assert "partial_max" in p and "partial_sum" in p
    assert "hashpartitioning(customer_id" in p
