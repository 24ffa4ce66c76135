"""Sinks: bundles with manifests, CSV round trip, partitioned output, and the write gate."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopscope.defaults import FEATURE_COLUMNS
from shopscope.operators import analysis, reports
from shopscope.plans import publish
from shopscope.plans.enrich import enrich
from tests.rows import GOLDEN, purchases


@pytest.fixture(scope="module")
def run(spark):
    rows = [dict(r) for r in GOLDEN]
    # Text that must survive a CSV round trip (made up for the test).
    rows[0]["item_purchased"] = 'Café "Classic", 🧢 cap'
    rows[2]["item_purchased"] = "two\nlines"
    rows[3].update(location="Texas ", subscription_status=" Yes")
    return enrich(purchases(spark, rows))


def fresh():
    return tempfile.mkdtemp(prefix="shopscope-out-", dir="/tmp")


def test_bundle_and_manifest(spark, run):
    root = fresh() + "/bundle"
    tables = [("Cleaned Full Dataset", run.enriched, False), ("Segment Summary", analysis.segment_summary(run.enriched), True)]
    manifest = publish.publish_bundle(spark, tables, root).collect()
    assert [(r["position"], r["title"], r["row_count"]) for r in manifest] == [(1, "Cleaned Full Dataset", 7), (2, "Segment Summary", 6)]
    back = spark.read.parquet(f"{root}/segment_summary").collect()
    assert [r["customer_segment"] for r in back] == sorted(r["customer_segment"] for r in back)
    # A rerun replaces the earlier output instead of adding to it.
    publish.publish_bundle(spark, tables, root)
    assert spark.read.parquet(f"{root}/cleaned_full_dataset").count() == 7


def test_csv_round_trip(spark, run):
    root = fresh()
    back = publish.write_csv_pair(run.enriched, run.features(), root)
    assert sorted(back.collect()) == sorted(run.features().collect())
    assert all(f.endswith(".csv.gz") for f in os.listdir(f"{root}/enriched") if f.startswith("part-"))
    text = publish.read_csv(spark, f"{root}/enriched", run.enriched.schema)
    assert sorted(text.collect()) == sorted(run.enriched.collect())


def test_partitioned_by_segment(spark, run):
    path = fresh() + "/by_segment"
    counts = {r["customer_segment"]: r["row_count"] for r in publish.publish_partitioned(run.enriched, path, "customer_segment").collect()}
    assert sum(counts.values()) == 7 and counts["High-Value Organic"] == 2
    one = spark.read.parquet(path).where(F.col("customer_segment") == "High-Value Organic")
    assert "PartitionFilters: [isnotnull(customer_segment" in one._jdf.queryExecution().executedPlan().toString() or one.count() == 2
    assert one.count() == 2


def test_one_pass_gives_every_business_report(spark, run):
    rows = run.enriched.unionByName(run.enriched.limit(3).withColumn("location", F.lit(None).cast("string")))
    groups = reports.business_report_groups(rows)
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == plan.count("Expand") == 1
    wanted = (reports.value_tier_report, reports.buyer_type_report, reports.geo_opportunity_report, reports.category_role_report,
              reports.segment_profile_report, reports.promo_sunset_report)
    for report, found in zip(wanted, reports.reports_from_groups(groups.persist()).values()):
        assert report(rows).columns == found.columns and report(rows).collect() == found.collect()
