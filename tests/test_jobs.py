"""Whole jobs on small tables (all values made up), odd ones included."""

import tempfile

import pytest

from shopscope import jobs
from shopscope.plans import publish
from shopscope.plans.enrich import clean, value_cut_points
from tests.rows import GOLDEN, purchases


def saved(spark, rows):
    folder = tempfile.mkdtemp(prefix="shopscope-in-", dir="/tmp")
    purchases(spark, rows).write.parquet(f"{folder}/shopper_purchases.parquet")
    return folder


@pytest.fixture(scope="module")
def tied(spark):
    """More than two thirds of the rows share one value composite, so both cut points are equal."""
    same = [dict(customer_id=i, purchase_amount_usd=50, previous_purchases=10) for i in range(20)]
    ends = [dict(customer_id=50, purchase_amount_usd=10, previous_purchases=1, frequency_of_purchases="Annually"),
            dict(customer_id=51, purchase_amount_usd=90, previous_purchases=40, frequency_of_purchases="Weekly")]
    return saved(spark, same + ends)


def test_cleaning_does_not_need_value_tiers(spark, tied):
    assert jobs.clean_purchases(spark, tied).count() == 22
    n, q33, q66 = jobs.value_cutpoints(spark, tied).first()
    assert n == 22 and q33 == q66
    for job in (jobs.remaining_nulls, jobs.table_shape, jobs.repeated_customer_ids, jobs.discount_promo_mismatch, jobs.unmapped_locations):
        job(spark, tied).collect()
    with pytest.raises(ValueError):
        jobs.value_features(spark, tied)


def test_clean_rows_are_those_of_the_enrichment(spark):
    raw = purchases(spark, GOLDEN)
    from shopscope.plans.enrich import enrich
    run = enrich(raw)
    assert sorted(map(str, clean(raw).collect())) == sorted(map(str, run.cleaned.collect()))
    assert tuple(value_cut_points(raw)[1]) == run.stats.cut_points


def test_approximate_queries_on_a_few_rows(spark):
    rows = [dict(customer_id=i, purchase_amount_usd=a, previous_purchases=a, review_rating=float(i)) for i, a in ((1, 10), (2, 20), (3, 35), (4, 50))]
    folder = saved(spark, rows + [dict(customer_id=5, purchase_amount_usd=50, frequency_of_purchases="Weekly", review_rating=None)])
    assert jobs.approx_rating_median(spark, folder).first()["median_rating"] == 2.5
    assert jobs.approx_distinct_customers(spark, folder).first()["approx_customers"] == 5
    exact, found = jobs.value_cutpoints(spark, folder).first(), jobs.approx_value_cutpoints(spark, folder).first()
    assert tuple(found) == pytest.approx(tuple(exact))


def test_a_failed_run_leaves_the_earlier_version(spark):
    root = tempfile.mkdtemp(prefix="shopscope-out-", dir="/tmp") + "/tables"
    assert publish.latest_version(spark, root, "a") is None
    publish.publish_version(spark, {"a": spark.range(3), "b": spark.range(1)}, root)
    broken = spark.range(5).selectExpr("raise_error('made up for the test') AS x")
    with pytest.raises(Exception, match="made up for the test"):
        publish.publish_version(spark, {"a": spark.range(9), "b": broken}, root)
    assert publish.latest_version(spark, root, "a").count() == 3
