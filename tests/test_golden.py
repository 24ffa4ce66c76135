"""The enrichment on a table small enough to check by hand."""

import pytest

from shopscope.operators import analysis
from shopscope.plans.enrich import enrich
from tests.rows import GOLDEN, purchases

EXPECTED = {  # customer_id: clv, composite, loyalty value, loyalty behavior, segment
    1: (5200, 1.000000, 1.000000, 1.000000, "High-Value Organic"),
    2: (2080, 0.680065, 0.716667, 0.430065, "High-Value Promo-Dependent"),
    3: (1560, 0.530065, 0.533333, 0.696732, "Mid-Value Organic"),
    4: (720, 0.371895, 0.433333, 0.205229, "Mid-Value Promo-Dependent"),
    5: (160, 0.169608, 0.216667, 0.419608, "Low-Value Organic"),
    6: (20, 0.000000, 0.000000, 0.000000, "Low-Value Promo-Dependent"),
    7: (360, 0.644608, 0.891667, 0.686275, "High-Value Organic"),
}


@pytest.fixture(scope="module")
def run(spark):
    return enrich(purchases(spark, GOLDEN))


def test_statistics(run):
    st = run.stats
    assert (st.rows_before, st.rows_after, st.duplicates_dropped) == (8, 7, 1)
    assert st.median_rating == pytest.approx(3.75)
    assert st.imputed_rows == 1
    assert st.cut_points[0] == pytest.approx(0.367850, abs=1e-6)
    assert st.cut_points[1] == pytest.approx(0.640026, abs=1e-6)


def test_rows(run):
    rows = {r["customer_id"]: r for r in run.enriched.collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (clv, comp, lv, lb, seg) in EXPECTED.items():
        r = rows[cid]
        assert r["estimated_clv_proxy"] == clv
        assert r["value_composite"] == pytest.approx(comp, abs=1e-6)
        assert r["loyalty_score_value"] == pytest.approx(lv, abs=1e-6)
        assert r["loyalty_score_behavior"] == pytest.approx(lb, abs=1e-6)
        assert r["customer_segment"] == seg
    assert rows[3]["review_rating"] == pytest.approx(3.75)
    assert rows[3]["review_rating_was_null"] == 1 and rows[3]["satisfaction_flag"] == 1


def test_column_order(run):
    from shopscope.defaults import DERIVED_COLUMNS, PURCHASE_COLUMNS
    assert run.enriched.columns == [n for n, _ in PURCHASE_COLUMNS] + list(DERIVED_COLUMNS)


def test_correlations_and_winner(run):
    corr = {r["score_name"]: r for r in analysis.loyalty_correlation(run.enriched).collect()}
    assert corr["loyalty_score_value"]["correlation"] == pytest.approx(0.6929, abs=1e-4)
    assert corr["loyalty_score_behavior"]["correlation"] == pytest.approx(0.7342, abs=1e-4)
    assert corr["loyalty_score_value"]["n_pairs"] == 7
    assert analysis.loyalty_winner(run.enriched).first()["winner"] == "loyalty_score_behavior"


def test_checkpointed_input_gives_same_rows(spark, run):
    again = enrich(purchases(spark, GOLDEN), materialize="checkpoint")
    assert again.stats.cut_points == run.stats.cut_points
    assert sorted(again.enriched.collect()) == sorted(run.enriched.collect())
