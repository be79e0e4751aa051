"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from marketlake import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [jobs.build_order_fact, jobs.build_daily_sales_metrics,
        jobs.build_product_performance_metrics, jobs.revenue_by_state, jobs.seller_scorecards,
        jobs.latest_refresh, jobs.high_value_payment_types, jobs.related_attributes,
        jobs.sample_orders, jobs.clone_order_items]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_state(spark, data_dir("sf0.001")))
    # Reviews are read for their order and score only, never for the comment text.
    assert "review_comment_message" not in plan
    assert "product_name_lenght" not in plan


def test_top_n_is_a_partial_top_n(spark):
    plan = _plan(jobs.top_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_latest_refresh_limits_each_group_before_the_shuffle(spark):
    plan = _plan(jobs.latest_refresh(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
