"""Jobs with an exact expected result must match their reference SQL specification."""

from __future__ import annotations

import pytest

from orderlens.jobs import discover_jobs
from orderlens.plans import steps
from orderlens.specs import has_specification

JOBS = discover_jobs()

# This job reads a landing folder instead of the source tables, so it is covered in test_streaming.
FOLDER_SOURCE_JOBS = {"stream_payment_drops"}
JOBS_WITH_SPECIFICATION = [
    name for name in JOBS if has_specification(name) and name not in FOLDER_SOURCE_JOBS
]
MAIN_JOBS = [
    name for name in JOBS_WITH_SPECIFICATION if JOBS[name].__module__ != steps.__name__
]
SHARED_CATALOG_JOBS = {"publish_views", "funnel_by_name"}
SORTED_OUTPUT_JOBS = {
    "v_monthly_revenue",
    "v_revenue_by_state",
    "v_top_categories",
    "v_seller_performance",
    "v_delivery_performance",
    "v_payment_methods",
    "v_order_funnel",
    "activity_heatmap",
    "late_rate_by_state",
    "estimate_buffer_trend",
    "months_in_order",
    "ranked_statuses",
}
CASES = [("odd", name) for name in JOBS_WITH_SPECIFICATION] + [
    (dataset, name) for dataset in ("sample", "empty") for name in MAIN_JOBS
]


def test_only_approximate_and_free_form_jobs_lack_a_specification():
    approximate_jobs = {
        name
        for name, job in JOBS.items()
        if name.startswith("approx_") or ".models." in job.__module__
    }
    jobs_without_spec = {name for name in JOBS if not has_specification(name)}
    assert jobs_without_spec == approximate_jobs | {
        "dashboard_page_data",
        "profile_sources",
    }
