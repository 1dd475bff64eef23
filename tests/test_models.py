"""Tests for model quality on held-out purchases and for valid, deterministic output on any input."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlens.jobs import discover_jobs
from orderlens.models import DEFAULT_CUTOFF
from orderlens.session import run_concurrently
from orderlens.specs import with_dependencies
from tests.comparing import assert_same_rows, connect
from tests.marketplace import money, write_tables

MODELS = {
    name: job for name, job in discover_jobs().items() if ".models." in job.__module__
}


def run_models(spark, data_dir, names=MODELS):
    return dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: MODELS[name](spark, data_dir).collect(), names
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark, large_dir):
    return run_models(spark, large_dir)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    return run_models(spark, odd_dir)


@pytest.fixture(scope="module")
def ask(large_dir):
    with connect(large_dir) as connection:
        yield lambda query: connection.sql(with_dependencies(query)).fetchall()


def get_last_two_columns(rows):
    return np.array([row[-2:] for row in rows], dtype=float).T


LABEL_QUERIES = {
    "late_delivery_model": "order_id, delivered_late FROM completed_orders WHERE delivery_delta IS NOT NULL",
    "delivery_days_model": "order_id, delivery_days FROM completed_orders WHERE delivery_days IS NOT NULL",
    "low_review_model": """order_id, review_score <= 2 FROM completed_orders
        WHERE delivery_days IS NOT NULL AND review_score IS NOT NULL""",
    "freight_model": """DISTINCT order_id, order_item_id, freight_value FROM order_items_detail
        WHERE freight_value IS NOT NULL""",
}


@pytest.mark.parametrize(
    ("name", "least"), [("late_delivery_model", 0.62), ("low_review_model", 0.65)]
)
def test_classifiers_meet_minimum_roc_auc(results, name, least):
    labels, probabilities = get_last_two_columns(results[name])
    roc_auc = np.mean(probabilities[labels == 1][:, None] > probabilities[labels == 0])
    assert len(labels) > 2000 and roc_auc >= least


def compute_clustering_quality(points, labels, weights):
    """Return the fraction of points nearest their own centroid and the weighted fraction of unexplained variance."""
    centroids = np.array(
        [
            np.average(points[labels == label], 0, weights[labels == label])
            for label in range(labels.max() + 1)
        ]
    )
    sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_sq = weights @ ((points - np.average(points, 0, weights)) ** 2).sum(
        axis=1
    )
    return (
        np.mean(sq_dists.argmin(axis=1) == labels),
        weights @ sq_dists[range(len(points)), labels] / total_sum_sq,
    )


def test_buyer_segments_form_compact_clusters(results):
    rows = results["buyer_segments"]
    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    segments = np.array([row.segment - 1 for row in rows])
    nearest_centroid_share, unexplained_variance = compute_clustering_quality(
        (features - features.mean(0)) / features.std(0), segments, np.ones(len(rows))
    )
    assert (
        set(segments) == set(range(5))
        and nearest_centroid_share >= 0.98
        and unexplained_variance <= 0.45
    )


def test_edge_case_predictions_are_finite_and_non_negative(odd_results):
    for name, rows in odd_results.items():
        assert rows, name
        if name.endswith("_model") or name.endswith("_forecast"):
            assert all(0 <= row[-1] < math.inf for row in rows), name


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert run_models(spark, empty_dir) == dict.fromkeys(MODELS, [])


def test_models_are_deterministic_and_have_no_target_leakage(
    spark, odd_tables, odd_results, tmp_path
):
    purchase_times = {
        row["order_id"]: row["order_purchase_timestamp"] or ""
        for row in odd_tables["raw_orders"]
    }
    holdout_ids = {
        order_id
        for order_id, timestamp in purchase_times.items()
        if DEFAULT_CUTOFF <= timestamp < "2019"
    }

    def perturb_holdout(table, column, transform):
        rows = [dict(row) for row in odd_tables[table]]
        for row in rows:
            if row["order_id"] in holdout_ids and row[column] is not None:
                row[column] = transform(row[column])
        return {table: rows}

    overrides_by_model = {
        "late_delivery_model": perturb_holdout(
            "raw_orders",
            "order_delivered_customer_date",
            lambda timestamp: timestamp.replace("2018-", "2019-"),
        ),
        "low_review_model": perturb_holdout(
            "raw_order_reviews", "review_score", lambda score: 6 - score
        ),
        "freight_model": perturb_holdout(
            "raw_order_items", "freight_value", lambda _: money(999)
        ),
        "state_revenue_forecast": perturb_holdout(
            "raw_order_items", "price", lambda _: money(999)
        ),
        "category_recommendations": perturb_holdout(
            "raw_order_items", "product_id", lambda _: "p1"
        ),
        "hub_placement": {},
        "buyer_segments": {},
    }
    overrides_by_model["delivery_days_model"] = overrides_by_model[
        "late_delivery_model"
    ]

    def rerun_model(name):
        reversed_tables = {
            table: rows[::-1]
            for table, rows in {**odd_tables, **overrides_by_model[name]}.items()
        }
        return MODELS[name](
            spark, write_tables(tmp_path / name, reversed_tables)
        ).collect()

    for name, rows in zip(
        overrides_by_model, run_concurrently(spark, rerun_model, overrides_by_model)
    ):
        if name.endswith(("_model", "_forecast")):
            assert_same_rows(
                ((*row[:-2], row[-1]) for row in rows),
                ((*row[:-2], row[-1]) for row in odd_results[name]),
            )
        else:
            assert_same_rows(rows, odd_results[name])
