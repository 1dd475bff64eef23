"""Tests for shuffles in joins between orders and customers when neither side is small enough to broadcast."""

from __future__ import annotations

import pytest

from orderlens.plans import load
from orderlens.session import SLICE_SETTINGS
from orderlens.warehouse.slices import Slice
from orderlens.warehouse.star import open_star
from orderlens.warehouse.store import FACTS
from tests.plans import find_plan_nodes


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def location(spark, sample_dir, tmp_path_factory):
    return load.load_all(
        spark, sample_dir, str(tmp_path_factory.mktemp("warehouse"))
    ).location


def find_customer_shuffles(df) -> list[str]:
    df.collect()
    return [
        node.toString()
        for node in find_plan_nodes(df, "Exchange")
        if "(customer_id" in node.simpleString(9)
    ]


def test_skewed_customer_join_shuffles_both_sides_to_allow_splitting(
    session, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(load, "HOT_CUSTOMER_ORDERS", 0)
    monkeypatch.setattr(load, "SAMPLED_ORDERS", 1.0)
    customers_df = load.dim_customers(session, sample_dir, str(tmp_path))
    assert (
        len(
            find_customer_shuffles(
                open_star(session, sample_dir)
                .orders()
                .join(customers_df, "customer_id")
            )
        )
        == 2
    )


@pytest.mark.parametrize("fact", FACTS)
def test_bloom_filter_prunes_state_slice_before_shuffle(session, location, fact):
    bloom_session = session.newSession()
    for name, value in (
        SLICE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ).items():
        bloom_session.conf.set(name, value)
    baseline_df, bloom_df = (
        open_star(s, location, Slice(states=["RJ", "MG"])).table(fact)
        for s in (session, bloom_session)
    )
    output_count = len(bloom_df.collect())
    shuffled_count = sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_plan_nodes(bloom_df, "Exchange")
    )
    assert (
        0 < baseline_df.count() == output_count <= shuffled_count < 1.1 * output_count
    )
