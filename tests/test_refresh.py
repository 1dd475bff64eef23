"""Tests for warehouse refreshes: out-of-order updates, incremental merges, snapshots and table diffs."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from orderlens.plans import incremental, load
from orderlens.quality.differences import diff_tables
from orderlens.storage import files
from orderlens.storage.layout import Layout
from orderlens.storage.table import StoredTable
from orderlens.warehouse.facts import build_item_fact
from orderlens.warehouse.store import Warehouse
from tests.comparing import assert_same_rows
from tests.marketplace import create_df, money, make_rows, write_tables
from tests.plans import find_plan_nodes
from tests.test_storage import stop


def test_upsert_handles_repeated_partition_changes_and_ignores_stale_update(
    spark, tmp_path
):
    tables = {
        "raw_orders": make_rows(
            "raw_orders",
            *((f"o{n}", "c", "delivered", f"2018-0{n}-15 10:00:00") for n in (1, 2)),
        ),
        "raw_order_items": make_rows(
            "raw_order_items", *((f"o{n}", 1, "p", "s", None, money(5)) for n in (1, 2))
        ),
        "export_files": make_rows(
            "export_files",
            (
                "p1.csv",
                "order_payments",
                "order_id,payment_type,payment_installments,payment_value\no2,pix,1,4\no3,pix,1,9",
            ),
        ),
    }
    order_changes = [
        (1, 2, "delivered", "2018-03"),
        (2, 3, "canceled", "2018-04"),
        (3, 1, "delivered", "2018-05"),
    ]
    location = str(tmp_path / "stored")
    for update_id, day, status, month in order_changes:
        updates = [
            (
                update_id,
                datetime(2018, 9, day),
                "o2",
                "c",
                status,
                f"{month}-01 00:00:00",
            )
        ]
        updates += [
            (9, datetime(2018, 9, 9), "o3", "c", "created", "2018-04-02 00:00:00")
        ] * (update_id == 3)
        data_dir = write_tables(
            tmp_path / str(update_id),
            {**tables, "raw_order_updates": make_rows("raw_order_updates", *updates)},
        )
        summary = incremental.changed_month_refresh(spark, data_dir, location)
        orders = incremental.fact_orders_upsert(spark, data_dir, location)
        items = incremental.order_items_upsert(spark, data_dir, location)
        if update_id == 1:
            incremental.fact_orders_drop_merge(spark, data_dir, location)

    assert_same_rows(
        summary.collect(), [("2018-01", 1, 1, 5.0, False), ("2018-04", 2, 0, 0.0, True)]
    )
    expected = [
        ("o1", "delivered", "2018-01", None),
        ("o2", "canceled", "2018-04", 4),
        ("o3", "created", "2018-04", 9),
    ]
    assert_same_rows(
        orders.select(
            "order_id", "order_status", "order_month", "payment_value"
        ).collect(),
        expected,
    )
    assert_same_rows(
        items.select("order_id", "order_status", "order_month").collect(),
        [row[:3] for row in expected[:2]],
    )

    # A full load discards the incremental changes merged into the previous table.
    load.fact_orders(spark, data_dir, location)
    reloaded = (
        incremental.fact_orders_upsert(spark, data_dir, location)
        .filter("order_id = 'o2'")
        .first()
    )
    assert (reloaded.order_month, reloaded.payment_value) == ("2018-05", None)


def test_diff_is_symmetric_and_ignores_duplicates_and_rounding_errors(spark):
    schema = "id long, part long, score double, note string"
    left_df = create_df(
        spark,
        schema,
        [
            (1, 1, 0.1, None),
            (1, 1, 0.1, None),
            (1, 2, 1.0, "a"),
            (2, 1, None, None),
            (3, 1, 1.0, "a"),
        ],
    )
    right_df = create_df(
        spark,
        schema,
        [
            (1, 1, 0.1 + 1e-12, None),
            (1, 2, None, "A"),
            (3, 1, 1.0, "a"),
            (4, 1, None, None),
        ],
    )
    for old_df, new_df, deleted_key, inserted_key in (
        (left_df, right_df, "2:1", "4:1"),
        (right_df, left_df, "4:1", "2:1"),
    ):
        expected = [
            ("1:2", "updated", "score,note"),
            (deleted_key, "deleted", None),
            (inserted_key, "inserted", None),
        ]
        assert_same_rows(
            diff_tables(old_df, new_df, ["id", "part"]).collect(), expected
        )


def count_shuffled_rows(executed_df, key: str) -> int:
    exchanges = (
        node
        for node in find_plan_nodes(executed_df, "Exchange")
        if key in node.simpleString(9)
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def test_large_update_batch_is_not_broadcast_and_joins_skip_unaffected_rows(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    shuffled_row_counts = []
    broadcast_schemas = []
    ids = session.range(200_000).selectExpr("md5(string(id)) AS order_id", "id")
    context_exprs = (
        "'c' AS customer_id",
        "timestamp_ntz'2018-01-15 10:00:00' AS order_purchase_timestamp",
    )
    amount_exprs = ("decimal(id) AS price", "decimal(0) AS freight_value")
    items = build_item_fact(
        ids.selectExpr("order_id", *amount_exprs),
        ids.selectExpr("*", *context_exprs, "'new' AS order_status"),
    )
    table = StoredTable(
        session, str(tmp_path), "items", "order_month", "order_id"
    ).replace(items)
    update_exprs = ("'sent' AS order_status", "1 AS exported_at", "id AS update_id")
    updates = ids.filter("id < 20000").selectExpr(
        "order_id", *context_exprs, *update_exprs
    )
    original_threshold = session.conf.get("spark.sql.autoBroadcastJoinThreshold")
    original_write = Layout.write

    def write_spy(layout, df, *args):
        if "price" in df.columns:
            df.toArrow()
            shuffled_row_counts.append(count_shuffled_rows(df, "order_id"))
            broadcast_schemas.extend(
                node.schema().simpleString()
                for node in find_plan_nodes(df, "BroadcastExchange")
            )
        original_write(layout, df, *args)

    monkeypatch.setattr(Layout, "write", write_spy)
    incremental.merge_item_context(table, updates)
    assert dict(table.read().groupBy("order_status").count().collect()) == {
        "new": 180_000,
        "sent": 20_000,
    }
    assert not any("order_id" in schema for schema in broadcast_schemas)
    assert 0 < sum(shuffled_row_counts) < 70_000
    assert (
        session.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
    )


def test_diff_shuffles_only_changed_rows_in_full_and_detects_value_swapped_with_null(
    spark,
):
    old_df = spark.range(20_000).selectExpr(
        "string(id) AS row_id", "'x' AS first", "string(NULL) AS second"
    )
    new_df = old_df.selectExpr(
        "row_id",
        "if(row_id = '7', NULL, first) AS first",
        "if(row_id = '7', first, NULL) AS second",
    )
    diff_df = diff_tables(old_df, new_df, ["row_id"])
    assert_same_rows(diff_df.collect(), [("7", "updated", "first,second")])
    assert 0 < count_shuffled_rows(diff_df, "row_id") < 10


def test_snapshot_preserves_rows_after_reload(spark, tmp_path):
    df = create_df(
        spark,
        "order_id string, customer_id string, order_month string",
        [("o", "c", None)] * 2,
    )
    warehouse = Warehouse(spark, str(tmp_path / "live"))
    warehouse.load(lambda name: df)
    snapshot = warehouse.snapshot(str(tmp_path / "before"))
    warehouse.load(lambda name: df.limit(1))
    assert all(
        snapshot_df.collect() == df.collect()
        for snapshot_df in snapshot.read_all().values()
    )
