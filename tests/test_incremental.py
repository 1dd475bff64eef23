"""Tests for incremental merges: idempotency, partition-level rewrites and view freshness."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from orderlens.plans import incremental
from orderlens.plans.load import configure_warehouse
from orderlens.quality.balances import load_control_totals
from orderlens.quality.exports import export_header_check
from orderlens.quality.orders import order_quarantine
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ExportError
from orderlens.specs import get_specification
from orderlens.storage.table import StoredTable
from orderlens.warehouse import views
from orderlens.warehouse.star import build_table
from orderlens.warehouse.store import Warehouse, buckets_per_month
from tests.comparing import assert_matches, assert_same_rows, list_data_files
from tests.marketplace import money, make_rows, write_tables
from tests.test_loading import ITEMS, write_exports_with_overrides


def test_partitioned_fact_upserts_are_idempotent_and_visible_in_views(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(partial(build_table, Sources(spark, odd_dir)))
    views.publish(warehouse, "merged")
    for job in (incremental.fact_orders_upsert, incremental.order_items_upsert) * 2:
        assert_matches(
            job(spark, odd_dir, warehouse.location),
            get_specification(job.__name__),
            odd_dir,
        )
    assert (tmp_path / "fact_orders" / "order_month=2017-10").is_dir()
    status_counts_sql = f"SELECT order_status, count() AS orders FROM ({get_specification('latest_orders')}) GROUP BY 1"
    assert_matches(
        spark.table("merged.v_order_funnel").drop("pct"), status_counts_sql, odd_dir
    )


def test_order_inserts_read_child_exports_only_on_first_use_or_change(spark, tmp_path):
    items_csv = "order_id,order_item_id,product_id,seller_id,price,freight_value\nn1,1,p,s,5,0\nn2,1,p,s,7,0\n"
    payments_csv = "order_id,payment_type,payment_installments,payment_value\nn2,voucher,1,3\nn2,boleto,1,4\n"
    exports = write_exports_with_overrides(
        tmp_path / "exports", {ITEMS: items_csv, "order_payments.csv": payments_csv}
    )
    fact = incremental.get_or_load_table(
        Sources(spark, exports), str(tmp_path), "fact_orders"
    )

    def merge_new_order(order_id):
        update = make_rows(
            "raw_order_updates", (1, datetime(2018, 9, 1), order_id, "c", "created")
        )
        update_sources = Sources(
            spark, write_tables(tmp_path / order_id, {"raw_order_updates": update})
        )
        incremental.merge_into_orders(
            fact, sources := Sources(spark, exports), update_sources["order_updates"]
        )
        return set(sources.exports)

    assert merge_new_order("n1") == {"order_items", "order_payments", "order_reviews"}
    assert merge_new_order("n2") == set()
    (tmp_path / "exports" / ITEMS).write_text(items_csv + "n3,1,p,s,9,0\n")
    assert merge_new_order("n3") == {"order_items"}
    # Deliberately malformed: the appended row has an extra field.
    (tmp_path / "exports" / ITEMS).write_text(items_csv + "n4,1,p,s,9,0,surplus\n")
    with pytest.raises(ExportError, match="order_items is damaged"):
        merge_new_order("n4")
    merged_df = (
        fact.read()
        .filter("order_status = 'created'")
        .select("order_id", "revenue", "payment_type")
    )
    assert_same_rows(
        merged_df.collect(), [("n1", 5, None), ("n2", 7, "voucher"), ("n3", 9, None)]
    )


def test_existing_order_update_reads_no_exports_and_rewrites_one_bucket(
    spark, tmp_path
):
    orders = [(f"o{i}", "c", "shipped", "2018-01-15 10:00:00") for i in range(40)]
    tables = {
        "raw_orders": make_rows("raw_orders", *orders),
        "raw_order_items": make_rows(
            "raw_order_items", ("o7", 1, "p", "s", None, money(5))
        ),
        "raw_order_updates": make_rows(
            "raw_order_updates",
            (1, datetime(2018, 9, 1), "o7", "c", "lost", orders[7][3]),
        ),
    }
    sources = Sources(spark, write_tables(tmp_path / "exports", tables))
    fact = configure_warehouse(sources, str(tmp_path), buckets=4).table("fact_orders")
    files_before = list_data_files(fact.replace(build_table(sources, fact.name)).path)
    incremental.merge_into_orders(fact, {}, sources["order_updates"])
    assert (len(files_before), len(files_before & list_data_files(fact.path))) == (4, 3)
    assert_same_rows(
        fact.read()
        .filter("order_status = 'lost'")
        .select("order_id", "revenue")
        .collect(),
        [("o7", 5)],
    )


def test_bucket_count_scales_with_export_size():
    assert [buckets_per_month(size) for size in (0, 10**9, 10**11, 10**14)] == [
        1,
        1,
        64,
        4096,
    ]


def test_only_changed_month_partitions_are_refreshed(spark, tmp_path):
    orders = [
        (f"o{month}", "c", "delivered", f"2018-0{month}-15 10:00:00")
        for month in (1, 2, 3)
    ]
    tables = {
        "raw_orders": make_rows("raw_orders", *orders),
        "raw_order_items": make_rows(
            "raw_order_items",
            *((order[0], 1, "p", "s", None, money(5)) for order in orders),
        ),
    }
    update = make_rows(
        "raw_order_updates",
        (1, datetime(2018, 9, 1), "o2", "c", "delivered", "2018-03-01 00:00:00"),
    )
    location = tmp_path / "stored"
    incremental.changed_month_refresh(
        spark, write_tables(tmp_path / "before", tables), str(location)
    )
    files_before = list_data_files(location / "monthly_summary")

    updated_dir = write_tables(
        tmp_path / "after", {**tables, "raw_order_updates": update}
    )
    for _ in range(2):
        actual = incremental.changed_month_refresh(
            spark, updated_dir, str(location)
        ).collect()
        assert_same_rows(
            actual, [("2018-01", 1, 1, 5.0, False), ("2018-03", 2, 2, 10.0, True)]
        )
    files_after = list_data_files(location / "monthly_summary")
    assert {path.parent.name for path in files_after} == {
        "order_month=2018-01",
        "order_month=2018-03",
    }
    assert {path.parent.name for path in files_before & files_after} == {
        "order_month=2018-01"
    }


def test_customer_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run, rerun = (
        incremental.dim_customers_upsert(spark, odd_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert {row.change for row in first_run} == {"inserted", "updated", "unchanged"}
    assert_same_rows(rerun, [(*row[:-1], "unchanged") for row in first_run])


def test_status_history_matches_spec_when_orders_exceed_max_versions(
    spark, sample_dir, odd_dir
):
    for data_dir in (sample_dir, odd_dir):
        sources = Sources(spark, data_dir)
        history_df = incremental.build_status_periods(
            sources["orders"], sources["order_updates"], max_versions=1
        )
        assert_matches(history_df, get_specification("order_status_history"), data_dir)


def test_clean_and_quarantined_orders_reconcile_with_input(
    spark, odd_dir, odd_tables, tmp_path
):
    order_quarantine(spark, odd_dir, str(tmp_path))
    clean_df, quarantined_df = (
        StoredTable(spark, str(tmp_path), name).read()
        for name in ("clean_orders", "quarantined_orders")
    )
    raw_orders_by_id = {row["order_id"]: row for row in odd_tables["raw_orders"]}
    quarantined_rows = [
        row.asDict() for row in quarantined_df.drop("reasons").collect()
    ]
    assert quarantined_rows and all(
        row == raw_orders_by_id[row["order_id"]] for row in quarantined_rows
    )
    assert sorted(
        row["order_id"] for row in clean_df.collect() + quarantined_rows
    ) == sorted(raw_orders_by_id)
    assert dict(clean_df.dtypes)["order_approved_at"] == "timestamp_ntz"


def test_rejected_files_are_stored_with_their_reasons(spark, odd_dir, tmp_path):
    check_results = export_header_check(spark, odd_dir, str(tmp_path)).collect()
    rejected = StoredTable(spark, str(tmp_path), "rejected_files").read().collect()
    assert {row.verdict for row in rejected} == {
        "unknown_source",
        "missing_columns",
        "empty",
    }
    assert_same_rows(rejected, [row for row in check_results if row.verdict != "ok"])
