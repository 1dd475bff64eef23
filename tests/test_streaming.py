"""Streaming results must match batch results for any arrival order, even when a failure replays a micro-batch."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from orderlens.specs import get_specification
from orderlens.storage.layout import NARROW_PAGE_ROWS
from orderlens.streaming.orders import stream_order_upsert
from orderlens.streaming.sales import stream_payment_drops
from orderlens.streaming.sinks import LookupTable
from tests.comparing import assert_matches
from tests.marketplace import append_part_file, write_tables
from tests.plans import count_scanned_rows

STREAMED_TABLES = {
    "stream_order_upsert": ["raw_order_updates"],
    "stream_hourly_orders": ["raw_orders"],
    "stream_sla_alerts": ["raw_orders"],
    "stream_purchase_bursts": ["raw_orders"],
    "stream_category_revenue": ["raw_order_items"],
    "stream_review_dedup": ["raw_order_reviews"],
    "stream_review_match": ["raw_orders", "raw_order_reviews"],
}


def delete_last_checkpoint_commit(location: Path) -> None:
    """Simulate a failure after a micro-batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = location.glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_every_order_batch_is_merged_into_stored_table(spark, odd_tables, tmp_path):
    updates = odd_tables["raw_order_updates"][::-1]
    location = tmp_path / "stored"
    data_dir = write_tables(
        tmp_path / "data", {**odd_tables, "raw_order_updates": updates[::4]}
    )
    for batch_index in range(4):
        if batch_index:
            append_part_file(data_dir, "raw_order_updates", updates[batch_index::4])
        stream_order_upsert(spark, data_dir, str(location))
        parquet_df = spark.read.parquet(str(location / "current_orders")).drop(
            "order_month"
        )
        assert_matches(parquet_df, get_specification("stream_order_upsert"), data_dir)


def test_small_batch_lookup_scans_at_most_one_page_per_key(spark):
    df = spark.range(400_000).selectExpr("md5(string(id)) AS key", "id")
    joined_df = LookupTable(df, "key").joined(df.filter("id < 200").select("key"))
    assert sorted(row.id for row in joined_df.collect()) == list(range(200))
    assert count_scanned_rows(joined_df) <= 200 * NARROW_PAGE_ROWS


def test_each_payment_file_is_loaded_once(spark, odd_tables, odd_dir, tmp_path):
    (tmp_path / "drops").mkdir()
    location = tmp_path / "stored"
    for new_files in (
        odd_tables["export_files"][:15],
        odd_tables["export_files"][15:],
        [],
    ):
        for drop in new_files:
            (tmp_path / "drops" / drop["file_name"]).write_bytes(
                drop["csv_text"].encode()
            )
        actual_df = stream_payment_drops(
            spark, str(tmp_path), str(location), files_per_batch=10
        )
        delete_last_checkpoint_commit(location)
    assert_matches(actual_df, get_specification("stream_payment_drops"), odd_dir)
