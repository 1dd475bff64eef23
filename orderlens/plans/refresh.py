"""Incremental refresh between full loads: merge a batch of order updates and CSV drops into the warehouse."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from orderlens.functions.measures import MONEY
from orderlens.operators.joins import union_all
from orderlens.plans.incremental import (
    merge_customer_drops,
    merge_into_orders,
    merge_item_context,
)
from orderlens.plans.load import load_all
from orderlens.session import run_concurrently, small_broadcasts
from orderlens.sources.catalog import Sources
from orderlens.sources.drops import has_drops, read_drops
from orderlens.warehouse.star import StarSchema
from orderlens.warehouse.store import TABLES, Warehouse


def merge_incremental_batch(
    warehouse: Warehouse,
    sources: Sources,
    updates: DataFrame | None,
    drops: DataFrame | None,
) -> None:
    """Merge typed order ``updates`` and ``drops`` into a warehouse that was loaded from ``sources``.

    The merge is idempotent and independent of how batches are split or ordered, so an interrupted batch is
    completed by rerunning it. Files with an unknown source or a missing required column are skipped.
    """
    merges = [
        partial(
            merge_into_orders, warehouse.table("fact_orders"), sources, updates, drops
        )
    ]
    if updates is not None:
        merges.append(
            partial(merge_item_context, warehouse.table("order_items_detail"), updates)
        )
    if drops is not None:
        merges.append(
            partial(merge_customer_drops, warehouse.table("dim_customers"), drops)
        )
    with small_broadcasts(warehouse.spark):
        run_concurrently(warehouse.spark, lambda merge: merge(), merges)


def summarize_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Aggregate both fact tables by customer state, month and status.

    Each table is grouped using its own copy of the order columns, so a stale table shows up as a mismatch.
    """
    star = StarSchema(warehouse)
    shared_columns = ["customer_id", "order_month", "order_status"]
    orders = star.orders().select(
        *shared_columns,
        "delivered_late",
        "payment_value",
        "review_score",
        lit(1).alias("order"),
    )
    items = star.items().select(*shared_columns, "item_value", lit(1).alias("item"))
    customer_states = star.customers().select(
        "customer_id", col("customer_state").alias("state")
    )
    return (
        union_all([orders, items])
        .join(customer_states, "customer_id", "left")
        .groupBy("state", "order_month", "order_status")
        .agg(
            count("order").alias("orders"),
            count_if("delivered_late").alias("late_orders"),
            F.sum("payment_value").cast(MONEY).alias("payment_value"),
            avg("review_score").alias("avg_review_score"),
            count("item").alias("items"),
            F.sum("item_value").cast(MONEY).alias("item_value"),
        )
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge one batch of order updates and drops into the warehouse, and return a summary of its fact tables.

    ``data_dir`` holds the full exports, which are used for an initial load if ``location`` is empty. ``delivery``
    is the batch directory containing order updates, drops or both; it defaults to ``data_dir``.
    """
    warehouse = Warehouse(spark, location)
    delivery = delivery or data_dir
    updates = None
    with suppress(FileNotFoundError):
        updates = Sources(spark, delivery)["order_updates"]
    drops = read_drops(spark, delivery) if has_drops(spark, delivery) else None
    if updates is None and drops is None:
        raise FileNotFoundError(f"{delivery} holds neither order updates nor drops")
    if not all(warehouse.table(name).exists() for name in TABLES):
        load_all(spark, data_dir, warehouse.location)
    merge_incremental_batch(warehouse, Sources(spark, data_dir), updates, drops)
    return summarize_stored_facts(warehouse)
