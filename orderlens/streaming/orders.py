"""Streaming jobs for orders: upserts, hourly counts, SLA alerts and split-cart detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.times import date_of, elapsed_seconds, month_of
from orderlens.operators.joins import filter_by_keys, union_all
from orderlens.plans.incremental import UPDATE_ORDER, get_latest_updates
from orderlens.reports.buyers import BUYER_KEY
from orderlens.reports.delivery import LATE_PCT_LIMIT, breaches_limit
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ORDER_UPDATES, ORDERS
from orderlens.storage.scratch import resolve_output_folder, staged
from orderlens.storage.table import StoredTable
from orderlens.streaming.sinks import (
    LookupTable,
    run_available_now,
    date_range_filter,
    foreach_batch_writer,
)
from orderlens.warehouse.facts import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    has_delivery_days,
    has_purchase_time,
    is_delivered,
    with_delivery_durations,
)
from orderlens.warehouse.store import buckets_per_month

BURST_GAP_SECONDS = 30 * 60


def _build_state_lookup(customers: DataFrame) -> LookupTable:
    return LookupTable(
        customers.select("customer_id", col("customer_state").alias("state")),
        "customer_id",
    )


def _add_counts(
    table: StoredTable, counts: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's ``counts`` to the stored totals for the same keys, exactly once."""
    if table.holds_batch(batch_id):
        return
    stored_counts = (
        [filter_by_keys(table.read(), counts, *keys)] if table.exists() else []
    )
    sum_exprs = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    table.merge(
        union_all([counts, *stored_counts]).groupBy(*keys).agg(*sum_exprs),
        keys,
        batch_id=batch_id,
    )


def current_orders_table(
    spark: SparkSession, location: str, buckets: int = 1
) -> StoredTable:
    return StoredTable(
        spark, location, "current_orders", "order_month", "order_id", buckets
    )


def _to_current_orders(versions: DataFrame) -> DataFrame:
    return versions.select(
        *ORDERS.required,
        "update_id",
        "exported_at",
        month_of(PURCHASED_AT_COL).alias("order_month"),
    )


def order_upsert_writer(
    updates: DataFrame, orders: DataFrame, location: str, buckets: int = 1
) -> DataStreamWriter:
    """Build a writer that upserts a stream of raw updates into ``current_orders``, initialized from ``orders``.

    Each month is split into ``buckets``. A batch looks up its orders by ID and rewrites only the affected buckets.
    Each row stores the version of its last update, so stale or duplicate updates are ignored.
    """
    table = current_orders_table(orders.sparkSession, location, buckets)
    version = struct(*UPDATE_ORDER)
    if not table.exists():
        null_version_cols = {
            name: lit(None).cast(ORDER_UPDATES.types[name]) for name in UPDATE_ORDER
        }
        table.replace(_to_current_orders(orders.withColumns(null_version_cols)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        with staged(get_latest_updates(ORDER_UPDATES.typed(batch_df))) as latest_df:
            stored_versions = (
                table.find(latest_df.select("order_id"))
                .select("order_id", version)
                .toDF("known_id", "known")
            )
            is_stale = (col("order_id") == col("known_id")) & (version <= col("known"))
            table.merge(
                _to_current_orders(
                    latest_df.join(stored_versions, is_stale, "left_anti")
                ),
                ["order_id"],
                batch_id=batch_id,
            )

    return foreach_batch_writer(updates, location, table.name, upsert_batch)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the available order updates and return the current version of every order."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    updates = sources.stream("order_updates", files_per_batch)
    buckets = buckets_per_month(sources.size("orders"))
    run_available_now(
        order_upsert_writer(updates, sources["orders"], location, buckets)
    )
    return current_orders_table(spark, location).read().drop("order_month")


def hourly_orders_writer(
    orders: DataFrame, customers: DataFrame, location: str
) -> DataStreamWriter:
    """Build a writer that counts raw orders per customer state and hour and adds the counts to ``hourly_orders``."""
    table = StoredTable(
        orders.sparkSession, location, "hourly_orders", partition_by="month"
    )
    state_lookup = _build_state_lookup(customers)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            state_lookup.joined(ORDERS.typed(batch_df).filter(has_purchase_time()))
            .groupBy("state", window(PURCHASED_AT_COL, "1 hour"))
            .agg(
                count("*").alias("orders"),
                count_if(col("order_status") == "canceled").alias("canceled_orders"),
            )
            .select(
                "state",
                col("window.start").alias("hour_start"),
                "orders",
                "canceled_orders",
            )
        )
        with staged(
            counts.withColumn("month", month_of("hour_start"))
        ) as staged_counts:
            _add_counts(
                table, staged_counts, ["state", "hour_start", "month"], batch_id
            )

    return foreach_batch_writer(orders, location, table.name, update_counts)


def stream_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the order and cancellation counts per customer state and purchase hour."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    run_available_now(
        hourly_orders_writer(
            sources.stream("orders", files_per_batch), sources["customers"], location
        )
    )
    return StoredTable(spark, location, "hourly_orders").read().drop("month")


def sla_alerts_writer(
    orders: DataFrame,
    customers: DataFrame,
    location: str,
    limit_pct: float = LATE_PCT_LIMIT,
) -> DataStreamWriter:
    """Build a writer that maintains ``sla_alerts``, the sliding seven-day windows that breach ``limit_pct``.

    Late-arriving records of on-time deliveries can clear an alert.
    """
    windows_table, alerts_table = (
        StoredTable(orders.sparkSession, location, name)
        for name in ("sla_windows", "sla_alerts")
    )
    keys = ["state", "window_start"]
    state_lookup = _build_state_lookup(customers)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        delivered_df = with_delivery_durations(ORDERS.typed(batch_df)).filter(
            is_delivered() & has_delivery_days()
        )
        window_counts = (
            state_lookup.joined(delivered_df)
            .groupBy("state", window(DELIVERED_AT_COL, "7 days", "1 day"))
            .agg(
                count("*").alias("delivered_orders"),
                count_if("delivered_late").alias("late_orders"),
            )
            .select(
                "state",
                date_of("window.start").alias("window_start"),
                "delivered_orders",
                "late_orders",
            )
        )
        with staged(window_counts) as staged_counts:
            _add_counts(windows_table, staged_counts, keys, batch_id)
            alerts_table.merge(
                filter_by_keys(windows_table.read(), staged_counts, *keys),
                keys,
                keep=breaches_limit(limit_pct),
            )

    return foreach_batch_writer(orders, location, alerts_table.name, update_alerts)


def stream_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the customer states and seven-day windows whose late-delivery rate breaches the SLA."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    run_available_now(
        sla_alerts_writer(
            sources.stream("orders", files_per_batch), sources["customers"], location
        )
    )
    return StoredTable(spark, location, "sla_alerts").read()


def bursts_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, "purchase_bursts", partition_by="start_month")


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each buyer's bursts that overlap or are at most ``BURST_GAP_SECONDS`` apart."""
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("burst_start", "burst_end")
    is_new_burst = elapsed_seconds("reached", "burst_start") > BURST_GAP_SECONDS
    return (
        bursts.withColumn(
            "reached",
            F.max("burst_end").over(
                buyer_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "number",
            count_if(is_new_burst).over(
                buyer_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(BUYER_KEY, "number")
        .agg(F.min("burst_start"), F.max("burst_end"), F.sum("orders"))
        .drop("number")
        .toDF(BUYER_KEY, "burst_start", "burst_end", "orders")
        .withColumns(
            {"start_month": month_of("burst_start"), "end_day": date_of("burst_end")}
        )
    )


def purchase_bursts_writer(
    orders: DataFrame, customers: DataFrame, location: str
) -> DataStreamWriter:
    """Build a writer that sessionizes a stream of raw orders into purchase bursts.

    Single-order bursts are stored too, since a late-arriving order may connect any two bursts.

    A buyer's orders in the same half hour always share a burst, so they are pre-aggregated to limit skew.
    Even a buyer with a third of all orders contributes at most 48 rows per day to the window function.
    """
    table = bursts_table(orders.sparkSession, location)
    buyer_lookup = LookupTable(
        customers.select("customer_id", BUYER_KEY).dropna(), "customer_id"
    )

    def sessionize_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        partial_bursts = (
            buyer_lookup.joined(ORDERS.typed(batch_df).filter(has_purchase_time()))
            .groupBy(
                BUYER_KEY, window(PURCHASED_AT_COL, f"{BURST_GAP_SECONDS} seconds")
            )
            .agg(
                F.min(PURCHASED_AT_COL).alias("burst_start"),
                F.max(PURCHASED_AT_COL).alias("burst_end"),
                count("*").alias("orders"),
            )
            .withColumn("end_day", date_of("burst_end"))
            .drop("window")
        )
        if not table.exists():
            table.replace(_merge_bursts(partial_bursts), batch_id)
            return
        with staged(partial_bursts) as new_bursts:
            stored_bursts = (
                table.read()
                .filter(date_range_filter(new_bursts, "end_day", before=1, after=None))
                .join(new_bursts, BUYER_KEY, "left_semi")
            )
            # Add the stored bursts as zero-order tombstones, which deletes any that were merged into a longer burst.
            changes_df = union_all(
                [
                    _merge_bursts(union_all([stored_bursts, new_bursts])),
                    stored_bursts.withColumn("orders", lit(0)),
                ]
            )
            table.merge(
                changes_df,
                [BUYER_KEY, "burst_start", "start_month"],
                keep=col("orders") > 0,
                batch_id=batch_id,
            )

    return foreach_batch_writer(orders, location, table.name, sessionize_batch)


def stream_purchase_bursts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return split carts: runs of two or more orders that one buyer placed at most 30 minutes apart."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    run_available_now(
        purchase_bursts_writer(
            sources.stream("orders", files_per_batch), sources["customers"], location
        )
    )
    bursts = bursts_table(spark, location).read()
    return bursts.filter(col("orders") > 1).select(
        BUYER_KEY, "burst_start", "burst_end", "orders"
    )
