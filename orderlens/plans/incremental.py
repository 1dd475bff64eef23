"""Incremental updates to stored tables between full loads.

Each job creates its table from the full export if it doesn't exist in ``location``, and then applies one
incremental batch. Applied records are kept in a history log next to the table, and the rows affected by a batch
are recomputed using that log. Batches can therefore arrive out of order, be replayed, or be retried after
an interruption, and the table always matches a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from orderlens.functions import quoted
from orderlens.functions.measures import sum_or_zero
from orderlens.functions.times import month_of
from orderlens.operators.joins import filter_by_keys, union_all
from orderlens.operators.running import with_neighbour
from orderlens.operators.summaries import find_large_groups, get_latest_per_key
from orderlens.plans.load import load_table
from orderlens.session import run_concurrently, small_broadcasts
from orderlens.sources.catalog import Sources
from orderlens.sources.drops import parse_drop_records, create_empty_drops, read_drops
from orderlens.sources.schemas import (
    CUSTOMERS,
    LINE_NO,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from orderlens.storage.history import HistoryLog
from orderlens.storage.layout import compute_bucket_count
from orderlens.storage.scratch import resolve_output_folder, stage, staged
from orderlens.storage.table import StoredTable
from orderlens.warehouse import facts
from orderlens.warehouse.dimensions import build_customer_dimension
from orderlens.warehouse.store import Warehouse

UPDATE_ORDER = ("exported_at", "update_id")
DROP_ORDER = ("file_name", "position")

MAX_VERSIONS_PER_TASK = 1_000_000


def _with_small_broadcasts(merge: Callable) -> Callable:
    """Wrap a merge function in :func:`small_broadcasts`, because a merge joins the same batch many times."""

    @wraps(merge)
    def wrapper(table: StoredTable, *args, **kwargs):
        with small_broadcasts(table.spark):
            return merge(table, *args, **kwargs)

    return wrapper


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each re-exported order, by ``exported_at`` and then ``update_id``."""
    return get_latest_per_key(updates, "order_id", UPDATE_ORDER)


def get_or_load_table(
    sources: Sources, location: str | None, table_name: str
) -> StoredTable:
    """Return the warehouse table ``table_name``, loading it from the exports if it doesn't exist."""
    warehouse = Warehouse(sources.spark, location)
    return (
        table
        if (table := warehouse.table(table_name)).exists()
        else load_table(sources, warehouse.location, table_name)
    )


def _record_applied_versions(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Log the updates that are newer than those already applied to ``table``, and return the full version history."""
    history = HistoryLog(table, "versions", updates.schema)
    history.add_newer(updates, "order_id", UPDATE_ORDER)
    return history.read()


def get_or_create_order_lookup(
    fact: StoredTable, sources: Sources, source_name: str
) -> StoredTable:
    """Return a lookup table of a child export's rollup inputs, keyed by ``order_id`` and stored next to ``fact``.

    The first batch that needs the table creates it. Later batches only reread the export if its files have changed.
    """
    listing = sources.listing(source_name)
    lookup_table = fact.helper(
        source_name, "order_id", compute_bucket_count(listing["size"])
    )
    if not lookup_table.exists() or lookup_table.load_notes() != listing:
        with sources.naming_the_damaged():
            source_df = (
                sources[source_name]
                .select("order_id", *facts.ROLLUP_INPUTS[source_name])
                .dropna(subset="order_id")
            )
            StoredTable.replace_together(
                [lookup_table], lambda name: source_df, check=lambda: listing
            )
    return lookup_table


@_with_small_broadcasts
def merge_into_orders(
    fact: StoredTable,
    sources: Sources,
    updates: DataFrame | None = None,
    drops: DataFrame | None = None,
) -> None:
    """Upsert the orders referenced in ``updates`` or ``drops``, rewriting only their old and new partitions.

    Existing orders are looked up by id and keep their stored rollups. Only new orders and orders with drop records
    read their child rows from :func:`get_or_create_order_lookup`. Payments and reviews from drops are added to the
    exported ones, and stay pending in the history log until their order exists. Stored columns that are absent
    from the updates keep their values.
    """
    ids_by_source = {} if updates is None else {ORDERS.name: updates.select("order_id")}
    drop_history_by_source = {}
    for source in (ORDER_PAYMENTS, ORDER_REVIEWS):
        records = parse_drop_records(
            create_empty_drops(fact.spark) if drops is None else drops, source
        )
        records = records.select(
            *DROP_ORDER, "order_id", *facts.MEASURE_COLUMNS[source.name]
        ).dropna(subset="order_id")
        history = HistoryLog(fact, source.name, records.schema)
        if drops is not None:
            history.add_unseen(records := stage(records), DROP_ORDER)
        ids_by_source[source.name], drop_history_by_source[source.name] = (
            records.select("order_id"),
            history.read(),
        )

    with ExitStack() as stack:
        affected_ids = stack.enter_context(
            staged(union_all(ids_by_source.values()).distinct())
        )
        orders = existing_orders = stack.enter_context(staged(fact.find(affected_ids)))
        if updates is not None:
            latest_updates = get_latest_updates(
                filter_by_keys(
                    _record_applied_versions(fact, updates), affected_ids, "order_id"
                )
            )
            preserved_columns = [
                name
                for name in existing_orders.columns
                if name not in latest_updates.columns
            ]
            updated_orders = latest_updates.join(
                existing_orders.select("order_id", *map(quoted, preserved_columns)),
                "order_id",
                "left",
            )
            orders = stack.enter_context(
                staged(
                    union_all(
                        [
                            updated_orders,
                            existing_orders.join(
                                latest_updates, "order_id", "left_anti"
                            ),
                        ]
                    )
                )
            )
        order_ids = orders.select("order_id")
        new_ids = stack.enter_context(
            staged(order_ids.join(existing_orders, "order_id", "left_anti"))
        )

        def get_rows_for_stale_rollups(source_name: str) -> DataFrame | None:
            stale_ids = (
                new_ids.union(
                    filter_by_keys(order_ids, ids_by_source[source_name], "order_id")
                )
                if source_name in ids_by_source
                else new_ids
            )
            stale_ids = stack.enter_context(staged(stale_ids))
            if stale_ids.isEmpty():
                return None
            exported_rows = get_or_create_order_lookup(fact, sources, source_name).find(
                stale_ids
            )
            return (
                union_all(
                    [
                        exported_rows,
                        filter_by_keys(
                            drop_history_by_source[source_name], stale_ids, "order_id"
                        ),
                    ]
                )
                if source_name in drop_history_by_source
                else exported_rows
            )

        for source_name, child_rows in zip(
            facts.ROLLUPS,
            run_concurrently(fact.spark, get_rows_for_stale_rollups, facts.ROLLUPS),
        ):
            if child_rows is not None:
                orders = _recompute_rollups(orders, source_name, child_rows)
        rebuilt_orders = facts.build_order_fact(
            orders.drop(*facts.TIME_DERIVED_COLUMNS), {}
        )
        fact.merge(
            rebuilt_orders.select(*map(quoted, existing_orders.columns)), ["order_id"]
        )


def _recompute_rollups(
    orders: DataFrame, source_name: str, child_rows: DataFrame
) -> DataFrame:
    """Recompute a child source's rollup for the orders in ``child_rows``.

    Child rows are append-only, so an existing value never becomes null.
    """
    if source_name == facts.PAYMENTS:
        # Exported payments have a null file name, so they sort before all payments from drops.
        child_rows = child_rows.withColumn(LINE_NO, struct(*DROP_ORDER, LINE_NO))
    rollup_columns = facts.ROLLUP_OUTPUTS[source_name]
    rollups = facts.ROLLUPS[source_name](child_rows).select(
        "order_id", struct(*rollup_columns).alias("_anew")
    )
    updated_columns = {name: coalesce(f"_anew.{name}", name) for name in rollup_columns}
    return (
        orders.join(rollups, "order_id", "left")
        .withColumns(updated_columns)
        .drop("_anew")
    )


def fact_orders_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert re-exported orders into the order fact table. The result matches a rebuild from the latest versions."""
    sources = Sources(spark, data_dir)
    fact = get_or_load_table(sources, location, "fact_orders")
    merge_into_orders(fact, sources, updates=sources["order_updates"])
    return fact.read()


def fact_orders_drop_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge payment and review drops into the order fact table without waiting for a full load."""
    sources = Sources(spark, data_dir)
    fact = get_or_load_table(sources, location, "fact_orders")
    merge_into_orders(fact, sources, drops=read_drops(spark, data_dir))
    return fact.read()


@_with_small_broadcasts
def merge_item_context(fact: StoredTable, updates: DataFrame) -> None:
    """Propagate each updated order's latest customer, purchase time, status and month to its stored items."""
    updates = updates.select(*facts.ORDER_CONTEXT_COLUMNS, *UPDATE_ORDER)
    with staged(
        get_latest_updates(
            filter_by_keys(_record_applied_versions(fact, updates), updates, "order_id")
        )
    ) as latest_updates:
        existing_items = fact.find(latest_updates.select("order_id"))
        items = existing_items.drop(
            *(name for name in facts.ORDER_CONTEXT_COLUMNS if name != "order_id")
        )
        fact.merge(
            facts.build_item_fact(items, latest_updates, "inner").select(
                *map(quoted, existing_items.columns)
            ),
            ["order_id"],
        )


def order_items_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply order updates to the item fact table to keep the product and seller views consistent with the orders."""
    sources = Sources(spark, data_dir)
    fact = get_or_load_table(sources, location, "order_items_detail")
    merge_item_context(fact, sources["order_updates"])
    return fact.read()


def _summary_month() -> Column:
    return coalesce(month_of(facts.PURCHASED_AT_COL), lit("unknown"))


def monthly_summary(orders: DataFrame, items: DataFrame, refreshed: bool) -> DataFrame:
    """Aggregate order count, delivered order count and delivered revenue by purchase month."""
    return (
        facts.with_rollups(orders, {facts.ITEMS: items})
        .groupBy(_summary_month().alias("order_month"))
        .agg(
            count("*").alias("orders"),
            count_if(facts.is_delivered()).alias("delivered_orders"),
            sum_or_zero(when(facts.is_delivered(), col("revenue")))
            .cast("double")
            .alias("revenue"),
            lit(refreshed).alias("refreshed"),
        )
    )


def refresh_months(
    summary: StoredTable, orders: DataFrame, updates: DataFrame, items: DataFrame
) -> list[str]:
    """Recompute every month partition that an updated order belongs to or once belonged to, and return those months.

    ``orders`` is the full export that the summary was first computed from.
    """
    orders = orders.select(*ORDERS.required)
    applied_updates = _record_applied_versions(
        summary, updates.select(*ORDERS.required, *UPDATE_ORDER)
    )
    versions = filter_by_keys(union_all([orders, applied_updates]), updates, "order_id")
    affected_months = sorted(
        row[0] for row in versions.select(_summary_month()).distinct().collect()
    )
    if affected_months:
        latest_updates = get_latest_updates(applied_updates).select(*ORDERS.required)
        current_orders = orders.join(
            applied_updates, "order_id", "left_anti"
        ).unionByName(latest_updates)
        summary.recover()
        refreshed_summary = monthly_summary(
            current_orders.filter(_summary_month().isin(affected_months)),
            items,
            refreshed=True,
        )
        summary.rewrite(refreshed_summary, [(month,) for month in affected_months])
    return affected_months


def changed_month_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the stored monthly summary, rewriting only the affected month partitions."""
    sources = Sources(spark, data_dir)
    summary = StoredTable(
        spark,
        resolve_output_folder(spark, location),
        "monthly_summary",
        partition_by="order_month",
    )
    if not summary.exists():
        summary.replace(
            monthly_summary(sources["orders"], sources[facts.ITEMS], refreshed=False)
        )
    refresh_months(
        summary, sources["orders"], sources["order_updates"], sources[facts.ITEMS]
    )
    return summary.read()


@_with_small_broadcasts
def merge_customer_drops(dimension: StoredTable, drops: DataFrame) -> DataFrame:
    """Upsert each customer's latest record across all drops so far, and return the ``inserted`` and ``updated`` ids."""
    records = stage(
        parse_drop_records(drops, CUSTOMERS).filter(col("customer_id").isNotNull())
    )
    history = HistoryLog(dimension, "records", records.schema)
    history.add_newer(records, "customer_id", DROP_ORDER)
    records = filter_by_keys(history.read(), records, "customer_id")
    row_struct = struct(*CUSTOMERS.required)
    change_type = when(col("before").isNull(), "inserted").when(
        col("before") != row_struct, "updated"
    )
    with staged(
        build_customer_dimension(get_latest_per_key(records, "customer_id", DROP_ORDER))
    ) as latest_customers:
        existing_customers = dimension.find(
            latest_customers.select("customer_id")
        ).select("customer_id", row_struct.alias("before"))
        customer_diff = latest_customers.join(
            existing_customers, "customer_id", "left"
        ).select(*CUSTOMERS.required, change_type.alias("change"))
        changes = stage(customer_diff.dropna(subset="change"))
    if not changes.isEmpty():
        dimension.merge(changes.drop("change"), ["customer_id"])
    return changes.select("customer_id", "change")


def dim_customers_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert customer drops into the dimension table, and return every customer with its change type for this run."""
    dimension = get_or_load_table(Sources(spark, data_dir), location, "dim_customers")
    changes = merge_customer_drops(dimension, read_drops(spark, data_dir))
    return (
        dimension.read()
        .join(changes, "customer_id", "left")
        .fillna({"change": "unchanged"})
    )


def build_status_periods(
    orders: DataFrame, updates: DataFrame, max_versions: int = MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and status period.

    The version from the full export has a null ``valid_from``. Updates are first deduplicated to one per order
    and export run. An order that still has more than ``max_versions`` is treated as skewed and split across tasks.
    """
    deduplicated_updates = updates.groupBy(
        "order_id", col("exported_at").alias("valid_from")
    ).agg(max_by("order_status", "update_id").alias("order_status"))
    versions = union_all(
        [orders.select("order_id", "order_status"), deduplicated_updates]
    )
    skewed_keys = find_large_groups(deduplicated_updates, ["order_id"], max_versions)
    sort_order = asc_nulls_first("valid_from")
    status_changes = (
        with_neighbour(
            versions, "order_id", sort_order, "order_status", -1, skewed_keys
        )
        .filter(
            (col("number") == 1) | ~col("order_status").eqNullSafe(col("neighbour"))
        )
        .drop("number", "neighbour")
    )
    return (
        with_neighbour(
            status_changes, "order_id", sort_order, "valid_from", 1, skewed_keys
        )
        .selectExpr(
            "order_id",
            "number AS version",
            "order_status",
            "valid_from",
            "neighbour AS valid_to",
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def order_status_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write each order's status history, which a full reload would not preserve."""
    sources = Sources(spark, data_dir)
    history = build_status_periods(sources["orders"], sources["order_updates"])
    return (
        StoredTable(
            spark, resolve_output_folder(spark, location), "order_status_history"
        )
        .replace(history)
        .read()
    )
