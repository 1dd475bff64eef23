"""Full load of the nine exports into the six warehouse tables, and the related load reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    struct,
)

from orderlens.functions import quoted
from orderlens.functions.measures import percent, sum_or_zero
from orderlens.operators.joins import union_all
from orderlens.operators.summaries import find_large_groups
from orderlens.session import run_concurrently
from orderlens.sources.catalog import Sources
from orderlens.sources.extract import Extract
from orderlens.sources.schemas import ExportError, MissingExportError
from orderlens.storage.table import StoredTable
from orderlens.warehouse import views
from orderlens.warehouse.facts import has_delivery_days, is_delivered
from orderlens.warehouse.star import StarSchema, build_table
from orderlens.warehouse.store import FACTS, TABLES, Warehouse, buckets_per_month

DEFAULT_DATABASE = "orderlens"

# The order count above which a customer is a hot key, and a sample fraction large enough to detect one.
HOT_CUSTOMER_ORDERS = 1_000_000
SAMPLED_ORDERS = 0.001


def configure_warehouse(
    sources: Sources,
    location: str | None,
    partitioned: bool = True,
    buckets: int | None = None,
) -> Warehouse:
    """Configure the warehouse in ``location`` with ``buckets`` per month, by default based on the order export size.

    Customers are clustered unless one has too many orders for a single task, since that skewed join must
    remain splittable.
    """
    cluster_customers = False
    if partitioned:
        with suppress(MissingExportError):
            buckets = buckets or buckets_per_month(sources.size("orders"))
            sample = (
                sources["orders"].select("customer_id").sample(SAMPLED_ORDERS, seed=0)
            )
            cluster_customers = (
                find_large_groups(
                    sample, ["customer_id"], int(HOT_CUSTOMER_ORDERS * SAMPLED_ORDERS)
                )
                is None
            )
    return Warehouse(
        sources.spark, location, partitioned, buckets or 1, clustered=cluster_customers
    )


def load_table(sources: Sources, location: str | None, name: str) -> StoredTable:
    """Overwrite one warehouse table. The table is left unchanged if any of its exports is corrupt."""
    with sources.naming_the_damaged():
        warehouse = configure_warehouse(
            sources, location, partitioned=name in (*FACTS, "dim_customers")
        )
        return warehouse.table(name).replace(build_table(sources, name))


def _load_and_read_table(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> DataFrame:
    return load_table(Sources(spark, data_dir), location, name).read()


def dim_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the product dimension, which holds a readable English category and physical measurements."""
    return _load_and_read_table(spark, data_dir, location, "dim_products")


def dim_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension, converting cities to title case."""
    return _load_and_read_table(spark, data_dir, location, "dim_customers")


def dim_sellers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the seller dimension, converting cities to title case."""
    return _load_and_read_table(spark, data_dir, location, "dim_sellers")


def dim_geography(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the geography dimension, aggregating geocoded points to one coordinate pair per zip prefix."""
    return _load_and_read_table(spark, data_dir, location, "dim_geography")


def fact_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the order fact table: orders with their amount, payment, review, delivery and calendar columns."""
    return _load_and_read_table(spark, data_dir, location, "fact_orders")


def order_items_detail(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the item fact table: sold items with their order's customer, purchase time, status and month."""
    return _load_and_read_table(spark, data_dir, location, "order_items_detail")


def load_all(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    partitioned: bool = True,
    buckets: int | None = None,
    newer: str | None = None,
) -> Warehouse:
    """Write all six tables and the view definitions, using the layout from :func:`configure_warehouse`.

    No table is replaced until all nine exports have been fully read and all six tables are built. A missing
    or corrupt export raises an ``ExportError`` that identifies it, and leaves the last successful load intact.
    Exports in the ``newer`` directory override those in ``data_dir``.
    """
    sources = Extract(spark, data_dir, newer)
    with sources.naming_the_damaged():
        sources.open_all().read_small_exports()
        warehouse = configure_warehouse(sources, location, partitioned, buckets)
        warehouse.load(partial(build_table, sources), check=sources.rows_read)
    warehouse.store_views({view.name: view.sorted_query for view in views.VIEWS})
    return warehouse


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    partitioned: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Run the full load and return each table's row count as read back from storage."""
    return count_table_rows(
        load_all(spark, data_dir, location, partitioned, buckets).read_all()
    )


def scheduled_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attempt a full load, then report the warehouse's row counts and which export, if any, caused a failure.

    The ``ExportError`` is re-raised if there is no existing warehouse to fall back on.
    """
    warehouse, failed_source = Warehouse(spark, location), None
    try:
        load_all(spark, data_dir, warehouse.location)
    except ExportError as error:
        if not warehouse.exists():
            raise
        logging.getLogger(__name__).error(
            "%s. The warehouse keeps its last good load.", error
        )
        failed_source = error.source

    def build_status_columns(name: str) -> list[Column]:
        delivered_count = (
            count_if(is_delivered()) if name in FACTS else lit(None).cast("long")
        )
        failed_source_col = lit(failed_source).cast("string")
        return [
            failed_source_col.alias("failed_source"),
            count("*").alias("row_count"),
            delivered_count.alias("delivered_rows"),
        ]

    return _summarize_tables(warehouse.read_all(), "table_name", build_status_columns)


def _summarize_tables(
    tables: Mapping[str, DataFrame],
    label: str,
    build_aggregations: Callable[[str], Sequence[Column]],
) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias(label), *build_aggregations(name))
        for name, df in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        df.selectExpr(f"{name!r} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def profile_tables(warehouse: Warehouse) -> DataFrame:
    """Count each stored table's rows, columns and distinct first-column keys to reveal stale or duplicate data."""
    tables = warehouse.read_all()

    def build_profile_metrics(name: str) -> list[Column]:
        columns = tables[name].columns
        return [
            count("*").alias("row_count"),
            lit(len(columns)).cast("long").alias("column_count"),
            count_distinct(quoted(columns[0])).alias("distinct_keys"),
        ]

    return _summarize_tables(tables, "table_name", build_profile_metrics)


def delivery_metrics() -> dict[str, Column]:
    """Return aggregates for mean delivery days and late percentage.

    They cover all orders with a known delivery time, regardless of status.
    """
    return {
        "avg_delivery_days": avg("delivery_days"),
        "late_pct": percent(count_if("delivered_late"), count_if(has_delivery_days())),
    }


def build_load_report(source_counts: DataFrame, star: StarSchema) -> DataFrame:
    """Combine source row counts and warehouse metrics into a report with one row per ``table_name`` and ``metric``."""
    extra_metrics = {
        "dim_products": {"categories": count_distinct("category")},
        "dim_customers": {"states": count_distinct("customer_state")},
        "fact_orders": delivery_metrics(),
    }

    def build_metric_array(name: str) -> list[Column]:
        metrics = {"rows": count("*"), **extra_metrics.get(name, {})}
        entries = [(name, metric, value) for metric, value in metrics.items()]
        if name in TABLES:
            entries.append(("warehouse", "rows_loaded", count("*")))
        structs = (
            struct(
                lit(table).alias("table_name"),
                lit(metric).alias("metric"),
                value.cast("double").alias("value"),
            )
            for table, metric, value in entries
        )
        return [array(*structs).alias("lines")]

    table_metrics = _summarize_tables(
        {name: star.countable(name) for name in TABLES}, "table", build_metric_array
    ).select(inline("lines"))
    report = table_metrics.union(
        source_counts.selectExpr("table_name", "'rows'", "double(row_count)")
    )
    return report.groupBy("table_name", "metric").agg(F.sum("value").alias("value"))


def run_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report a load's input and output row counts, category and state counts, delivery time and late percentage.

    With a ``location``, the report covers the warehouse stored there; otherwise it is computed from the exports.
    A full load saves its source row counts as metadata, so reporting on it doesn't read any export.
    """
    sources = Sources(spark, data_dir)
    star_source = Warehouse(spark, location) if location else sources
    if location and (saved_counts := star_source.table("fact_orders").load_notes()):
        count_map = map_from_arrays(
            lit(list(saved_counts)), lit(list(saved_counts.values()))
        )
        source_counts = spark.tvf.explode(count_map).toDF("table_name", "row_count")
    else:
        source_counts = count_table_rows(sources.open_all())
    return build_load_report(source_counts, StarSchema(star_source))


def publish_views(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Load the warehouse, register its views for SQL users, and query each by name as a smoke test."""
    views.publish(load_all(spark, data_dir, location), database)
    count_columns = {view.name: view.counted for view in views.VIEWS}
    return _summarize_tables(
        {name: spark.table(f"{database}.{name}") for name in count_columns},
        "view_name",
        lambda name: [
            count("*").alias("row_count"),
            sum_or_zero(count_columns[name]).alias("counted"),
        ],
    )


def describe_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Open the warehouse in ``location`` and list the columns of every table and view with row and null counts."""
    object_types = Warehouse(spark, location).open()
    objects = {name: spark.table(name) for name in object_types}

    def build_column_stats(name: str) -> list[Column]:
        null_counts = (
            struct(lit(column), count_if(isnull(quoted(column))))
            for column in objects[name].columns
        )
        column_stats = array(*null_counts).cast(
            "array<struct<column_name: string, null_count: bigint>>"
        )
        return [
            lit(object_types[name]).alias("kind"),
            count("*").alias("row_count"),
            column_stats.alias("columns"),
        ]

    return (
        _summarize_tables(objects, "object_name", build_column_stats)
        .select("*", posexplode("columns"))
        .selectExpr(
            "object_name",
            "kind",
            "pos + 1L AS position",
            "col.column_name",
            "row_count",
            "col.null_count",
        )
    )


def warehouse_reopen(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the warehouse, then describe it from a new session that is given only its location."""
    return describe_warehouse(
        spark.newSession(), load_all(spark, data_dir, location).location
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Aggregate each view of the warehouse opened in this session, grouping by the view's first column.

    ``counted`` is the sum of the view's count column. ``amount`` is the sum of the first available column
    among ``revenue``, ``total_value`` and ``total_paid``.
    """

    def aggregate_view(view: views.View) -> DataFrame:
        df = spark.table(view.name)
        amount_column = next(
            (
                name
                for name in ("revenue", "total_value", "total_paid")
                if name in df.columns
            ),
            "NULL",
        )
        return df.groupBy(
            lit(view.name).alias("view_name"), df[0].alias("group_key")
        ).agg(
            count("*").alias("row_count"),
            F.sum(view.counted).alias("counted"),
            expr(f"sum(double({amount_column})) AS amount"),
        )

    return union_all(run_concurrently(spark, aggregate_view, views.VIEWS))
