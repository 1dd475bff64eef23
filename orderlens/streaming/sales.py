"""Streaming sales jobs: category revenue from order items, and payment ingestion from CSV file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.measures import MONEY, sum_or_zero
from orderlens.sources.catalog import Sources
from orderlens.sources.drops import parse_drop_records, read_drops_stream
from orderlens.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS
from orderlens.storage import files
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import StoredTable
from orderlens.streaming.sinks import (
    LookupTable,
    run_available_now,
    checkpointed_writer,
    foreach_batch_writer,
)
from orderlens.warehouse.facts import ITEMS, is_delivered
from orderlens.warehouse.star import StarSchema


def category_revenue_writer(
    items: DataFrame, star: StarSchema, location: str
) -> DataStreamWriter:
    """Return a writer that adds each micro-batch of raw items to the ``category_revenue`` totals exactly once.

    The lookups run as batch joins so that Spark can split a skewed key, such as a best-selling product,
    across tasks. It cannot do that in a stateful streaming query.
    """
    table = StoredTable(items.sparkSession, location, "category_revenue")
    order_lookup = LookupTable(
        star.orders().filter(is_delivered()).select("order_id", "order_month"),
        "order_id",
    )
    category_lookup = LookupTable(
        star.products().select("product_id", "category"), "product_id"
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = F.sum("items_sold").alias("items_sold"), F.sum("revenue").cast(
            "decimal(28,2)"
        ).alias("revenue")
        return df.groupBy("order_month", "category").agg(*sums)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        sales_df = category_lookup.joined(
            order_lookup.joined(ORDER_ITEMS.typed(batch_df))
        )
        new_df = sales_df.select(
            "order_month",
            "category",
            lit(1).alias("items_sold"),
            col("price").alias("revenue"),
        )
        if table.exists():
            table.rewrite(
                aggregate_totals(new_df.unionByName(table.read())), batch_id=batch_id
            )
        else:
            table.replace(aggregate_totals(new_df), batch_id)

    return foreach_batch_writer(items, location, table.name, process_batch)


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new order items and return delivered item counts and revenue by month and category."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    run_available_now(
        category_revenue_writer(
            sources.stream(ITEMS, files_per_batch), StarSchema(sources), location
        )
    )
    totals_df = StoredTable(spark, location, "category_revenue").read()
    return totals_df.withColumn("revenue", col("revenue").cast("double"))


def payment_ingest_writer(drops: DataFrame, location: str) -> DataStreamWriter:
    """Return a writer that appends parsed payment records to ``dropped_payments``, exactly once per file."""
    writer = checkpointed_writer(
        parse_drop_records(drops, ORDER_PAYMENTS), location, "dropped_payments"
    )
    return writer.format("parquet").option(
        "path", files.child(location, "dropped_payments")
    )


def ingest_payment_drops(drops: DataFrame, location: str) -> DataFrame:
    """Ingest all available file drops and return the stored record count, order count and amount per file."""
    run_available_now(payment_ingest_writer(drops, location))
    return (
        drops.sparkSession.read.schema(
            f"file_name string, order_id string, payment_value {MONEY}"
        )
        .parquet(files.child(location, "dropped_payments"))
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_distinct("order_id").alias("orders"),
            sum_or_zero("payment_value").cast(MONEY).alias("payment_value"),
        )
    )


def stream_payment_drops(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the payment files that have arrived in the ``drops`` folder since the last run."""
    drops = read_drops_stream(spark, files.child(data_dir, "drops"), files_per_batch)
    return ingest_payment_drops(drops, resolve_output_folder(spark, location))
