"""Batch jobs over the CSV drops that arrive between full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from orderlens.sources.drops import parse_drop_records, read_drops
from orderlens.sources.schemas import LINE_NO, ORDER_PAYMENTS, ORDER_REVIEWS
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import StoredTable
from orderlens.warehouse.facts import payment_totals


def review_csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest all review drops into one typed table, preserving multi-line comments."""
    reviews = parse_drop_records(read_drops(spark, data_dir), ORDER_REVIEWS).drop(
        "position"
    )
    return (
        StoredTable(spark, resolve_output_folder(spark, location), "dropped_reviews")
        .replace(reviews)
        .read()
    )


def aggregate_payment_drops(drops: DataFrame) -> DataFrame:
    """Aggregate payment drops by order, including a ``payments`` count.

    The first payment type is determined by file name, then by position in the file.
    """
    payments = parse_drop_records(drops, ORDER_PAYMENTS).withColumn(
        LINE_NO, struct("file_name", "position")
    )
    return payment_totals(payments, count("*").alias("payments"))


def payment_csv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment drops and aggregate them by order, taking the first payment type in source file order."""
    return aggregate_payment_drops(read_drops(spark, data_dir))
