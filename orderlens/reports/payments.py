"""Payment reports: spend and attribution by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    row_number,
    try_divide,
    when,
)

from orderlens.functions.measures import (
    money_mean,
    aggregate_over_all_rows,
    sum_or_zero,
)
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import LINE_NO
from orderlens.warehouse.facts import ITEMS, PAYMENTS, is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star


def payment_spend_comparison(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    baseline: str = "boleto",
) -> DataFrame:
    """Return the mean delivered order value per payment type and its percent difference from the ``baseline`` type."""
    baseline_spend = aggregate_over_all_rows(
        F.max(when(col("payment_type") == baseline, col("avg_spend")))
    )
    return (
        open_star(spark, data_dir, order_slice)
        .orders(ITEMS, PAYMENTS)
        .filter(is_delivered())
        .groupBy("payment_type")
        .agg(
            count("*").alias("orders"),
            money_mean("total_value").alias("avg_spend"),
            avg("payment_installments").alias("avg_installments"),
        )
        .withColumn(
            "pct_above_baseline", 100 * (try_divide("avg_spend", baseline_spend) - 1)
        )
    )


def payment_type_attribution(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Compare the amount paid per payment type with the warehouse's attribution of whole orders to their first type.

    Requires the source exports. Payments are pre-aggregated by order and type, so each window
    partition has at most one row per type.
    """
    sources = Sources(spark, data_dir)
    order_window = Window.partitionBy("order_id")
    has_payment_type = col("payment_type").isNotNull()
    is_first = (
        row_number().over(order_window.orderBy(has_payment_type.desc(), LINE_NO)) == 1
    )
    return (
        sources[PAYMENTS]
        .groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            sum_or_zero("payment_value").alias("paid"),
            F.min(LINE_NO).alias(LINE_NO),
        )
        .join(
            StarSchema(sources, order_slice).orders().filter(is_delivered()),
            "order_id",
            "left_semi",
        )
        .withColumn(
            "is_split",
            count("payment_type").over(order_window) > has_payment_type.cast("int"),
        )
        .withColumn("credited", when(is_first, F.sum("paid").over(order_window)))
        .groupBy("payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("orders"),
            count_if("is_split").alias("split_orders"),
            F.sum("paid").cast("double").alias("paid_as_type"),
            sum_or_zero("credited").cast("double").alias("credited_as_first"),
        )
    )
