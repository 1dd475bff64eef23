"""Revenue trend reports. Revenue is the item price of delivered orders, excluding freight.

Window functions here run on aggregates with at most one row per state and day, never on order-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    format_string,
    lit,
    quarter,
    when,
    year,
)

from orderlens.functions.measures import (
    aggregate_over_all_rows,
    percent,
    rounded_percent,
    sum_or_zero,
)
from orderlens.operators.summaries import fill_missing_days
from orderlens.warehouse.facts import ITEMS, has_purchase_time, is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star


def peak_revenue_month(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return monthly revenue and late rate, flagging the peak revenue month to show its impact on delivery."""
    return (
        open_star(spark, data_dir, order_slice)
        .orders(ITEMS)
        .filter(is_delivered() & has_purchase_time())
        .groupBy("order_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            rounded_percent(count_if("delivered_late"), count("delivery_days")).alias(
                "late_pct"
            ),
        )
        .withColumn(
            "is_peak",
            coalesce(
                col("revenue") == aggregate_over_all_rows(F.max("revenue")), lit(False)
            ),
        )
        .withColumn("revenue", col("revenue").cast("double"))
    )


def quarterly_state_growth(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Rank states in each quarter by quarter-over-quarter revenue growth (null if the previous quarter is missing)."""
    quarterly_df = (
        open_star(spark, data_dir, order_slice)
        .customer_orders(ITEMS)
        .filter(is_delivered() & has_purchase_time())
        .groupBy(
            "state",
            year("order_date").alias("year"),
            quarter("order_date").alias("number"),
        )
        .agg(F.sum("revenue").alias("takings"))
    )
    previous_quarter_window = (
        Window.partitionBy("state")
        .orderBy(col("year") * 4 + col("number"))
        .rangeBetween(-1, -1)
    )
    # Whole cents are exactly representable as doubles, so equal growth rates compare equal and share a rank.
    growth_pct = percent((col("takings") - col("before")) * 100, col("before") * 100)
    rank = F.rank().over(
        Window.partitionBy("year", "number").orderBy(desc_nulls_last("growth_pct"))
    )
    return (
        quarterly_df.withColumn(
            "before", F.max("takings").over(previous_quarter_window)
        )
        .withColumn("growth_pct", growth_pct)
        .select(
            "state",
            format_string("%04d-Q%d", "year", "number").alias("quarter"),
            col("takings").cast("double").alias("revenue"),
            col("before").cast("double").alias("previous_revenue"),
            "growth_pct",
            when(col("growth_pct").isNotNull(), rank).cast("long").alias("growth_rank"),
        )
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return gap-filled daily revenue per state with a trailing seven-day average and a running total."""
    daily_df = (
        open_star(spark, data_dir, order_slice)
        .customer_orders(ITEMS)
        .filter(is_delivered() & has_purchase_time())
        .groupBy("state", "order_date")
        .agg(count("*").alias("orders"), sum_or_zero("revenue").alias("takings"))
    )
    state_window = Window.partitionBy("state").orderBy("order_date")
    rolling_7d_window = state_window.rowsBetween(-6, 0)
    cumulative_window = state_window.rowsBetween(Window.unboundedPreceding, 0)
    return fill_missing_days(
        daily_df, "state", "order_date", ["orders", "takings"]
    ).select(
        "state",
        "order_date",
        "orders",
        col("takings").cast("double").alias("revenue"),
        (
            F.sum("takings").over(rolling_7d_window).cast("double")
            / count("*").over(rolling_7d_window)
        ).alias("revenue_7d_avg"),
        F.sum("takings")
        .over(cumulative_window)
        .cast("double")
        .alias("running_revenue"),
    )
