"""Reports relating review scores to delivery time. An order's score is the mean of its reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from orderlens.warehouse.facts import REVIEWS, has_delivery_days, is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star


def review_vs_delivery_speed(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    cutoff_days: float = 10,
) -> DataFrame:
    """Return the mean review score and mean delivery time per state, flagging times under ``cutoff_days``."""
    return (
        open_star(spark, data_dir, order_slice)
        .customer_orders(REVIEWS)
        .filter(is_delivered())
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg("review_score").alias("avg_review_score"),
        )
        .withColumn("under_cutoff", col("avg_delivery_days") < cutoff_days)
    )


def review_delay_regression(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Regress review score on delivery days per state, returning the least-squares fit and the correlation."""
    days_col = "delivery_days"
    score_col = "review_score"

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    # The built-in corr raises an error for a constant column when ANSI mode is on.
    correlation = try_divide(
        covar_pop(score_col, days_col), stddev_pop(score_col) * stddev_pop(days_col)
    )
    return (
        open_star(spark, data_dir, order_slice)
        .customer_orders(REVIEWS)
        .filter(is_delivered() & has_delivery_days() & col(score_col).isNotNull())
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            when(has_variance(days_col), regr_slope(score_col, days_col)).alias(
                "slope"
            ),
            when(has_variance(days_col), regr_intercept(score_col, days_col)).alias(
                "intercept"
            ),
            when(has_variance(days_col) & has_variance(score_col), correlation).alias(
                "correlation"
            ),
        )
    )
