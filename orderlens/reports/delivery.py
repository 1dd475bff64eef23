"""Delivery reports: delivery times, fulfilment stage durations and SLA breaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from orderlens.functions.measures import percent, rounded_percent
from orderlens.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    elapsed_seconds,
)
from orderlens.operators.percentiles import Percentile, exact_percentiles
from orderlens.operators.summaries import fill_missing_days
from orderlens.warehouse import views
from orderlens.warehouse.facts import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    REVIEWS,
    SHIPPED_AT_COL,
    has_delivery_days,
    has_purchase_time,
    is_delivered,
)
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star

# SLA threshold: the maximum percentage of delivered orders that may be late.
LATE_PCT_LIMIT = 10

STAGES = {
    "approval": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "handling": (APPROVED_AT_COL, SHIPPED_AT_COL),
    "transit": (SHIPPED_AT_COL, DELIVERED_AT_COL),
}
ABANDONED_STATUSES = ("canceled", "unavailable")


def breaches_limit(limit_pct: float) -> Column:
    """Return whether the unrounded late rate is strictly greater than ``limit_pct``."""
    return 100 * col("late_orders") > limit_pct * col("delivered_orders")


def sla_breaches(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    limit_pct: float = LATE_PCT_LIMIT,
) -> DataFrame:
    """Return the monthly late delivery rate, flagging months that breach the SLA."""
    monthly_df = views.DELIVERY_PERFORMANCE.over(
        open_star(spark, data_dir, order_slice), sort=False
    )
    is_breached = breaches_limit(limit_pct).alias("breached")
    return monthly_df.select(
        "order_month", "delivered_orders", "late_orders", "late_pct", is_breached
    )


def late_rate_by_state(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return the late delivery rate per customer state, highest first."""
    return (
        open_star(spark, data_dir, order_slice)
        .customer_orders()
        .filter(is_delivered() & has_delivery_days())
        .groupBy("state")
        .agg(
            count("*").alias("delivered_orders"),
            count_if("delivered_late").alias("late_orders"),
        )
        .withColumn("late_pct", rounded_percent("late_orders", "delivered_orders"))
        .orderBy(desc("late_pct"), "state")
    )


def estimate_buffer_trend(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return the monthly ratio of mean estimated delivery time to mean actual delivery time."""
    monthly_df = views.DELIVERY_PERFORMANCE.over(
        open_star(spark, data_dir, order_slice)
    )
    buffer_ratio = try_divide("avg_estimated_days", "avg_delivery_days")
    return monthly_df.select(
        "order_month",
        "avg_delivery_days",
        "avg_estimated_days",
        buffer_ratio.alias("buffer_ratio"),
    )


def delivery_promise_calibration(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    limit_pct: float = LATE_PCT_LIMIT,
) -> DataFrame:
    """Return each state's mean delivery estimate and the shortest estimate in days that would have met the SLA.

    Orders are pre-aggregated by whole delivery days, so the exact quantile is computed from a small histogram.
    """
    state_window = Window.partitionBy("state")
    slower_order_count = F.sum("orders").over(
        state_window.orderBy(desc("delivery_days"))
    ) - col("orders")
    return (
        open_star(spark, data_dir, order_slice)
        .customer_orders()
        .filter(is_delivered() & col("delivery_delta").isNotNull())
        .groupBy("state", "delivery_days")
        .agg(
            count("*").alias("orders"),
            count_if("delivered_late").alias("late_orders"),
            F.sum("estimated_days").alias("promised_days"),
        )
        .withColumn(
            "enough",
            100 * slower_order_count <= limit_pct * F.sum("orders").over(state_window),
        )
        .groupBy("state")
        .agg(
            F.sum("orders").alias("delivered_orders"),
            percent(F.sum("late_orders"), F.sum("orders")).alias("late_pct"),
            (F.sum("promised_days") / F.sum("orders")).alias("avg_estimated_days"),
            F.min(when(col("enough"), col("delivery_days"))).alias("needed_days"),
        )
    )


def fulfilment_funnel(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Count the orders placed, approved, shipped, delivered and reviewed for each purchase month.

    Order status only reflects the current state, so the funnel uses timestamps. An order has reached a
    step if it has a timestamp for that step or a later one, so counts never increase along the funnel.
    """
    has_delivery_time = col(DELIVERED_AT_COL).isNotNull()
    return (
        open_star(spark, data_dir, order_slice)
        .orders(REVIEWS)
        .filter(has_purchase_time())
        .groupBy("order_month")
        .agg(
            count("*").alias("placed"),
            count(coalesce(APPROVED_AT_COL, SHIPPED_AT_COL, DELIVERED_AT_COL)).alias(
                "approved"
            ),
            count(coalesce(SHIPPED_AT_COL, DELIVERED_AT_COL)).alias("shipped"),
            count_if(has_delivery_time).alias("arrived"),
            count_if(has_delivery_time & col("review_score").isNotNull()).alias(
                "reviewed"
            ),
        )
        .withColumn("arrived_pct", percent("arrived", "placed"))
    )


def fulfilment_stage_times(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return the monthly mean, exact median and exact p90 of hours spent in approval, handling and transit."""
    stage_structs = (
        struct(
            lit(name).alias("stage"), elapsed_seconds(*STAGES[name]).alias("seconds")
        )
        for name in STAGES
    )
    durations_df = (
        open_star(spark, data_dir, order_slice)
        .orders()
        .filter(is_delivered() & has_purchase_time())
        .select("order_month", inline(array(*stage_structs)))
        .filter(col("seconds") >= 0)
    )
    stage_stats_df = exact_percentiles(
        durations_df,
        ["order_month", "stage"],
        {"median": Percentile("seconds", 0.5), "p90": Percentile("seconds", 0.9)},
        also=[count("*").alias("orders"), avg("seconds").alias("avg")],
    )
    hour_cols = [
        (col(name) / SECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("avg", "median", "p90")
    ]
    return stage_stats_df.select("order_month", "stage", "orders", *hour_cols)


def approx_delivery_percentiles(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state in one pass, with a rank error of 1 / ``accuracy``."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    delivery_days = (
        elapsed_seconds(PURCHASED_AT_COL, DELIVERED_AT_COL) / SECONDS_PER_DAY
    )
    return (
        open_star(spark, data_dir, order_slice)
        .customer_orders()
        .filter(is_delivered() & has_delivery_days())
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            percentile_approx(delivery_days, list(quantiles.values()), accuracy).alias(
                "days"
            ),
        )
        .select(
            "state",
            "orders",
            *(col("days")[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return end-of-day counts of open orders per state, and how many of them are overdue.

    Each order emits a +1 delta on the day it opens or becomes overdue and a -1 delta on delivery, so
    the row count doesn't depend on how long it stays open. The backlog is the running sum of the deltas.
    """
    is_abandoned = coalesce(col("order_status").isin(*ABANDONED_STATUSES), lit(False))
    order_date = col("order_date")
    # Without a delivery timestamp, a delivered order closes on its order date and any other order stays open.
    close_date = coalesce(date_of(DELIVERED_AT_COL), when(is_delivered(), order_date))
    overdue_date = when(
        col(ESTIMATED_DELIVERY_COL).isNotNull(),
        greatest(order_date, date_add(date_of(ESTIMATED_DELIVERY_COL), 1)),
    )
    open_start, overdue_start = (
        when(close_date.isNull() | (start < close_date), start)
        for start in (order_date, overdue_date)
    )

    def build_delta(
        day: Column, orders: int = 0, opened: int = 0, overdue: int = 0
    ) -> Column:
        increments = {"orders": orders, "opened": opened, "overdue": overdue}
        return struct(
            day.alias("day"),
            *(lit(increment).alias(name) for name, increment in increments.items()),
        )

    deltas = array(
        build_delta(order_date, orders=1),
        build_delta(open_start, opened=1),
        build_delta(when(open_start.isNotNull(), close_date), opened=-1),
        build_delta(overdue_start, overdue=1),
        build_delta(when(overdue_start.isNotNull(), close_date), overdue=-1),
    )
    daily_deltas_df = (
        open_star(spark, data_dir, order_slice)
        .customer_orders()
        .filter(has_purchase_time() & ~is_abandoned)
        .select("state", inline(deltas))
        .dropna(subset="day")
        .groupBy("state", "day")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "opened", "overdue")))
    )
    cumulative_window = (
        Window.partitionBy("state")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return fill_missing_days(
        daily_deltas_df,
        "state",
        "day",
        ["opened", "overdue"],
        in_span=col("orders") > 0,
    ).select(
        "state",
        "day",
        F.sum("opened").over(cumulative_window).alias("open_orders"),
        F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
    )
