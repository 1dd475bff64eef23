"""Datasets for the operations dashboard's filters, map and heatmaps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    try_divide,
    when,
)

from orderlens.functions.measures import (
    money_sum,
    aggregate_over_all_rows,
    percent,
    rounded_percent,
    sum_or_zero,
)
from orderlens.functions.times import half_year_of, weekday_number
from orderlens.operators.joins import union_all
from orderlens.operators.summaries import aggregate_cube
from orderlens.storage import files
from orderlens.storage.scratch import resolve_output_folder
from orderlens.warehouse import views
from orderlens.warehouse.facts import (
    ITEMS,
    PAYMENTS,
    REVIEWS,
    has_purchase_time,
    is_delivered,
)
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star

MARGIN_FLAGS = {"state": "all_states", "half_year": "all_periods"}

HEATMAP_MONTHS = tuple(
    f"{month // 12}-{month % 12 + 1:02}"
    for month in range(2016 * 12 + 8, 2018 * 12 + 9)
)


def additive_measures() -> dict[str, Column]:
    """Return sum and count expressions over orders. Unlike averages and rates, these are additive across groups."""
    return {
        "orders": count("*"),
        "revenue": F.sum("revenue"),
        "spend": F.sum("total_value"),
        "delivery_days_sum": F.sum("delivery_days"),
        "delivery_days_count": count("delivery_days"),
        "score_sum": F.sum("review_score"),
        "score_count": count("review_score"),
        "late_orders": count_if("delivered_late"),
    }


def dashboard_dataset(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export additive measures for delivered orders by state and half-year as JSON, with subtotals and a grand total.

    Totals are rolled up from the base aggregates, so orders are aggregated once rather than four times.
    """
    measures = additive_measures()
    base_aggregates = (
        open_star(spark, data_dir)
        .customer_orders(ITEMS, REVIEWS)
        .filter(is_delivered())
        .groupBy("state", half_year_of("order_month").alias("half_year"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    dataset = aggregate_cube(
        base_aggregates,
        MARGIN_FLAGS,
        [sum_or_zero(name).alias(name) for name in measures],
    )
    dataset = dataset.withColumns(
        {name: col(name).cast("double") for name in ("revenue", "spend")}
    )
    path = files.child(resolve_output_folder(spark, location), "dashboard_dataset")
    dataset.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, schema=dataset.schema)


def state_cross_filter(
    spark: SparkSession, data_dir: str, states: Collection[str] = ("RJ", "MG")
) -> DataFrame:
    """Recompute the month, category, payment and status charts for the states selected on the map.

    Each fact table is filtered once. The three order-level charts are computed in one pass, with a grouping set each.
    """
    star = open_star(spark, data_dir, Slice(states=states))
    charts = {
        "order_month": views.MONTHLY_REVENUE,
        "payment_type": views.PAYMENT_METHODS,
    }
    amount = when(grouping("order_month") == 0, money_sum("revenue")).otherwise(
        money_sum("payment_value")
    )
    aggregates = (
        star.orders(ITEMS, PAYMENTS)
        .groupingSets(
            [["order_status"], *(["order_status", key] for key in charts)],
            "order_status",
            *charts,
        )
        .agg(
            coalesce(
                *(when(grouping(key) == 0, view.name) for key, view in charts.items())
            ).alias("chart"),
            count("*").alias("orders"),
            amount.alias("money"),
        )
    )
    is_funnel = isnull("chart")
    order_pct = rounded_percent(
        "orders", aggregate_over_all_rows(F.sum(when(is_funnel, col("orders"))))
    )
    order_charts = aggregates.filter(is_funnel | is_delivered()).select(
        coalesce("chart", lit(views.ORDER_FUNNEL.name)).alias("view_name"),
        when(is_funnel, col("order_status"))
        .otherwise(coalesce(*charts))
        .alias("group_key"),
        col("orders").alias("row_total"),
        when(is_funnel, order_pct).otherwise(col("money")).alias("amount"),
    )
    categories = views.TOP_CATEGORIES.over(star, sort=False)
    return order_charts.union(
        categories.select(
            lit(views.TOP_CATEGORIES.name), "category", "items_sold", "revenue"
        )
    )


def half_year_filter(
    spark: SparkSession,
    data_dir: str,
    half_years: Collection[str] = ("2017-H1", "2018-H1"),
) -> DataFrame:
    """Return delivered order counts, items sold and total value per customer state for each selected half-year."""
    star = open_star(spark, data_dir, Slice(half_years=half_years))
    period = half_year_of("order_month").alias("half_year")
    item_total = coalesce("price", lit(0)) + coalesce("freight_value", lit(0))
    orders = (
        star.orders()
        .filter(is_delivered())
        .select("customer_id", period, lit(True).alias("is_order"))
    )
    items = (
        star.items()
        .filter(is_delivered())
        .select("customer_id", period, item_total.alias("value"))
    )
    return (
        union_all([orders, items])
        .join(star.customers(), "customer_id")
        .groupBy("half_year", col("customer_state").alias("state"))
        .agg(
            count("is_order").alias("orders"),
            count("value").alias("items_sold"),
            money_sum("value").alias("total_value"),
        )
    )


def state_period_slice(
    spark: SparkSession,
    data_dir: str,
    states: Collection[str] = ("SP",),
    half_years: Collection[str] = ("2017-H2",),
) -> DataFrame:
    """Return seller performance filtered by both customer state and half-year."""
    star = open_star(spark, data_dir, Slice(states, half_years))
    return views.SELLER_PERFORMANCE.over(star, sort=False).drop("seller_city")


def state_revenue_share(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return state map metrics: share of delivered revenue, and average delivery time versus the national average."""
    state_totals = (
        open_star(spark, data_dir, only)
        .customer_orders(ITEMS)
        .filter(is_delivered())
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("takings"),
            F.sum("delivery_days").alias("days"),
            count("delivery_days").alias("timed"),
        )
    )
    return state_totals.select(
        "state",
        "orders",
        col("takings").cast("double").alias("revenue"),
        percent("takings", aggregate_over_all_rows(F.sum("takings"))).alias(
            "revenue_pct"
        ),
        try_divide("days", "timed").alias("avg_delivery_days"),
        try_divide(
            aggregate_over_all_rows(F.sum("days")),
            aggregate_over_all_rows(F.sum("timed")),
        ).alias("national_avg_delivery_days"),
    )


def state_month_heatmap(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Aggregate delivered orders and revenue by customer state and month to show regional growth over time."""
    return (
        open_star(spark, data_dir, only)
        .customer_orders(ITEMS)
        .filter(is_delivered() & has_purchase_time())
        .groupBy("state", "order_month")
        .agg(count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    )


def state_month_matrix(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] = HEATMAP_MONTHS,
    only: Slice = ALL_ORDERS,
) -> DataFrame:
    """Pivot heatmap revenue to one row per state, with a column per selected month, ``other_months`` and ``total``."""
    months, month, revenue = sorted(set(months)), col("order_month"), col("revenue")
    monthly_revenue = (
        open_star(spark, data_dir, only)
        .customer_orders(ITEMS)
        .filter(is_delivered() & has_purchase_time())
        .groupBy("state", month)
        .agg(F.sum(revenue).alias("revenue"))
    )
    return monthly_revenue.groupBy("state").agg(
        *(
            money_sum(when(month == name, revenue)).alias(f"m_{name.replace('-', '_')}")
            for name in months
        ),
        money_sum(when(~month.isin(months), revenue)).alias("other_months"),
        money_sum(revenue).alias("total"),
    )


def activity_heatmap(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Count delivered orders by purchase weekday (Monday first) and hour to show peak ordering times."""
    return (
        open_star(spark, data_dir, only)
        .orders()
        .filter(is_delivered() & has_purchase_time())
        .groupBy(
            weekday_number("order_date").alias("dow_number"), "order_dow", "order_hour"
        )
        .agg(count("*").alias("orders"))
        .orderBy("dow_number", "order_hour")
    )
