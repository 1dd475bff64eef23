"""Build the two fact tables. Items, payments and reviews are rolled up before joining to orders to avoid fan-out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, isnotnull

from orderlens.functions.measures import MONEY, first_non_null
from orderlens.functions.times import (
    date_of,
    elapsed_days,
    hour_of,
    month_of,
    weekday_name,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.schemas import LINE_NO

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

ORDER_CONTEXT_COLUMNS = ("order_id", "customer_id", PURCHASED_AT_COL, "order_status")

ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"

# Payment and review columns aggregated by the rollups.
MEASURE_COLUMNS = {
    PAYMENTS: ("payment_type", "payment_installments", "payment_value"),
    REVIEWS: ("review_score",),
}

# Source columns each rollup reads, in addition to order_id.
ROLLUP_INPUTS = {
    ITEMS: ("order_item_id", "price", "freight_value"),
    PAYMENTS: (LINE_NO, *MEASURE_COLUMNS[PAYMENTS]),
    REVIEWS: MEASURE_COLUMNS[REVIEWS],
}

# Columns each child source adds to the order fact.
ROLLUP_OUTPUTS = {
    ITEMS: ("total_items", "revenue", "freight", "total_value"),
    **MEASURE_COLUMNS,
}

# Columns derived from the order's timestamps.
TIME_DERIVED_COLUMNS = (
    *("delivery_days", "estimated_days", "delivery_delta", "delivered_late"),
    *("order_date", "order_month", "order_dow", "order_hour"),
)

# Review scores range from 1 to 5; scores at or below this threshold count as bad reviews.
LOW_SCORE = 2


def _group_by_order(df: DataFrame) -> GroupedData:
    return df.filter("order_id IS NOT NULL").groupBy("order_id")


def _sum_amounts(alias: str, *amount_cols: str) -> Column:
    """Return the combined sum of ``amount_cols``. An all-null column contributes 0."""
    sum_expr = " + ".join(f"coalesce(sum({column}), 0)" for column in amount_cols)
    return expr(f"CAST({sum_expr} AS {MONEY}) AS {alias}")


def item_totals(items: DataFrame) -> DataFrame:
    """Return the highest item number, total price, total freight and their combined value per order."""
    return _group_by_order(items).agg(
        F.max("order_item_id").alias("total_items"),
        _sum_amounts("revenue", "price"),
        _sum_amounts("freight", "freight_value"),
        _sum_amounts("total_value", "price", "freight_value"),
    )


def payment_totals(payments: DataFrame, *also: Column) -> DataFrame:
    """Return each order's total paid, maximum installments and first non-null payment type in source order."""
    return _group_by_order(payments).agg(
        *also,
        _sum_amounts("payment_value", "payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        first_non_null("payment_type", LINE_NO),
    )


def review_means(reviews: DataFrame) -> DataFrame:
    """Return the mean review score per order."""
    return _group_by_order(reviews).agg(avg("review_score").alias("review_score"))


ROLLUPS = {ITEMS: item_totals, PAYMENTS: payment_totals, REVIEWS: review_means}


def with_rollups(
    orders: DataFrame, child_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join each child source's rollup to the orders. Orders without matching rows get nulls."""
    for name, rollup in ROLLUPS.items():
        if name in child_sources:
            orders = orders.join(rollup(child_sources[name]), "order_id", "left")
    return orders


def with_delivery_durations(orders: DataFrame) -> DataFrame:
    """Add the actual and estimated days from purchase to delivery, their difference and the late flag.

    The late flag compares durations in whole days rather than timestamps, and is false if either is null.
    """
    durations = {
        "delivery_days": elapsed_days(PURCHASED_AT_COL, DELIVERED_AT_COL),
        "estimated_days": elapsed_days(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL),
    }
    return orders.withColumns(durations).selectExpr(
        "*",
        "delivery_days - estimated_days AS delivery_delta",
        "coalesce(delivery_days > estimated_days, false) AS delivered_late",
    )


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add the date, month, weekday and hour of purchase."""
    extractors = {
        "order_date": date_of,
        "order_month": month_of,
        "order_dow": weekday_name,
        "order_hour": hour_of,
    }
    return orders.withColumns(
        {name: extract(PURCHASED_AT_COL) for name, extract in extractors.items()}
    )


def build_order_fact(
    orders: DataFrame, child_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per order with its source columns, child rollups, delivery durations and calendar columns."""
    return with_calendar(with_delivery_durations(with_rollups(orders, child_sources)))


def with_order_context(
    items: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the order's customer, purchase time and status to each item. In a left join, unmatched items get nulls."""
    return join_lookup(items, orders.select(*ORDER_CONTEXT_COLUMNS), ["order_id"], how)


def build_item_fact(
    items: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Return one row per order item, denormalized so that product and seller reports don't need to join orders."""
    item_value = expr(f"CAST(price + freight_value AS {MONEY})")
    return with_order_context(items, orders, how).withColumns(
        {"order_month": month_of(PURCHASED_AT_COL), "item_value": item_value}
    )


def is_delivered() -> Column:
    """Match delivered orders, the only ones that count toward revenue. Sensitive to case and whitespace."""
    return expr("order_status = 'delivered'")


def has_delivery_days() -> Column:
    return isnotnull("delivery_days")


def has_purchase_time() -> Column:
    return isnotnull(PURCHASED_AT_COL)
