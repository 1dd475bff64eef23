"""Reconcile view totals by accounting for the fact rows each view filters out or silently drops in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from orderlens.functions.measures import MONEY, sum_or_zero
from orderlens.operators.joins import union_all
from orderlens.warehouse import views
from orderlens.warehouse.facts import ITEMS, is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star

# Exclusion reasons per view. Each excluded fact row is attributed to the first reason that applies.
ORDER_VIEWS = {
    views.MONTHLY_REVENUE: ("not_delivered",),
    views.REVENUE_BY_STATE: ("not_delivered", "unknown_customer"),
    views.DELIVERY_PERFORMANCE: ("not_delivered", "no_delivery_days"),
    views.PAYMENT_METHODS: ("not_delivered",),
    views.ORDER_FUNNEL: (),
    views.CUSTOMER_GEO: ("not_delivered", "unknown_customer", "unknown_zip"),
}
ITEM_VIEWS = {
    views.TOP_CATEGORIES: ("unknown_order", "not_delivered", "unknown_product"),
    views.SELLER_PERFORMANCE: ("unknown_order", "not_delivered", "unknown_seller"),
}


def _join_and_flag_unmatched(
    df: DataFrame, dimension: DataFrame, flag_col: str
) -> DataFrame:
    """Left join ``dimension`` on its first column and add ``flag_col``, which is true for unmatched rows."""
    joined = df.join(
        dimension.withColumn(flag_col, lit(False)), dimension.columns[0], "left"
    )
    return joined.withColumn(flag_col, coalesce(flag_col, lit(True)))


def _orders_with_exclusion_flags(star: StarSchema) -> DataFrame:
    customers = star.customers().selectExpr(
        "customer_id", "customer_zip_code_prefix AS zip_code_prefix"
    )
    orders = _join_and_flag_unmatched(star.orders(ITEMS), customers, "unknown_customer")
    orders = _join_and_flag_unmatched(
        orders, star.countable("dim_geography").select("zip_code_prefix"), "unknown_zip"
    )
    return orders.withColumn("no_delivery_days", isnull("delivery_days"))


def _items_with_exclusion_flags(star: StarSchema) -> DataFrame:
    items = star.items().selectExpr(
        "order_id", "product_id", "seller_id", "order_status", "price AS revenue"
    )
    for name, dimension in {
        "order": star.orders(),
        "product": star.products(),
        "seller": star.sellers(),
    }.items():
        items = _join_and_flag_unmatched(
            items, dimension.select(f"{name}_id"), f"unknown_{name}"
        )
    return items


def _summarize_view_outcomes(
    fact: DataFrame, reasons_by_view: dict[views.View, tuple[str, ...]]
) -> DataFrame:
    """Aggregate the fact table once by exclusion flags, then explode the small result into an outcome per view."""
    outcomes = (
        struct(
            lit(view.name),
            coalesce(
                *(when(col(reason), reason) for reason in reasons), lit("included")
            ),
        )
        for view, reasons in reasons_by_view.items()
    )
    return (
        fact.withColumn("not_delivered", ~is_delivered().eqNullSafe(True))
        .groupBy(*sorted(set().union(*reasons_by_view.values())))
        .agg(count("*").alias("fact_rows"), F.sum("revenue").alias("revenue"))
        .select(
            inline(array(*outcomes)).alias("view_name", "outcome"),
            "fact_rows",
            "revenue",
        )
    )


def view_reconciliation(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return the fact row counts and revenue that each view includes or excludes, by exclusion reason.

    Each view's outcomes sum to its fact table's totals. A null foreign key counts as unknown, while a
    zip prefix without coordinates counts as known.
    """
    star = open_star(spark, data_dir, only)
    summaries = (
        _summarize_view_outcomes(_orders_with_exclusion_flags(star), ORDER_VIEWS),
        _summarize_view_outcomes(_items_with_exclusion_flags(star), ITEM_VIEWS),
    )
    totals = F.sum("fact_rows").alias("fact_rows"), sum_or_zero("revenue").cast(
        MONEY
    ).alias("revenue")
    return union_all(summaries).groupBy("view_name", "outcome").agg(*totals)
