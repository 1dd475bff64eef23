"""Seller performance reports. An order with multiple sellers counts once per seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, count_if, lit, try_divide

from orderlens.functions.measures import percent
from orderlens.functions.times import parse_time
from orderlens.operators.joins import join_lookup, filter_by_keys, union_all
from orderlens.operators.running import with_running_totals
from orderlens.session import run_concurrently
from orderlens.sources.catalog import Sources
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import (
    PURCHASED_AT_COL,
    REVIEWS,
    SHIPPED_AT_COL,
    has_delivery_days,
    has_purchase_time,
    is_delivered,
)
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star

# Orders with at most this many review rows skip skew handling: their reviews are replicated to each seller.
SMALL_REVIEW_COUNT = 16


def _get_seller_orders(star: StarSchema) -> DataFrame:
    return star.sales().select("order_id", "seller_id").dropna().distinct()


def seller_scorecard(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Summarise orders, cancellations, late deliveries and mean review score per seller, even those with no orders."""
    star = open_star(spark, data_dir, order_slice)
    has_valid_delivery = is_delivered() & has_delivery_days()
    count_exprs = {
        "orders": count("*"),
        "canceled_orders": count_if(col("order_status") == "canceled"),
        "delivered_orders": count_if(has_valid_delivery),
        "late_orders": count_if(has_valid_delivery & col("delivered_late")),
    }
    metrics_df = (
        _get_seller_orders(star)
        .join(star.orders(REVIEWS), "order_id")
        .groupBy("seller_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg("review_score").alias("avg_review_score"),
        )
    )
    return (
        star.sellers()
        .select("seller_id")
        .join(metrics_df, "seller_id", "left")
        .fillna(0, list(count_exprs))
    )


def seller_dispatch_compliance(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return each seller's rate of missed shipping deadlines and the related late delivery counts.

    The deadline is the earliest shipping limit among the seller's items in an order. Orders without a deadline
    or a carrier handover time are excluded. The two late counts separate seller delays from carrier delays.
    """
    star = open_star(spark, data_dir, order_slice)
    missed_deadline = col(SHIPPED_AT_COL) > col("ship_by")
    is_late = col("delivered_late")
    return (
        star.sales("shipping_limit_date")
        .groupBy("order_id", "seller_id")
        .agg(F.min(parse_time("shipping_limit_date")).alias("ship_by"))
        .join(star.orders(), "order_id")
        .dropna(subset=["seller_id", "ship_by", SHIPPED_AT_COL])
        .groupBy("seller_id")
        .agg(
            count("*").alias("dispatched_orders"),
            count_if(missed_deadline).alias("missed_limits"),
            percent(count_if(missed_deadline), count("*")).alias("missed_pct"),
            count_if(is_late & missed_deadline).alias("late_after_missing"),
            count_if(is_late & ~missed_deadline).alias("late_after_meeting"),
        )
    )


def _timeline_key(entity_type: str, id_col: str) -> Column:
    return concat(lit(f"{entity_type} "), id_col).alias("timeline")


def compute_prior_ratings(
    sales_df: DataFrame,
    purchases_df: DataFrame,
    reviews_df: DataFrame,
    skew_threshold: int = SMALL_REVIEW_COUNT,
) -> DataFrame:
    """For each sale with a purchase time, total the seller's ``reviews`` and ``points`` from strictly before it.

    Sales and reviews are unioned into one timeline per seller, with sales first on timestamp ties, so a
    running total replaces a range join to all earlier reviews. Replicating an order's reviews to all its
    sellers causes quadratic fan-out when it has many of both. If an order's review rows exceed both
    ``skew_threshold`` and a seller's sale count, that seller's sales are replicated to a per-order timeline instead.
    """
    sale_keys = ["order_id", "seller_id"]
    skewed_orders_df = (
        reviews_df.groupBy("order_id")
        .agg(count("*").alias("answers"))
        .filter(col("answers") > skew_threshold)
    )
    sale_counts_df = sales_df.groupBy("seller_id").agg(count("*").alias("sales"))
    pair_counts_df = join_lookup(
        join_lookup(sales_df, skewed_orders_df, ["order_id"], "inner"),
        sale_counts_df,
        ["seller_id"],
        "inner",
    )
    skewed_pairs_df = stage(pair_counts_df.filter("answers > sales").select(*sale_keys))
    sale_events_df = sales_df.join(purchases_df, "order_id")
    replicated_reviews_df = sales_df.join(skewed_pairs_df, sale_keys, "left_anti").join(
        reviews_df, "order_id"
    )
    replicated_sales_df = sale_events_df.join(
        skewed_pairs_df.toDF("visited", "seller_id"), "seller_id"
    )
    skewed_reviews_df = filter_by_keys(reviews_df, skewed_pairs_df, "order_id")
    event_dfs = [
        sale_events_df.select(_timeline_key("seller", "seller_id"), "time", *sale_keys),
        replicated_reviews_df.select(
            _timeline_key("seller", "seller_id"), "time", "reviews", "points"
        ),
        replicated_sales_df.select(
            _timeline_key("order", "visited"), "time", *sale_keys
        ),
        skewed_reviews_df.select(
            _timeline_key("order", "order_id"), "time", "reviews", "points"
        ),
    ]
    running_totals_df = with_running_totals(
        stage(union_all(event_dfs).fillna(0, ["reviews", "points"])),
        ["time", "reviews", *sale_keys],
        {"prior_reviews": col("reviews"), "prior_points": col("points")},
        keys=["timeline"],
    )
    agg_exprs = F.sum("prior_reviews").alias("reviews"), F.sum("prior_points").alias(
        "points"
    )
    return (
        running_totals_df.filter(col("reviews") == 0)
        .groupBy(*sale_keys)
        .agg(*agg_exprs)
    )


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's rating as of each purchase, from reviews answered before it. Requires the source exports."""
    sources = Sources(spark, data_dir)
    reviews_df = (
        sources[REVIEWS]
        .dropna(subset=["order_id", "review_score", "review_answer_timestamp"])
        .groupBy("order_id", col("review_answer_timestamp").alias("time"))
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    purchases_df = (
        sources["orders"]
        .filter(has_purchase_time())
        .select("order_id", col(PURCHASED_AT_COL).alias("time"))
    )
    sales_df, reviews_df = run_concurrently(
        spark, stage, [_get_seller_orders(StarSchema(sources)), reviews_df]
    )
    return compute_prior_ratings(sales_df, purchases_df, reviews_df).select(
        "order_id",
        "seller_id",
        col("reviews").alias("prior_reviews"),
        try_divide("points", "reviews").alias("prior_avg_score"),
    )
