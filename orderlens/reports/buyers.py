"""Buyer analytics. Customer IDs are issued per order, so buyers are identified by ``customer_unique_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    first,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)

from orderlens.functions.measures import percent, sum_or_zero
from orderlens.functions.times import elapsed_days, half_year_of, month_index
from orderlens.operators.running import with_running_totals
from orderlens.operators.summaries import aggregate_cube
from orderlens.reports.dashboard import MARGIN_FLAGS
from orderlens.storage.scratch import resolve_output_folder, stage
from orderlens.storage.table import StoredTable
from orderlens.warehouse.facts import (
    DELIVERED_AT_COL,
    ITEMS,
    PURCHASED_AT_COL,
    has_purchase_time,
    is_delivered,
)
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star

BUYER_KEY = "customer_unique_id"
SCORE_LEVELS = 5

# 2 ** 14 registers give a standard error below 1% in at most 16 KiB per sketch.
SKETCH_BITS = 14


def get_buyer_orders(star: StarSchema, *rollups: str) -> DataFrame:
    """Return delivered orders with a purchase timestamp and a known buyer."""
    return star.customer_orders(*rollups).filter(
        is_delivered() & has_purchase_time() & col(BUYER_KEY).isNotNull()
    )


def buyer_cohort_retention(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Compute monthly retention and spend for buyer cohorts defined by first-purchase month.

    Orders are pre-aggregated by buyer and month, so even high-volume buyers contribute one row per month.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        get_buyer_orders(open_star(spark, data_dir, only), ITEMS)
        .groupBy(BUYER_KEY, "order_month")
        .agg(F.sum("total_value").alias("spend"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(BUYER_KEY))
        )
        .groupBy(
            "cohort_month",
            (month_index("order_month") - month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_buyers"),
            sum_or_zero("spend").cast("double").alias("total_value"),
        )
        .withColumn("cohort_buyers", first("active_buyers").over(cohort_window))
        .withColumn("retention_pct", percent("active_buyers", "cohort_buyers"))
        .select(
            "cohort_month",
            "months_since",
            "active_buyers",
            "cohort_buyers",
            "retention_pct",
            "total_value",
        )
    )


def return_after_late_delivery(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Compare repeat purchase rates within each monthly cohort by whether the buyer's first order was late.

    Only purchases made after the first order arrived count, since the buyer knew the delivery outcome by then.
    """
    first_order = F.min(
        struct(
            PURCHASED_AT_COL,
            "order_id",
            "order_month",
            "delivered_late",
            DELIVERED_AT_COL,
        )
    )
    repeat_buyer_count = count_if(
        col("last_purchase")
        > greatest(f"first.{DELIVERED_AT_COL}", f"first.{PURCHASED_AT_COL}")
    )
    return (
        get_buyer_orders(open_star(spark, data_dir, only))
        .groupBy(BUYER_KEY)
        .agg(first_order.alias("first"), F.max(PURCHASED_AT_COL).alias("last_purchase"))
        .filter(col(f"first.{DELIVERED_AT_COL}").isNotNull())
        .groupBy(
            col("first.order_month").alias("cohort_month"),
            col("first.delivered_late").alias("first_was_late"),
        )
        .agg(count("*").alias("buyers"), repeat_buyer_count.alias("returned_buyers"))
        .withColumn("return_pct", percent("returned_buyers", "buyers"))
    )


def build_buyer_profiles(star: StarSchema) -> DataFrame:
    """Return each buyer's ``recency_days``, ``orders`` and exact ``spend``.

    Recency is measured relative to the latest purchase across all buyers.
    """
    buyers = stage(
        get_buyer_orders(star, ITEMS)
        .groupBy(BUYER_KEY)
        .agg(
            F.max(PURCHASED_AT_COL).alias("last"),
            count("*").alias("orders"),
            sum_or_zero("total_value").alias("spend"),
        )
    )
    latest_purchase = lit(buyers.agg(F.max("last").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    recency = elapsed_days("last", "latest").alias("recency_days")
    return buyers.withColumn("latest", latest_purchase).select(
        BUYER_KEY, recency, "orders", "spend"
    )


def buyer_rfm(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share of buyers ranked lower.

    Ties get the same score, so only distinct values are ranked. The minimum value for each score becomes
    a threshold, and these thresholds (at most 15) are applied to all buyers without another shuffle.
    """
    buyers = build_buyer_profiles(open_star(spark, data_dir, only))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    value_counts = (
        buyers.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("buyers"))
    )
    lower_ranked_count = col("up_to") - col("buyers")
    thresholds = (
        with_running_totals(
            value_counts, ["merit"], {"up_to": col("buyers")}, keys=["score"]
        )
        .groupBy(
            "score",
            (1 + floor(SCORE_LEVELS * lower_ranked_count / buyers.count())).alias(
                "level"
            ),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        qualifying_levels = [
            when(metrics[name] >= row.lowest, row.level)
            for row in thresholds
            if row.score == name
        ]
        return array_max(array(lit(1), *qualifying_levels)).cast("long").alias(name)

    return buyers.select(
        BUYER_KEY,
        "recency_days",
        "orders",
        col("spend").cast("double"),
        *map(build_score_column, metrics),
    )


def buyer_sketches(star: StarSchema) -> DataFrame:
    """Return the order count and a HyperLogLog ``sketch`` of buyers per state and half-year."""
    return (
        get_buyer_orders(star)
        .groupBy("state", half_year_of("order_month").alias("half_year"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(BUYER_KEY, SKETCH_BITS).alias("sketch"),
        )
    )


def merged_buyer_counts() -> list[Column]:
    """Return aggregates that sum orders and estimate distinct buyers. A buyer in multiple sketches counts once."""
    return [
        sum_or_zero("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    ]


def approx_unique_buyers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a compact buyer sketch per state and half-year, and derive all totals from the stored sketches.

    Distinct counts are not additive, but sketches can be merged, so dashboard slices need not rescan the orders.
    """
    sketches = StoredTable(
        spark, resolve_output_folder(spark, location), "buyer_sketches"
    )
    sketches.replace(buyer_sketches(open_star(spark, data_dir)))
    return aggregate_cube(sketches.read(), MARGIN_FLAGS, merged_buyer_counts())
