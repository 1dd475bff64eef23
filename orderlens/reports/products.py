"""Product reports: revenue rankings, ABC classification and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from orderlens.functions.measures import percent, sum_or_zero
from orderlens.operators.running import with_running_totals
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_SKETCH_GROUPS = 256


def _aggregate_product_sales(star: StarSchema) -> DataFrame:
    return (
        star.items()
        .filter(is_delivered() & col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias("items_sold"), sum_or_zero("price").alias("takings"))
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS, top: int = 5
) -> DataFrame:
    """Return the ``top`` products by delivered revenue in each category, with their share of category revenue.

    Category totals are aggregated separately so that the ranking is the only window function. Spark
    can then keep only each task's top N rows instead of shuffling a whole category to one task.
    """
    star = open_star(spark, data_dir, order_slice)
    product_sales_df = stage(
        _aggregate_product_sales(star).join(
            star.products().select("product_id", "category"), "product_id"
        )
    )
    rank_window = Window.partitionBy("category").orderBy(desc("takings"), "product_id")
    top_products_df = product_sales_df.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top)
    category_totals_df = product_sales_df.groupBy("category").agg(
        F.sum("takings").alias("category_takings")
    )
    return top_products_df.join(category_totals_df, "category").select(
        "category",
        col("position").cast("long"),
        "product_id",
        "items_sold",
        col("takings").cast("double").alias("revenue"),
        percent("takings", "category_takings").alias("category_revenue_pct"),
    )


def product_revenue_concentration(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenue = col("takings")
    product_sales_df = stage(
        _aggregate_product_sales(open_star(spark, data_dir, order_slice))
        .filter(revenue > 0)
        .drop("items_sold")
    )
    total_revenue = lit(product_sales_df.agg(F.sum(revenue)).first()[0])
    ranked_df = with_running_totals(
        product_sales_df,
        [revenue.desc(), "product_id"],
        {"position": lit(1), "cumulative": revenue},
    )
    class_exprs = (
        when(100 * (col("cumulative") - revenue) < limit * total_revenue, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked_df.select(
        "product_id",
        revenue.cast("double").alias("revenue"),
        "position",
        (100 * (col("cumulative").cast("double") / total_revenue.cast("double"))).alias(
            "cumulative_pct"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def approx_heavy_products(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find products with at least ``min_share`` of all items sold, using frequent-items sketches.

    The count error is at most ``tolerance / 2`` of all items, so no product below ``min_share - tolerance``
    is reported. Per-task sketches are merged in two stages so that no single task receives them all.
    """
    sold_items_df = open_star(spark, data_dir).sales().select("product_id").dropna()
    if sold_items_df.isEmpty():
        # Spark cannot combine an empty set of sketches.
        return sold_items_df.withColumns(
            dict.fromkeys(("items_sold", "all_items"), lit(0).cast("long"))
        )
    # The error bound of a frequent-items sketch is 3.5 * row count / items tracked.
    max_items_tracked = math.ceil(8 / tolerance)
    return (
        sold_items_df.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("items"),
        )
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("items").alias("all_items"),
        )
        .select(
            inline(
                expr(
                    f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))})"
                )
            ),
            "all_items",
        )
        .toDF("product_id", "items_sold", "all_items")
        .filter(col("items_sold") >= (min_share - tolerance / 2) * col("all_items"))
    )
