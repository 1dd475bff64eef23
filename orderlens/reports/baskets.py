"""Market basket analysis. A basket is the set of distinct products or categories in a delivered order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from orderlens.operators.baskets import Baskets
from orderlens.operators.components import connected_components, with_component_totals
from orderlens.operators.joins import join_lookup
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star


def _build_product_baskets(spark: SparkSession, data_dir: str, only: Slice) -> Baskets:
    return Baskets(
        open_star(spark, data_dir, only).items().filter(is_delivered()),
        "order_id",
        "product_id",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift (observed / expected frequency)."""
    baskets = _build_product_baskets(spark, data_dir, only)
    pairs = baskets.repeated_pairs().toDF("product_a", "product_b", "orders_together")
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            baskets.items().toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
            "inner",
        )
    lift = (
        col("orders_together")
        * float(baskets.count())
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def product_families(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Group products into connected components, where an edge is a pair bought together at least twice."""
    baskets = _build_product_baskets(spark, data_dir, only)
    components = connected_components(
        baskets.items().select("item"), "item", baskets.repeated_links()
    )
    return with_component_totals(components, count("*")).toDF(
        "product_id", "family_id", "family_size"
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    only: Slice = ALL_ORDERS,
    min_share: float = 0.001,
    min_orders: int = 3,
) -> DataFrame:
    """Return category itemsets of any size found in at least ``min_orders`` baskets and ``min_share`` of all baskets.

    Basket size is bounded by the number of categories, and FP-growth avoids enumerating each basket's subsets.
    """
    star = open_star(spark, data_dir, only)
    baskets = stage(
        star.items()
        .filter(is_delivered())
        .join(star.products(), "product_id")
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .drop("order_id")
    )
    basket_count = baskets.count()
    min_support_count = max(
        min_orders, math.ceil(Fraction(str(min_share)) * basket_count)
    )
    if min_support_count > basket_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    else:
        # MLlib uses ceil(minSupport * count). Subtract 0.5 so floating-point error cannot raise the threshold.
        itemsets = (
            FPGrowth(minSupport=(min_support_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").cast("long").alias("set_size"),
        col("freq").alias("orders"),
    )
