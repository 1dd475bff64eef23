"""Shipping reports: freight cost and delivery time by lane and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor

from orderlens.functions.geo import distance_km
from orderlens.functions.measures import money_mean, percent, sum_or_zero
from orderlens.operators.joins import join_lookup
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star


def shipping_lane_performance(
    spark: SparkSession, data_dir: str, order_slice: Slice = ALL_ORDERS
) -> DataFrame:
    """Return volume, freight, delivery time and late rate per lane (seller state to customer state).

    An order counts once in each lane it uses, regardless of its item count.
    """
    star = open_star(spark, data_dir, order_slice)
    shipments_df = (
        star.sales()
        .join(star.sellers(), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(count("*").alias("units"), F.sum("freight_value").alias("parcel_freight"))
    )
    return (
        shipments_df.join(star.customer_orders().filter(is_delivered()), "order_id")
        .groupBy("seller_state", col("state").alias("customer_state"))
        .agg(
            F.sum("units").alias("items_sold"),
            sum_or_zero("parcel_freight").cast("double").alias("freight"),
            count("*").alias("orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            percent(count_if("delivered_late"), count("delivery_days")).alias(
                "late_pct"
            ),
        )
    )


def with_distance(items_df: DataFrame, star: StarSchema) -> DataFrame:
    """Add the seller and customer locations and the ``distance_km`` between them (null if either lacks coordinates)."""
    geocoded_df = stage(star.placed_zips())
    for entity_type, dimension_df in (
        ("seller", star.sellers()),
        ("customer", star.customers()),
    ):
        coordinates_df = geocoded_df.toDF(
            *(f"{entity_type}_{name}" for name in geocoded_df.columns)
        )
        locations_df = dimension_df.join(
            coordinates_df, f"{entity_type}_zip_code_prefix", "left"
        )
        lookup_cols = [
            f"{entity_type}_{name}" for name in ("id", "state", "lat", "lng")
        ]
        items_df = join_lookup(
            items_df, locations_df.select(*lookup_cols), [f"{entity_type}_id"]
        )
    return items_df.withColumn(
        "distance_km",
        distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )


def shipping_distance_bands(
    spark: SparkSession,
    data_dir: str,
    order_slice: Slice = ALL_ORDERS,
    band_km: int = 250,
) -> DataFrame:
    """Return mean freight and delivery time of delivered items per distance band; unknown distances get a null band."""
    star = open_star(spark, data_dir, order_slice)
    orders_df = (
        star.orders()
        .filter(is_delivered())
        .select("order_id", "customer_id", "delivery_days")
    )
    return (
        with_distance(star.sales().join(orders_df, "order_id"), star)
        .groupBy((floor(col("distance_km") / band_km) * band_km).alias("band_km"))
        .agg(
            count("*").alias("items_sold"),
            avg("distance_km").alias("avg_distance_km"),
            money_mean("freight_value").alias("avg_freight"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
    )
