"""Clustering jobs for distribution hub placement and buyer segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orderlens.operators.clustering import find_centres, nearest_centre
from orderlens.reports.buyers import BUYER_KEY, build_buyer_profiles
from orderlens.reports.geography import ZIP_COL
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import is_delivered
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import open_star


def hub_placement(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS, hubs: int = 8
) -> DataFrame:
    """Place ``hubs`` by clustering delivered order destinations, and assign each zip prefix to its nearest hub.

    Orders are pre-aggregated to per-zip counts used as weights, so clustering never processes individual orders.
    """
    star = open_star(spark, data_dir, only)
    demand = (
        star.customer_orders()
        .filter(is_delivered())
        .groupBy(ZIP_COL)
        .agg(count("*").alias("orders"))
    )
    zips = stage(demand.join(star.placed_zips(), ZIP_COL))
    centroids = find_centres(zips, ZIP_COL, ["lat", "lng"], hubs, weight="orders")

    def get_hub_coordinate(axis: int) -> Column:
        hub_coordinates = array(*(lit(centroid[axis]) for centroid in centroids)).cast(
            "array<double>"
        )
        return get(hub_coordinates, col("hub").cast("int") - 1)

    assignments = zips.select(
        ZIP_COL, "orders", nearest_centre(["lat", "lng"], centroids).alias("hub")
    )
    return assignments.withColumns(
        {"hub_lat": get_hub_coordinate(0), "hub_lng": get_hub_coordinate(1)}
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS, segments: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM), log-transformed and standardized for equal weight."""
    buyers = build_buyer_profiles(open_star(spark, data_dir, only)).withColumn(
        "spend", col("spend").cast("double")
    )
    features = {
        f"log_{name}": log1p(greatest(name, lit(0)))
        for name in ("recency_days", "orders", "spend")
    }
    moments = (
        struct(F.round(avg(feature), 7), F.round(stddev_pop(feature), 7))
        for feature in features.values()
    )
    standardized = {
        name: (feature - mean) / stddev if stddev else lit(0.0)
        for (name, feature), (mean, stddev) in zip(
            features.items(), buyers.agg(*moments).first()
        )
    }
    points = buyers.withColumns(standardized)
    centroids = find_centres(points, BUYER_KEY, list(features), segments)
    return points.select(
        *buyers.columns, nearest_centre(list(features), centroids).alias("segment")
    )
