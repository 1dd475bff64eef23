"""Geospatial reports. Customers and sellers are located at the median coordinates of their zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from orderlens.functions.measures import sum_or_zero
from orderlens.operators.components import connected_components, with_component_totals
from orderlens.operators.joins import union_all
from orderlens.operators.running import with_running_totals
from orderlens.operators.spatial import find_nearest_sites, find_proximity_links
from orderlens.sources.catalog import Sources
from orderlens.storage.scratch import stage
from orderlens.warehouse.dimensions import get_points_with_zip
from orderlens.warehouse.star import StarSchema, open_star

ZIP_COL = "zip_code_prefix"


def _count_customers_per_zip(star: StarSchema) -> DataFrame:
    return (
        star.customers()
        .groupBy("customer_zip_code_prefix")
        .count()
        .toDF(ZIP_COL, "customers")
        .dropna()
    )


def approx_zip_centres(
    spark: SparkSession, data_dir: str, accuracy: int = 400
) -> DataFrame:
    """Estimate median coordinates per zip in one pass (rank error 1 / ``accuracy``). Requires the source exports."""
    medians = [
        percentile_approx(axis, 0.5, accuracy).alias(axis) for axis in ("lat", "lng")
    ]
    return (
        get_points_with_zip(Sources(spark, data_dir)["geolocation"])
        .groupBy(ZIP_COL)
        .agg(count("*").alias("points"), *medians)
    )


def find_nearest_geocoded_zips(
    requested_df: DataFrame, geocoded_df: DataFrame
) -> DataFrame:
    """Map each zip prefix in either input to the numerically closest geocoded prefix, as ``used_zip``.

    A running count of geocoded prefixes gives each prefix an index. Its two candidates are the geocoded
    prefixes at that index and the next, which an equi-join can find. Ties resolve to the lower prefix.
    """
    prefixes_df = (
        union_all(
            [
                requested_df.select(ZIP_COL, lit(0).alias("placed")),
                geocoded_df.select(ZIP_COL, lit(1).alias("placed")),
            ]
        )
        .groupBy(ZIP_COL)
        .agg(F.max("placed").alias("placed"))
    )
    indexed_df = with_running_totals(prefixes_df, [ZIP_COL], {"number": col("placed")})
    candidates_df = indexed_df.filter(col("placed") == 1).select(
        "number", col(ZIP_COL).alias("used_zip")
    )
    prefix_distance = F.abs(col("used_zip").cast("decimal(20,0)") - col(ZIP_COL))
    return (
        indexed_df.select(
            ZIP_COL, explode(array("number", col("number") + 1)).alias("number")
        )
        .join(candidates_df, "number")
        .groupBy(ZIP_COL)
        .agg(min_by("used_zip", struct(prefix_distance, "used_zip")).alias("used_zip"))
    )


def customer_location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode customers that have a zip prefix, imputing missing coordinates from the closest geocoded prefix."""
    star = open_star(spark, data_dir)
    geocoded_df = stage(star.placed_zips())
    nearest_zips_df = find_nearest_geocoded_zips(
        _count_customers_per_zip(star), geocoded_df
    )
    used_zip = col("used_zip")
    located_by = (
        when(used_zip.isNull(), "none")
        .when(used_zip == col(ZIP_COL), "own")
        .otherwise("neighbour")
    )
    return (
        star.customers()
        .withColumnRenamed("customer_zip_code_prefix", ZIP_COL)
        .join(
            stage(
                nearest_zips_df.join(
                    geocoded_df.withColumnRenamed(ZIP_COL, "used_zip"), "used_zip"
                )
            ),
            ZIP_COL,
            "left",
        )
        .select("customer_id", located_by.alias("located_by"), "used_zip", "lat", "lng")
    )


def nearest_seller(
    spark: SparkSession, data_dir: str, radius_km: int = 50
) -> DataFrame:
    """Find each customer zip's nearest seller at any distance, and count the sellers within ``radius_km``."""
    star = open_star(spark, data_dir)
    geocoded_df = stage(star.placed_zips())
    sellers_df = (
        star.sellers()
        .withColumnRenamed("seller_zip_code_prefix", ZIP_COL)
        .join(geocoded_df, ZIP_COL)
    )
    return find_nearest_sites(
        _count_customers_per_zip(star).join(geocoded_df, ZIP_COL),
        ZIP_COL,
        sellers_df,
        "seller_id",
        radius_km,
    ).select(
        ZIP_COL,
        "customers",
        col("nearest").alias("nearest_seller_id"),
        "distance_km",
        col("sites_in_radius").alias(f"sellers_within_{radius_km}km"),
    )


def delivery_zones(spark: SparkSession, data_dir: str, step_km: float = 5) -> DataFrame:
    """Cluster zips connected by hops of at most ``step_km`` into zones, and count each zone's customers."""
    star = open_star(spark, data_dir)
    geocoded_df = stage(star.placed_zips())
    components_df = connected_components(
        geocoded_df.select(ZIP_COL),
        ZIP_COL,
        find_proximity_links(geocoded_df, ZIP_COL, step_km),
    )
    zones_df = with_component_totals(
        components_df.join(_count_customers_per_zip(star), ZIP_COL, "left"),
        count("*").alias("zone_zips"),
        sum_or_zero("customers").alias("zone_customers"),
    )
    return zones_df.select(
        ZIP_COL, col("component").alias("zone_id"), "zone_zips", "zone_customers"
    )
