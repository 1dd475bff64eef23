"""Detect coordinate outliers and city name variants in the geolocation export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from orderlens.functions.geo import distance_km, is_valid_coordinate
from orderlens.functions.text import normalize_name
from orderlens.sources.catalog import Sources
from orderlens.sources.csv_exports import with_line_numbers
from orderlens.sources.schemas import LINE_NO
from orderlens.storage.scratch import stage
from orderlens.warehouse.dimensions import get_points_with_zip
from orderlens.warehouse.star import StarSchema


def geolocation_outliers(
    spark: SparkSession, data_dir: str, max_km: float = 50
) -> DataFrame:
    """Return points with out-of-range coordinates or more than ``max_km`` from their zip prefix's median position."""
    sources = Sources(spark, data_dir)
    # Stage the zip centres so Spark knows their size. If they can be broadcast, the points are not shuffled.
    zip_centres = stage(
        StarSchema(sources).placed_zips().toDF("zip_code_prefix", "zip_lat", "zip_lng")
    )
    is_valid = is_valid_coordinate("lat", "lng")
    reason = when(is_valid, "far").otherwise("out_of_range")
    return (
        get_points_with_zip(with_line_numbers(sources.rereadable("geolocation")))
        .dropna(subset=["lat", "lng"])
        .join(zip_centres, "zip_code_prefix", "left")
        .withColumn(
            "distance_km",
            when(is_valid, distance_km("lat", "lng", "zip_lat", "zip_lng")),
        )
        .filter(~is_valid | (col("distance_km") > max_km))
        .select(LINE_NO, "zip_code_prefix", reason.alias("reason"), "distance_km")
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city spellings that differ only in case, accents or padding, and select the most frequent one.

    Points are pre-aggregated by spelling and zip prefix so that normalization runs on few rows. Grouping
    sets then count by spelling and by zip prefix in one pass, and each metric uses the relevant grouping set.
    """
    city_keys = ["state", "city_key"]
    point_counts = (
        Sources(spark, data_dir)["geolocation"]
        .groupBy("geolocation_state", "geolocation_city", "geolocation_zip_code_prefix")
        .count()
        .toDF("state", "spelling", "zip", "points")
        .dropna(subset="spelling")
        .withColumn("city_key", normalize_name("spelling"))
        .filter(col("city_key") != "")
        .groupingSets(
            [[*city_keys, "spelling"], [*city_keys, "zip"]],
            *city_keys,
            "spelling",
            "zip",
        )
        .agg(F.sum("points").alias("points"))
    )
    is_spelling = col("spelling").isNotNull()
    return point_counts.groupBy(*city_keys).agg(
        F.sum(when(is_spelling, col("points"))).alias("points"),
        count("zip").alias("zips"),
        count("spelling").alias("spellings"),
        min_by("spelling", when(is_spelling, struct(-col("points"), "spelling"))).alias(
            "usual_spelling"
        ),
    )
