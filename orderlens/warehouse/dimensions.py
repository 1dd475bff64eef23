"""Build the four dimension tables from typed sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from orderlens.functions.measures import first_non_null
from orderlens.functions.text import category_label, title_case
from orderlens.operators.joins import join_lookup
from orderlens.operators.percentiles import Percentile, exact_percentiles
from orderlens.sources.schemas import CUSTOMERS, LINE_NO, SELLERS

PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name to each product, or null if there is no translation."""
    english_names = translation.select(
        "product_category_name", "product_category_name_english"
    )
    return join_lookup(products, english_names, ["product_category_name"])


def build_product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product with its size columns and a readable, non-null category label."""
    category = category_label("product_category_name_english", "product_category_name")
    return with_translation(products, translation).select(
        "product_id", category.alias("category"), *PRODUCT_SIZE_COLUMNS
    )


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer id, with the city in title case. A repeat customer has multiple ids."""
    return customers.select(*CUSTOMERS.required).withColumn(
        "customer_city", title_case("customer_city")
    )


def build_seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, with the city in title case."""
    return sellers.select(*SELLERS.required).withColumn(
        "seller_city", title_case("seller_city")
    )


def rename_geolocation_columns(geolocation: DataFrame) -> DataFrame:
    """Strip the ``geolocation_`` prefix so that column names match the geography dimension."""
    return geolocation.withColumnsRenamed(
        {name: name.removeprefix("geolocation_") for name in geolocation.columns}
    )


def get_points_with_zip(geolocation: DataFrame) -> DataFrame:
    """Apply :func:`rename_geolocation_columns` and drop points with a null zip prefix."""
    return rename_geolocation_columns(geolocation).filter(
        col("zip_code_prefix").isNotNull()
    )


def first_place_names() -> list[Column]:
    """Return aggregates for a zip's first non-null city and state in source order, possibly from different rows."""
    return [first_non_null(name, LINE_NO) for name in ("city", "state")]


def build_geography_dimension(
    geolocation: DataFrame, max_points: float = math.inf
) -> DataFrame:
    """Return one row per zip prefix with its exact median coordinates and first non-null city and state.

    Unlike the mean, the median is robust to outliers. Cities are title-cased after aggregation,
    once per zip rather than once per point.
    """
    zips = exact_percentiles(
        get_points_with_zip(geolocation),
        ["zip_code_prefix"],
        {"lat": Percentile("lat", 0.5), "lng": Percentile("lng", 0.5)},
        also=first_place_names(),
        most_rows=max_points,
    )
    return zips.withColumn("city", title_case("city"))
