"""Individual warehouse transformation steps, exposed for debugging.

When a metric looks wrong, these show the output of a single cleaning rule, rollup, join or filter over
the full input, with the raw value next to the derived one where that helps. Each runs the same code
as the load and the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
)

from orderlens.functions import measures, text, times
from orderlens.operators.joins import union_all
from orderlens.plans import load
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ORDER_REVIEWS, ORDERS
from orderlens.storage.scratch import stage
from orderlens.warehouse import dimensions, facts, views
from orderlens.warehouse.facts import ITEMS, PAYMENTS, PURCHASED_AT_COL, REVIEWS
from orderlens.warehouse.star import StarSchema, open_star
from orderlens.warehouse.store import TABLES


def coerced_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of every timestamp field in the orders and reviews."""
    sources = Sources(spark, data_dir)
    unpivoted_dfs = (
        sources.raw(source.name).unpivot(
            col(key).alias("row_id"), source.time_columns, "column_name", "time_text"
        )
        for source, key in ((ORDERS, "order_id"), (ORDER_REVIEWS, "review_id"))
    )
    return union_all(unpivoted_dfs).withColumn("read_as", times.parse_time("time_text"))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source and in each table built from the sources."""
    sources = Sources(spark, data_dir).open_all()
    return load.count_table_rows(
        {**sources, **{name: StarSchema(sources).countable(name) for name in TABLES}}
    )


def stored_row_count(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the largest dimension and count its rows as read back from storage."""
    return load.count_table_rows(
        {"dim_customers": load.dim_customers(spark, data_dir, location)}
    )


def funnel_by_name(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str = "orderlens_trial",
) -> DataFrame:
    """Load the warehouse, publish its views to a separate database, and query the funnel view by name in SQL."""
    views.publish(load.load_all(spark, data_dir, location), database)
    return spark.sql(f"SELECT * FROM {database}.{views.ORDER_FUNNEL.name}")


def order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four order columns that are denormalized onto items."""
    return Sources(spark, data_dir)["orders"].select(*facts.ORDER_CONTEXT_COLUMNS)


def located_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all geocoded points, with columns renamed to match the geography dimension."""
    return dimensions.rename_geolocation_columns(
        Sources(spark, data_dir)["geolocation"]
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that count as delivered."""
    return (
        open_star(spark, data_dir)
        .orders()
        .filter(facts.is_delivered())
        .select(*facts.ORDER_CONTEXT_COLUMNS)
    )


def arrived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a known delivery time, regardless of status."""
    orders = open_star(spark, data_dir).orders()
    return orders.filter(facts.has_delivery_days()).select(
        "order_id", "order_status", "delivery_days"
    )


def late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delay in whole days and its late-delivery flag."""
    return (
        open_star(spark, data_dir)
        .orders()
        .select("order_id", "delivery_delta", "delivered_late")
    )


def delivery_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's actual and estimated days from purchase to delivery."""
    return (
        open_star(spark, data_dir)
        .orders()
        .select("order_id", "delivery_days", "estimated_days")
    )


def _select_calendar_column(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    return (
        open_star(spark, data_dir)
        .orders()
        .select("order_id", PURCHASED_AT_COL, column_name)
    )


def purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase timestamp and the derived date."""
    return _select_calendar_column(spark, data_dir, "order_date")


def purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase timestamp and the derived month."""
    return _select_calendar_column(spark, data_dir, "order_month")


def purchase_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase timestamp and the derived day of week."""
    return _select_calendar_column(spark, data_dir, "order_dow")


def purchase_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase timestamp and the derived hour."""
    return _select_calendar_column(spark, data_dir, "order_hour")


def item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price, freight and their sum, which is null if either is null."""
    items = open_star(spark, data_dir).items()
    return items.select(
        "order_id", "order_item_id", "price", "freight_value", "item_value"
    )


def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw category and its English translation."""
    sources = Sources(spark, data_dir)
    products = dimensions.with_translation(
        sources["products"], sources["category_translation"]
    )
    return products.select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def chosen_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name that each product's category label is derived from."""
    category_name = text.category_name(
        "product_category_name_english", "product_category_name"
    )
    return translated_products(spark, data_dir).select(
        "product_id", category_name.alias("category_name")
    )


def spaced_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category name before and after replacing underscores with spaces."""
    return chosen_category_names(spark, data_dir).withColumn(
        "spaced", text.underscores_to_spaces("category_name")
    )


def titled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw and title-cased city."""
    customers = Sources(spark, data_dir)["customers"]
    return customers.select(
        "customer_id", "customer_city", text.title_case("customer_city").alias("titled")
    )


def zip_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median latitude and longitude of each zip prefix."""
    return (
        open_star(spark, data_dir).geography().select("zip_code_prefix", "lat", "lng")
    )


def zip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first city and the first state in the export for each zip prefix, without normalization."""
    points = dimensions.get_points_with_zip(Sources(spark, data_dir)["geolocation"])
    return points.groupBy("zip_code_prefix").agg(*dimensions.first_place_names())


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items by order id, including ids with no matching order."""
    return facts.item_totals(Sources(spark, data_dir)[ITEMS])


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by order id, including ids with no matching order."""
    return facts.payment_totals(Sources(spark, data_dir)[PAYMENTS])


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average review scores by order id, including ids with no matching order."""
    return facts.review_means(Sources(spark, data_dir)[REVIEWS])


def orders_with_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its three rollups, which are null where it has no items, payments or reviews."""
    sources = Sources(spark, data_dir)
    return facts.with_rollups(sources["orders"].select("order_id"), sources)


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its order context columns, which are null if there is no matching order."""
    sources = Sources(spark, data_dir)
    return facts.with_order_context(
        sources[ITEMS].select("order_id", "order_item_id"), sources["orders"]
    )


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a matching customer, as used in reports by state."""
    return (
        open_star(spark, data_dir)
        .customer_orders()
        .select("order_id", "customer_id", "state")
    )


def _join_items_to_dimension(
    star: StarSchema, dimension: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    return (
        star.sales()
        .join(dimension, join_key)
        .select("order_id", "order_item_id", join_key, *columns)
    )


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with a matching product, as used in reports by category."""
    star = open_star(spark, data_dir)
    return _join_items_to_dimension(star, star.products(), "product_id", "category")


def items_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with a matching seller, as used in reports by seller."""
    star = open_star(spark, data_dir)
    return _join_items_to_dimension(
        star, star.sellers(), "seller_id", "seller_city", "seller_state"
    )


def orders_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose customer's zip prefix is in the geography dimension, as used in the map."""
    star = open_star(spark, data_dir)
    # Materialize the geography first: Spark can't split a skewed zip prefix while the other join side is an aggregate.
    geocoded_orders = star.customer_orders().join(
        stage(star.geography().drop("state")), "zip_code_prefix"
    )
    return geocoded_orders.select("order_id", "state", "zip_code_prefix", "lat", "lng")


def value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total value and mean value by status, including statuses the delivered-only views omit."""
    return (
        open_star(spark, data_dir)
        .orders(ITEMS)
        .groupBy("order_status")
        .agg(
            count("*").alias("orders"),
            measures.money_sum("total_value").alias("total_value"),
            measures.money_mean("total_value").alias("avg_order_value"),
        )
    )


def ranked_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the statuses by total order value, descending."""
    return value_by_status(spark, data_dir).orderBy(
        desc_nulls_last("total_value"), "order_status"
    )


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's order count and the grand total used as the denominator of its percentage."""
    statuses = views.ORDER_FUNNEL.over(open_star(spark, data_dir), sort=False)
    return statuses.select(
        "order_status",
        "orders",
        measures.aggregate_over_all_rows(F.sum("orders")).alias("all_orders"),
    )


def orders_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per seller id, regardless of status."""
    return (
        open_star(spark, data_dir)
        .sales()
        .groupBy("seller_id")
        .agg(count_distinct("order_id").alias("orders"))
    )


def late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and late orders per month, regardless of status."""
    orders_by_month = open_star(spark, data_dir).orders().groupBy("order_month")
    return orders_by_month.agg(
        count("*").alias("orders"), count_if("delivered_late").alias("late_orders")
    )


def late_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of late orders per month, regardless of status, with the same rounding as the views."""
    return late_counts(spark, data_dir).withColumn(
        "late_pct", measures.rounded_percent("late_orders", "orders")
    )


def months_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the monthly counts chronologically, with the null month last."""
    return late_counts(spark, data_dir).orderBy(asc_nulls_last("order_month"))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product categories and customer states."""
    star = open_star(spark, data_dir)
    dimension_by_column = {
        "category": star.products(),
        "customer_state": star.customers(),
    }
    return union_all(
        df.agg(lit(name).alias("column_name"), count_distinct(name).alias("labels"))
        for name, df in dimension_by_column.items()
    )


def overall_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery days and late percentage over orders with a known delivery time, regardless of status."""
    metrics = (metric.alias(name) for name, metric in load.delivery_metrics().items())
    return open_star(spark, data_dir).orders().agg(*metrics)
