"""The eight analytical views, each defined by one Spark SQL query shared by the DataFrame API and the catalog.

Views that use a dimension only for labels aggregate before joining. This avoids join skew, because
a hot key such as a best-selling product, a large seller or a dense zip is reduced to one row first.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from orderlens.warehouse.facts import ITEMS, PAYMENTS, REVIEWS
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.star import StarSchema, open_star
from orderlens.warehouse.store import Warehouse


@dataclass(frozen=True)
class View:
    """A warehouse query with ``{table}`` placeholders. ``counted`` names the column that counts its input rows."""

    name: str
    query: str
    order_by: str | None = None
    counted: str = "orders"
    rollups: tuple[str, ...] = ()

    @property
    def tables(self) -> set[str]:
        return {table for _, table, _, _ in Formatter().parse(self.query) if table}

    @property
    def sorted_query(self) -> str:
        return f"{self.query} ORDER BY {self.order_by}" if self.order_by else self.query

    def over(self, star: StarSchema, sort: bool = True) -> DataFrame:
        """Return the view's result for ``star``. Reports that use it as an intermediate result can skip the sort."""
        tables = {name: star.table(name, self.rollups) for name in self.tables}
        return next(iter(tables.values())).sparkSession.sql(
            self.sorted_query if sort else self.query, **tables
        )

    def definition(self, database: str) -> str:
        query = self.sorted_query.format(
            **{name: f"{database}.{name}" for name in self.tables}
        )
        return f"CREATE OR REPLACE VIEW {database}.{self.name} AS {query}"


MONTHLY_REVENUE = View(
    "v_monthly_revenue",
    """
    SELECT order_month,
           count(*) AS orders,
           double(sum(revenue)) AS revenue,
           double(sum(freight)) AS freight,
           double(sum(total_value)) AS total_value,
           try_divide(double(sum(total_value)), count(total_value)) AS avg_order_value,
           avg(review_score) AS avg_review_score,
           avg(delivery_days) AS avg_delivery_days
    FROM {fact_orders}
    WHERE order_status = 'delivered'
    GROUP BY ALL
    """,
    order_by="order_month NULLS LAST",
    rollups=(ITEMS, REVIEWS),
)

REVENUE_BY_STATE = View(
    "v_revenue_by_state",
    """
    SELECT customer_state AS state,
           count(*) AS orders,
           double(sum(total_value)) AS total_value,
           avg(review_score) AS avg_review_score,
           avg(delivery_days) AS avg_delivery_days
    FROM {fact_orders} JOIN {dim_customers} USING (customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
    """,
    order_by="total_value DESC NULLS LAST, state",
    rollups=(ITEMS, REVIEWS),
)

TOP_CATEGORIES = View(
    "v_top_categories",
    """
    WITH per_product AS (
        SELECT product_id, count(*) AS units, count(price) AS priced_units, sum(price) AS takings
        FROM {order_items_detail}
        WHERE order_status = 'delivered'
        GROUP BY product_id
    )
    SELECT category,
           sum(units) AS items_sold,
           double(sum(takings)) AS revenue,
           try_divide(double(sum(takings)), sum(priced_units)) AS avg_price
    FROM per_product JOIN {dim_products} USING (product_id)
    GROUP BY category
    """,
    order_by="revenue DESC NULLS LAST, category",
    counted="items_sold",
)

SELLER_PERFORMANCE = View(
    "v_seller_performance",
    """
    WITH per_sale AS (
        SELECT seller_id, order_id, count(price) AS priced_units, sum(price) AS takings
        FROM {order_items_detail}
        WHERE order_status = 'delivered'
        GROUP BY seller_id, order_id
    ), per_seller AS (
        SELECT seller_id, count(order_id) AS orders, sum(priced_units) AS priced_units, double(sum(takings)) AS revenue
        FROM per_sale
        GROUP BY seller_id
    )
    SELECT seller_id, seller_city, seller_state, orders, revenue, try_divide(revenue, priced_units) AS avg_item_price
    FROM per_seller JOIN {dim_sellers} USING (seller_id)
    """,
    order_by="revenue DESC NULLS LAST, seller_id",
)

DELIVERY_PERFORMANCE = View(
    "v_delivery_performance",
    """
    SELECT order_month,
           count(*) AS delivered_orders,
           avg(delivery_days) AS avg_delivery_days,
           avg(estimated_days) AS avg_estimated_days,
           avg(delivery_delta) AS avg_delta,
           count_if(delivered_late) AS late_orders,
           round(100D * count_if(delivered_late) / count(*), 1) AS late_pct
    FROM {fact_orders}
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
    GROUP BY ALL
    """,
    order_by="order_month NULLS LAST",
    counted="delivered_orders",
)

PAYMENT_METHODS = View(
    "v_payment_methods",
    """
    SELECT payment_type,
           count(*) AS orders,
           double(sum(payment_value)) AS total_paid,
           avg(payment_installments) AS avg_installments
    FROM {fact_orders}
    WHERE order_status = 'delivered'
    GROUP BY ALL
    """,
    order_by="total_paid DESC NULLS LAST, payment_type",
    rollups=(PAYMENTS,),
)

ORDER_FUNNEL = View(
    "v_order_funnel",
    """
    WITH per_status AS (
        SELECT order_status, count(*) AS orders FROM {fact_orders} GROUP BY order_status
    )
    SELECT order_status, orders, round(100D * orders / sum(orders) OVER (), 1) AS pct
    FROM per_status
    """,
    order_by="orders DESC, order_status",
)

CUSTOMER_GEO = View(
    "v_customer_geo",
    """
    WITH per_zip AS (
        SELECT customer_state AS state, customer_zip_code_prefix AS zip_code_prefix,
               count(*) AS zip_orders, sum(total_value) AS zip_value
        FROM {fact_orders} JOIN {dim_customers} USING (customer_id)
        WHERE order_status = 'delivered'
        GROUP BY ALL
    )
    SELECT per_zip.state, lat, lng, sum(zip_orders) AS orders, double(sum(zip_value)) AS total_value
    FROM per_zip JOIN {dim_geography} USING (zip_code_prefix)
    GROUP BY ALL
    """,
    rollups=(ITEMS,),
)

VIEWS = (
    MONTHLY_REVENUE,
    REVENUE_BY_STATE,
    TOP_CATEGORIES,
    SELLER_PERFORMANCE,
    DELIVERY_PERFORMANCE,
    PAYMENT_METHODS,
    ORDER_FUNNEL,
    CUSTOMER_GEO,
)


def publish(warehouse: Warehouse, database: str) -> None:
    """Create the views in a catalog database. They aren't materialized, so they reflect every reload and merge."""
    warehouse.register(database)
    for view in VIEWS:
        warehouse.spark.sql(view.definition(database))


def v_monthly_revenue(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return revenue, freight, order value, review score and delivery time of delivered orders by month."""
    return MONTHLY_REVENUE.over(open_star(spark, data_dir, only))


def v_revenue_by_state(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return value, review score and delivery time of delivered orders by customer state, highest value first."""
    return REVENUE_BY_STATE.over(open_star(spark, data_dir, only))


def v_top_categories(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return delivered item count, revenue and mean price by product category, highest revenue first."""
    return TOP_CATEGORIES.over(open_star(spark, data_dir, only))


def v_seller_performance(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return delivered order count, revenue and mean item price by seller, highest revenue first."""
    return SELLER_PERFORMANCE.over(open_star(spark, data_dir, only))


def v_delivery_performance(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return actual versus estimated delivery time and the percentage of late orders by month."""
    return DELIVERY_PERFORMANCE.over(open_star(spark, data_dir, only))


def v_payment_methods(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return delivered order count, amount paid and mean installments by each order's first payment type."""
    return PAYMENT_METHODS.over(open_star(spark, data_dir, only))


def v_order_funnel(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return the count and percentage of orders by status, using the raw status values from the source."""
    return ORDER_FUNNEL.over(open_star(spark, data_dir, only))


def v_customer_geo(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> DataFrame:
    """Return delivered order count and value by customer state and coordinates, for heatmaps."""
    return CUSTOMER_GEO.over(open_star(spark, data_dir, only))
