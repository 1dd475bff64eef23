"""The star schema interface for reports, backed by a stored warehouse or derived from the sources on the fly."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.geo import is_valid_coordinate
from orderlens.operators.percentiles import MAX_VALUES_PER_TASK
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ORDER_ITEMS
from orderlens.warehouse import dimensions, facts
from orderlens.warehouse.slices import ALL_ORDERS, Slice
from orderlens.warehouse.store import FACTS, TABLES, Warehouse


def build_table(
    sources: Sources, name: str, rollups: Collection[str] = facts.ROLLUPS
) -> DataFrame:
    """Build one warehouse table from typed sources. The order fact includes only the named ``rollups``."""
    match name:
        case "dim_products":
            return dimensions.build_product_dimension(
                sources["products"], sources["category_translation"]
            )
        case "dim_customers":
            return dimensions.build_customer_dimension(sources["customers"])
        case "dim_sellers":
            return dimensions.build_seller_dimension(sources["sellers"])
        case "dim_geography":
            max_rows = sources.most_rows("geolocation")
            points = (
                sources["geolocation"]
                if max_rows <= MAX_VALUES_PER_TASK
                else sources.rereadable("geolocation")
            )
            return dimensions.build_geography_dimension(points, max_rows)
        case "fact_orders":
            return facts.build_order_fact(
                sources["orders"], {child: sources[child] for child in rollups}
            )
        case "order_items_detail":
            return facts.build_item_fact(sources[facts.ITEMS], sources["orders"])
    raise KeyError(f"Unknown table {name!r}; choose from {', '.join(TABLES)}")


class StarSchema:
    """The six tables, read from a warehouse or built from sources, with both fact tables filtered by ``only``."""

    def __init__(self, origin: Warehouse | Sources, only: Slice = ALL_ORDERS) -> None:
        self.origin = origin
        self.only = only

    def table(self, name: str, rollups: Collection[str] = facts.ROLLUPS) -> DataFrame:
        df = self._whole(name, rollups)
        if name not in FACTS:
            return df
        df = self.only.of_periods(df)
        if self.only.states is None:
            return df
        customer_ids = self.only.of_states(self.customers()).select("customer_id")
        return df.join(customer_ids, "customer_id", "left_semi")

    def countable(self, name: str) -> DataFrame:
        """Return a DataFrame with the table's row count, skipping rollups and medians that a count doesn't need."""
        if name == "dim_geography" and not isinstance(self.origin, Warehouse):
            return (
                dimensions.get_points_with_zip(self.origin["geolocation"])
                .select("zip_code_prefix")
                .distinct()
            )
        return self.table(name, rollups=())

    def products(self) -> DataFrame:
        return self.table("dim_products")

    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    def sellers(self) -> DataFrame:
        return self.table("dim_sellers")

    def geography(self) -> DataFrame:
        return self.table("dim_geography")

    def items(self) -> DataFrame:
        return self.table("order_items_detail")

    def sales(self, *extra_cols: str) -> DataFrame:
        """Return unfiltered items with their source columns, for jobs that join orders themselves or need none."""
        is_stored = isinstance(self.origin, Warehouse)
        items = (
            self._whole("order_items_detail", ())
            if is_stored
            else self.origin[facts.ITEMS]
        )
        return items.select(*ORDER_ITEMS.required, *extra_cols)

    def orders(self, *rollups: str) -> DataFrame:
        """Return the order fact with at least the named ``rollups``. Other child sources are not read."""
        return self.table("fact_orders", rollups)

    def customer_orders(self, *rollups: str) -> DataFrame:
        """Inner join orders to customers, adding ``state``, ``zip_code_prefix`` and ``customer_unique_id``."""
        customers = self.only.of_states(self.customers()).selectExpr(
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix AS zip_code_prefix",
            "customer_state AS state",
        )
        return self.only.of_periods(self._whole("fact_orders", rollups)).join(
            customers, "customer_id"
        )

    def placed_zips(self) -> DataFrame:
        """Return the zip prefixes whose median coordinates are valid, with their ``lat`` and ``lng``."""
        return (
            self.geography()
            .filter(is_valid_coordinate("lat", "lng"))
            .select("zip_code_prefix", "lat", "lng")
        )

    def _whole(self, name: str, rollups: Collection[str]) -> DataFrame:
        if isinstance(self.origin, Warehouse):
            return self.origin.table(name).read()
        return build_table(self.origin, name, rollups)


def open_star(
    spark: SparkSession, data_dir: str, only: Slice = ALL_ORDERS
) -> StarSchema:
    """Open the star schema from a folder containing either a stored warehouse or the source tables."""
    warehouse = Warehouse(spark, data_dir)
    return StarSchema(
        warehouse if warehouse.exists() else Sources(spark, data_dir), only
    )
