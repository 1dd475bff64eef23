"""Warehouse storage: six Parquet tables and the view definitions in one folder."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import run_concurrently
from orderlens.storage import files
from orderlens.storage.layout import MAX_BUCKETS, compute_bucket_count
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import IncompleteTableError, StoredTable

DIMENSIONS = ("dim_products", "dim_customers", "dim_sellers", "dim_geography")
FACTS = ("fact_orders", "order_items_detail")
TABLES = DIMENSIONS + FACTS

# A peak month holds about 1/MONTHS of all orders, and there are as many customers as orders.
MONTHS = 16


def buckets_per_month(order_bytes: int) -> int:
    """Return the bucket count that keeps a peak month at one file per bucket, given the order export's size."""
    return compute_bucket_count(order_bytes / MONTHS)


class Warehouse:
    """The warehouse tables stored in ``location``, or in a scratch folder for a trial run if it is None.

    When ``partitioned``, fact tables are partitioned by purchase month and hashed by order id into ``buckets``
    buckets per month. Customers are hashed by customer id into 16 times as many, up to ``MAX_BUCKETS``. Period
    filters then prune partitions, lookups by id read individual pages, and a merge rewrites only the affected
    buckets. When ``clustered``, customers are not shuffled in a join with orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        partitioned: bool = True,
        buckets: int = 1,
        clustered: bool = True,
    ) -> None:
        self.spark = spark
        self.location = resolve_output_folder(spark, location)
        layouts = dict.fromkeys(FACTS, ("order_month", "order_id", buckets))
        layouts["dim_customers"] = (
            None,
            "customer_id",
            min(MONTHS * buckets, MAX_BUCKETS),
            clustered,
        )
        self._layouts = layouts if partitioned else {}
        self._views_file = files.child(self.location, "_state", "views.json")

    def exists(self) -> bool:
        return any(
            files.exists(self.spark, table.path) or table.exists()
            for table in map(self.table, FACTS)
        )

    def table(self, name: str) -> StoredTable:
        if name not in TABLES:
            raise KeyError(f"Unknown table {name!r}; choose from {', '.join(TABLES)}")
        return StoredTable(
            self.spark, self.location, name, *self._layouts.get(name, ())
        )

    def read_all(self) -> dict[str, DataFrame]:
        return dict(
            zip(
                TABLES,
                run_concurrently(
                    self.spark, lambda name: self.table(name).read(), TABLES
                ),
            )
        )

    def load(
        self,
        build: Callable[[str], DataFrame],
        names: Collection[str] = TABLES,
        check: Callable[[], dict | None] = lambda: None,
    ) -> None:
        """Replace each named table with ``build(name)``. Nothing changes unless every build and ``check`` succeed."""
        StoredTable.replace_together(list(map(self.table, names)), build, check)

    def snapshot(self, location: str | None) -> Warehouse:
        """Copy the current state of all six tables to ``location``, unpartitioned to avoid a shuffle."""
        target = Warehouse(self.spark, location, partitioned=False)
        target.load(lambda name: self.table(name).read())
        return target

    def store_views(self, queries: Mapping[str, str]) -> None:
        """Save SQL queries with the warehouse, keyed by view name. Queries use ``{table}`` placeholders."""
        files.write_line(self.spark, self._views_file, json.dumps(queries))

    def open(self) -> dict[str, str]:
        """Register the tables and stored views as temporary views, and return the object type for each name.

        This requires only the location and doesn't modify stored data. Each query lists the files again, so loads
        and merges from other sessions are visible. Only new columns require another call to ``open``.
        """
        if not (views_json := files.first_line(self.spark, self._views_file)):
            raise IncompleteTableError(
                f"{self.location} holds no warehouse; run the load"
            )
        definitions = {name: self.table(name).live_query() for name in TABLES}
        views = json.loads(views_json)
        for name, query in views.items():
            # Select only the columns the view references, so it still works if optional source columns are dropped.
            tokens = set(re.findall(r"\w+", query))
            subqueries = {
                table: f"({self.table(table).live_query(tokens.__contains__)})"
                for table in tokens & set(TABLES)
            }
            definitions[name] = query.format(**subqueries)
        statements = [
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
            for name, query in definitions.items()
        ]
        run_concurrently(self.spark, self.spark.sql, statements)
        return dict.fromkeys(TABLES, "table") | dict.fromkeys(views, "view")

    def register(self, database: str) -> None:
        """Register the six tables in a catalog database so that SQL queries can reference them by name."""
        database_path = files.qualify_path(
            self.spark, files.child(self.location, "_state", "catalog")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
            {"home": database_path},
        )
        run_concurrently(
            self.spark,
            lambda name: self.table(name).register(f"{database}.{name}"),
            TABLES,
        )
