"""Reconcile warehouse row counts and monetary totals against the source exports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from orderlens.operators.joins import union_all
from orderlens.plans.load import load_all
from orderlens.sources.catalog import Sources
from orderlens.warehouse.facts import ITEMS, PAYMENTS, ROLLUPS
from orderlens.warehouse.store import Warehouse


class ControlTotal(NamedTuple):
    """An aggregate that must match between a warehouse ``table`` and its ``source``."""

    table: str
    measure: str
    stored: str
    source: str
    exported: str


CONTROL_TOTALS = (
    ControlTotal("dim_products", "rows", "count(*)", "products", "count(*)"),
    ControlTotal("dim_customers", "rows", "count(*)", "customers", "count(*)"),
    ControlTotal("dim_sellers", "rows", "count(*)", "sellers", "count(*)"),
    ControlTotal(
        "dim_geography",
        "rows",
        "count(*)",
        "geolocation",
        "count(DISTINCT geolocation_zip_code_prefix)",
    ),
    ControlTotal("fact_orders", "rows", "count(*)", "orders", "count(*)"),
    ControlTotal("fact_orders", "revenue", "sum(revenue)", ITEMS, "sum(price)"),
    ControlTotal("fact_orders", "freight", "sum(freight)", ITEMS, "sum(freight_value)"),
    ControlTotal(
        "fact_orders",
        "payment_value",
        "sum(payment_value)",
        PAYMENTS,
        "sum(payment_value)",
    ),
    ControlTotal("order_items_detail", "rows", "count(*)", ITEMS, "count(*)"),
    ControlTotal("order_items_detail", "price", "sum(price)", ITEMS, "sum(price)"),
)


def _aggregate_controls(
    df: DataFrame, output_col: str, aggregates: Mapping[ControlTotal, str]
) -> DataFrame:
    """Return one row per control with its aggregate in ``output_col``, using a single pass over ``df``."""
    struct_exprs = (
        f"""struct({control.table!r} AS table_name, {control.measure!r} AS measure,
                   CAST(coalesce({aggregate}, 0) AS decimal(36,2)) AS {output_col})"""
        for control, aggregate in aggregates.items()
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS totals").select(
        inline("totals")
    )


def reconcile_control_totals(
    sources: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each control's ``exported`` and ``stored`` totals, flagged as ``balanced`` if they match to the cent.

    The order fact excludes orphaned items and payments by design, so their total (``of_unknown_orders``)
    is subtracted before comparing.
    """
    total_dfs = []
    for name in dict.fromkeys(control.table for control in CONTROL_TOTALS):
        total_dfs.append(
            _aggregate_controls(
                tables[name],
                "stored",
                {
                    control: control.stored
                    for control in CONTROL_TOTALS
                    if control.table == name
                },
            )
        )
    for name in dict.fromkeys(control.source for control in CONTROL_TOTALS):
        source_aggs = {
            control: control.exported
            for control in CONTROL_TOTALS
            if control.source == name
        }
        total_dfs.append(_aggregate_controls(sources[name], "exported", source_aggs))
        if name in ROLLUPS:
            orphans = sources[name].join(sources["orders"], "order_id", "left_anti")
            rollup_aggs = {
                control: aggregate
                for control, aggregate in source_aggs.items()
                if control.table == "fact_orders"
            }
            total_dfs.append(
                _aggregate_controls(orphans, "of_unknown_orders", rollup_aggs)
            )
    total_cols = ("exported", "of_unknown_orders", "stored")
    return (
        union_all(total_dfs)
        .groupBy("table_name", "measure")
        .agg(*(coalesce(F.max(column), lit(0)).alias(column) for column in total_cols))
        .withColumn(
            "balanced", col("exported") - col("of_unknown_orders") == col("stored")
        )
        .withColumns({column: col(column).cast("double") for column in total_cols})
    )


def load_control_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reconcile a warehouse's row counts and amounts against its exports to detect stale or duplicated data.

    Run after a full load and before any merge. If ``location`` is omitted, a trial load is run and checked.
    """
    warehouse = Warehouse(spark, location) if location else load_all(spark, data_dir)
    return reconcile_control_totals(
        Sources(spark, data_dir).open_all(), warehouse.read_all()
    )
