"""Order timestamp validation and payment reconciliation."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, greatest, struct, when

from orderlens.functions import quoted
from orderlens.functions.measures import MONEY
from orderlens.session import run_concurrently
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ORDERS
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import StoredTable
from orderlens.warehouse import facts
from orderlens.warehouse.facts import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
)


def split_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into valid rows, cast to the schema, and invalid raw rows with their rejection ``reasons``."""
    orders = ORDERS.typed(
        raw_orders.withColumn("exported", struct(*map(quoted, raw_orders.columns)))
    )
    parse_failures = (
        col("exported")[name].isNotNull() & col(name).isNull()
        for name in ORDERS.time_columns
    )
    rules = {
        "bad_time": reduce(operator.or_, parse_failures),
        "no_delivery_time": facts.is_delivered() & col(DELIVERED_AT_COL).isNull(),
        "no_purchase_time": col(PURCHASED_AT_COL).isNull(),
        # greatest() skips nulls, so each step is compared with every earlier step that has a timestamp.
        "out_of_order": (col(APPROVED_AT_COL) < col(PURCHASED_AT_COL))
        | (col(SHIPPED_AT_COL) < greatest(PURCHASED_AT_COL, APPROVED_AT_COL))
        | (
            col(DELIVERED_AT_COL)
            < greatest(PURCHASED_AT_COL, APPROVED_AT_COL, SHIPPED_AT_COL)
        ),
    }
    flagged_orders = orders.withColumn(
        "reasons", concat_ws(",", *(when(rules[name], name) for name in sorted(rules)))
    )
    is_valid = col("reasons") == ""
    return flagged_orders.filter(is_valid).drop(
        "exported", "reasons"
    ), flagged_orders.filter(~is_valid).select("exported.*", "reasons")


def order_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine orders whose timestamps would distort delivery metrics, and write the rest to a clean table."""
    folder = resolve_output_folder(spark, location)
    outputs = dict(
        zip(
            ("clean_orders", "quarantined_orders"),
            split_orders(Sources(spark, data_dir).raw("orders")),
        )
    )
    _, quarantine = run_concurrently(
        spark,
        lambda name: StoredTable(spark, folder, name).replace(outputs[name]),
        outputs,
    )
    return quarantine.read().select("order_id", "order_status", "reasons")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments differ from their item and freight total by at least one cent.

    Includes order IDs that are missing from the orders export.
    """
    sources = Sources(spark, data_dir)
    billed = facts.item_totals(sources[facts.ITEMS]).select("order_id", "total_value")
    paid = facts.payment_totals(sources[facts.PAYMENTS]).select(
        "order_id", "payment_value"
    )
    mismatch_type = (
        when(col("payment_value").isNull(), "no_payment")
        .when(col("total_value").isNull(), "no_items")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
    )
    return (
        billed.join(paid, "order_id", "full")
        .withColumn(
            "difference", (col("payment_value") - col("total_value")).cast(MONEY)
        )
        .withColumn("finding", mismatch_type)
        .filter(col("finding").isNotNull())
        .join(sources["orders"].select("order_id", "order_status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "total_value",
            "payment_value",
            "difference",
            "finding",
        )
    )
