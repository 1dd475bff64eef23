"""Aggregates and ratios. Money is summed as a decimal, so totals don't depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, try_divide

from orderlens.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"


def sum_or_zero(col: ColumnOrName) -> Column:
    return coalesce(F.sum(col), lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly and cast to double for reporting. Return null if there are no values."""
    return F.sum(amount).cast("double")


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean amount at full precision; a decimal ``avg`` would round to six places."""
    return try_divide(money_sum(amount), count(amount))


def first_non_null(col_name: str, order_col: str) -> Column:
    """Return the first non-null ``col_name`` by ``order_col``. Unlike ``first``, this is stable across shuffles."""
    return expr(
        f"min_by({col_name}, {order_col}) FILTER (WHERE {col_name} IS NOT NULL) AS {col_name}"
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(
        100 * as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half-up to one decimal place."""
    return F.round(percent(numerator, denominator), 1)


def aggregate_over_all_rows(agg_expr: Column) -> Column:
    """Apply an aggregate over a global window. Use only on small summaries with one row per state or month."""
    return agg_expr.over(Window.partitionBy())
