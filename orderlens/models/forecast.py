"""Monthly revenue forecast by state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from orderlens.functions.measures import aggregate_over_all_rows, sum_or_zero
from orderlens.functions.times import month_index
from orderlens.models import DEFAULT_CUTOFF
from orderlens.warehouse.facts import ITEMS, has_purchase_time, is_delivered
from orderlens.warehouse.star import open_star

# Fraction of a month's growth that is expected to carry over to the next month.
TREND_DAMPING = 0.8


def state_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, months: int = 3
) -> DataFrame:
    """Forecast each state's delivered revenue for ``months`` months from ``cutoff``, alongside the actuals.

    Individual states are too noisy to fit separate trends. Instead, the national level over the last three
    months is extrapolated with a damped trend, measured year over year to cancel out seasonality, and
    allocated to states by the average of their revenue shares in the last quarter and the last year.
    """
    cutoff_date = date.fromisoformat(cutoff)
    if cutoff_date.day != 1:
        raise ValueError("The cutoff must be the first day of a month")
    cutoff_month_index = cutoff_date.year * 12 + cutoff_date.month - 1
    month_offset = month_index("order_month") - cutoff_month_index

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return sum_or_zero(
            when(month_offset.between(start_offset, end_offset), col("revenue"))
        )

    state_revenue = (
        open_star(spark, data_dir)
        .customer_orders(ITEMS)
        .filter(is_delivered() & has_purchase_time() & (month_offset < months))
        .groupBy("state")
        .agg(
            bool_or(month_offset < 0).alias("has_history"),
            sum_revenue(-3, -1).alias("last_quarter"),
            sum_revenue(-12, -1).alias("last_year"),
            sum_revenue(-15, -13).alias("year_before"),
            array(*(sum_revenue(step, step) for step in range(months))).alias("actual"),
        )
        .filter("has_history")
    )

    def national_total(period: str) -> Column:
        return aggregate_over_all_rows(F.sum(period)).cast("double")

    def state_share(period: str) -> Column:
        return coalesce(try_divide(period, national_total(period)), lit(0.0))

    last_quarter = national_total("last_quarter")
    prior_year_quarter = national_total("year_before")
    components = {
        "share": (state_share("last_quarter") + state_share("last_year")) / 2,
        "level": last_quarter / 3,
        "trend": when(
            prior_year_quarter > 0, (last_quarter - prior_year_quarter) / 3 / 12
        ).otherwise(0.0),
    }

    def forecast_month(step: int) -> Column:
        # The level is centred on the middle of the last quarter, two months before the first forecast.
        trend_multiplier = sum(TREND_DAMPING**horizon for horizon in range(1, step + 3))
        forecast = greatest(
            col("share") * (col("level") + trend_multiplier * col("trend")), lit(0.0)
        )
        year_number, month_number = divmod(cutoff_month_index + step, 12)
        return struct(
            lit(f"{year_number:04}-{month_number + 1:02}").alias("order_month"),
            col("actual")[step].cast("double").alias("revenue"),
            forecast.alias("forecast_revenue"),
        )

    return state_revenue.withColumns(components).select(
        "state", inline(array(*map(forecast_month, range(months))))
    )
