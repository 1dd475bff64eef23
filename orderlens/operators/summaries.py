"""Aggregation helpers: large-group detection, latest row per key, cube totals and daily gap filling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    explode,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from orderlens.functions import quoted
from orderlens.functions.measures import aggregate_over_all_rows
from orderlens.operators.joins import union_all
from orderlens.storage.scratch import stage


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the ``keys`` of groups with more than ``max_rows`` rows, or None if there are none."""
    large_groups = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    return None if large_groups.isEmpty() else stage(large_groups)


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces skewed keys before the shuffle."""
    latest = max_by(struct(*map(quoted, df.columns)), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("_latest")).select("_latest.*")


def aggregate_cube(
    df: DataFrame, flags: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate over every combination of the dimensions in ``flags``, including the grand total.

    ``flags`` maps each dimension to a column that is true where it is rolled up, which distinguishes
    subtotals from a real null group. Every measure must ignore an all-null row: one is added as a
    placeholder so that the grand total exists even for empty input.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    flag_cols = [
        (grouping(dimension) == 1).alias(flag) for dimension, flag in flags.items()
    ]
    keep_group = bool_or("_real") | (grouping_id() == 2 ** len(flags) - 1)
    cube = union_all([df.withColumn("_real", lit(True)), placeholder]).cube(*flags)
    totals = cube.agg(*flag_cols, keep_group.alias("_wanted"), *measures).filter(
        "_wanted"
    )
    return totals.select(*flags.values(), *flags, *totals.columns[-len(measures) :])


def fill_missing_days(
    daily_df: DataFrame,
    key: str,
    date_col: str,
    measures: Sequence[str],
    in_span: Column | None = None,
) -> DataFrame:
    """Return one row per ``key`` and day, filling the ``measures`` of missing days with 0.

    ``daily_df`` must have at most one row per key and day. The date range runs from the first to the
    last day across all keys, considering only rows that match ``in_span``. Days outside it are dropped.
    """
    span_date = col(date_col) if in_span is None else when(in_span, col(date_col))
    window = Window.partitionBy(key).orderBy(date_col)
    start = when(lag(date_col).over(window).isNull(), col("_first")).otherwise(
        col(date_col)
    )
    end = coalesce(date_sub(lead(date_col).over(window), 1), col("_last"))
    values = [
        when(col("_day") == col(date_col), col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return (
        daily_df.withColumns(
            {
                "_first": aggregate_over_all_rows(F.min(span_date)),
                "_last": aggregate_over_all_rows(F.max(span_date)),
            }
        )
        .filter(col(date_col).between(col("_first"), col("_last")))
        .withColumns({"_start": start, "_end": end})
        .withColumn("_day", explode(sequence("_start", "_end")))
        .select(key, col("_day").alias(date_col), *values)
    )
