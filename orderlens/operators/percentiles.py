"""Exact per-group percentiles for groups of any size.

Sorting a group's values, as Spark's built-in ``percentile`` does, requires them all in one task. For
groups too large for that, the percentile is first bracketed by a narrow value range. Only values inside
the bracket are collected; the rest are just counted. A count per key identifies such groups, and a mergeable
quantile sketch estimates their brackets. Above roughly a billion values per group, histograms are used instead.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

from orderlens.operators.joins import join_lookup, union_all
from orderlens.storage.scratch import IterationCheckpointer, stage

MAX_VALUES_PER_TASK = 1_000_000
HISTOGRAM_BINS = 4096
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class Percentile(NamedTuple):
    """A percentile to compute: the ``fraction`` quantile of the non-null values in ``column``."""

    column: str
    fraction: float


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    also: Sequence[Column] = (),
    max_values: int = MAX_VALUES_PER_TASK,
    bins: int = HISTOGRAM_BINS,
    most_rows: float = math.inf,
) -> DataFrame:
    """Return one row per group with linearly interpolated ``percentiles`` and the extra aggregates in ``also``.

    No task holds more than ``max_values`` values per group and percentile. Group sizes are checked eagerly,
    unless ``most_rows``, an upper bound on the row count, rules out a large group. Values must not be NaN.
    """
    brackets = (
        _estimate_brackets(df, keys, percentiles, max_values, bins)
        if most_rows > max_values
        else None
    )
    if brackets is None:
        aggs = [
            _collect_sorted_values(name, spec.column)
            for name, spec in percentiles.items()
        ]
    else:
        df = join_lookup(df, brackets, keys)
        aggs = [
            _collect_bracket_values(name, *spec) for name, spec in percentiles.items()
        ]
    groups = df.groupBy(*keys).agg(*aggs, *also)
    return groups.withColumns(
        {
            name: _interpolate_percentile(name, spec.fraction)
            for name, spec in percentiles.items()
        }
    )


def _collect_sorted_values(name: str, column: str) -> Column:
    return expr(
        f"""struct(sort_array(collect_list(double({column}))) AS sorted, count({column}) AS size,
                   0 AS below, double(NULL) AS low, double(NULL) AS high) AS {name}"""
    )


def _collect_bracket_values(name: str, column: str, fraction: float) -> Column:
    """Collect the values inside the bracket, or all values for a small group that has no bracket.

    The bounds are excluded because any number of values may tie on them.
    """
    low = f"{name}_low"
    high = f"{name}_high"
    position = f"(count({column}) - 1) * {float(fraction)}D"
    in_bracket = f"{low} IS NULL OR {column} > {low} AND {column} < {high}"
    first_rank = f"count_if({column} < {low})"
    last_rank = f"count({column}) - count_if({column} > {high}) - 1"
    out_of_range = f"count({column}) > 0 AND ({position} < {first_rank} OR {position} > {last_rank})"
    return expr(
        f"""struct(sort_array(collect_list(double({column})) FILTER (WHERE {in_bracket})) AS sorted,
                   if({out_of_range}, raise_error('A bracket misses its percentile'), count({column})) AS size,
                   count_if({column} <= {low}) AS below, min({low}) AS low, max({high}) AS high) AS {name}"""
    )


def _interpolate_percentile(name: str, fraction: float) -> Column:
    position = f"({name}.size - 1) * {float(fraction)}D"
    lower, upper = (
        f"if({index} < 0, {name}.low, coalesce(get({name}.sorted, try_cast({index} AS int)), {name}.high))"
        for index in (
            f"{round_fn}({position}) - {name}.below" for round_fn in ("floor", "ceil")
        )
    )
    weight = f"({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _estimate_brackets(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    max_values: int,
    bins: int,
) -> DataFrame | None:
    """Return bounds as in :func:`_brackets` for groups with over ``max_values`` values, or None if there are none."""
    large_groups = stage(
        df.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > max_values)
    )
    if (max_group_size := large_groups.agg(F.max("_size")).first()[0]) is None:
        return None
    # The sketch of a small group holds all its values, so sketching every group would shuffle the whole input.
    df = join_lookup(df, large_groups.select(*keys), keys, "left_semi")
    margin = 2 / SKETCH_ACCURACY + 2 / max_values
    bound_aggs = []
    for name, (column, fraction) in percentiles.items():
        quantiles = f"array({max(fraction - margin, 0)}D, {min(fraction + margin, 1)}D)"
        sketch = f"percentile_approx(double({column}), {quantiles}, {SKETCH_ACCURACY})"
        bracket = f"if(count({column}) > {max_values}, {sketch}, NULL)"
        bound_aggs += [
            expr(f"{bracket}[0] AS {name}_low"),
            expr(f"{bracket}[1] AS {name}_high"),
        ]
    estimates = stage(df.groupBy(*keys).agg(count("*").alias("_size"), *bound_aggs))
    max_sketch_rows = max_values / (2 * margin + 2 / SKETCH_ACCURACY)
    brackets = estimates.filter(col("_size") <= max_sketch_rows).drop("_size")
    if max_group_size <= max_sketch_rows:
        return brackets
    oversized_df = join_lookup(
        df,
        estimates.filter(col("_size") > max_sketch_rows).select(*keys),
        keys,
        "left_semi",
    )
    return brackets.unionByName(
        _brackets(oversized_df, keys, percentiles, max_values, bins)
    )


def _brackets(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    max_values: int,
    bins: int,
) -> DataFrame:
    """Refine histograms into narrow ``<name>_low`` and ``<name>_high`` bounds per group and percentile."""
    targets = [
        struct(lit(name), lit(float(fraction)), col(column).cast("double"))
        for name, (column, fraction) in percentiles.items()
    ]
    values = df.select(
        *keys, inline(array(*targets)).alias("target", "fraction", "value")
    ).dropna(subset="value")
    group_cols = [*keys, "target"]

    position = (F.sum("size").over(Window.partitionBy(*group_cols)) - 1) * col(
        "fraction"
    )
    ranks = {"first": floor(position), "last": ceil(position)}
    histogram = _build_histogram(values, [*group_cols, "fraction"], _log_bin(bins))
    checkpointer = IterationCheckpointer()
    brackets = checkpointer.stage(
        _find_rank_bracket(histogram.withColumns(ranks), group_cols)
    )

    converged = (col("size") == 0) | (col("low") == col("high"))
    too_wide = (col("size") > max_values) & ~converged
    while not brackets.filter(too_wide).isEmpty():
        candidates = join_lookup(
            values, brackets.filter(too_wide), group_cols, "inner"
        ).filter("value BETWEEN low AND high")
        narrowed = _find_rank_bracket(
            _build_histogram(candidates, [*group_cols, *ranks], _equal_width_bin(bins)),
            group_cols,
        )
        brackets = checkpointer.stage(union_all([brackets.filter(~too_wide), narrowed]))

    bounds = product(percentiles, ("low", "high"))
    return brackets.groupBy(*keys).agg(
        *(
            F.max(when(col("target") == name, col(bound))).alias(f"{name}_{bound}")
            for name, bound in bounds
        )
    )


def _build_histogram(
    values: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values.groupBy(*group_cols, bin_expr.alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )


def _find_rank_bracket(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the bracket of the bins containing ranks ``first`` and ``last``, with both rebased to its ``low``."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("bin")
    ) - col("size")
    target_bins = histogram.withColumn("before", preceding_count).filter(
        (col("before") <= col("last")) & (col("before") + col("size") > col("first"))
    )
    # If the ranks fall into different bins, they are the maximum of one and the minimum of the next.
    spans_bins = count("*") > 1
    return target_bins.groupBy(*group_cols).agg(
        when(spans_bins, F.min("high")).otherwise(F.min("low")).alias("low"),
        when(spans_bins, F.max("low")).otherwise(F.max("high")).alias("high"),
        when(spans_bins, 0).otherwise(F.max("size")).alias("size"),
        F.max(col("first") - col("before")).alias("first"),
        F.max(col("last") - col("before")).alias("last"),
    )


def _log_bin(bins: int) -> Column:
    """Assign log-scale bins. They don't depend on the value range, so outliers can't widen them."""
    return rint(signum("value") * log1p(F.abs("value")) * bins)


def _equal_width_bin(bins: int) -> Column:
    """Assign equal-width bins. Each bound gets its own bin, so a bracket always shrinks, even with infinite bounds."""
    limit = lit(sys.float_info.max / 2)
    value, low, high = (
        greatest(least(name, limit), -limit) for name in ("value", "low", "high")
    )
    interior_bin = coalesce(floor(try_divide(value - low, high - low) * bins), lit(0))
    return (
        when(expr("value = low"), -1)
        .when(expr("value = high"), bins + 1)
        .otherwise(interior_bin)
    )
