"""Running totals and lead/lag values for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from orderlens.operators.joins import join_lookup
from orderlens.storage.scratch import stage


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    keys: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``totals``.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned into blocks,
    each block is summed independently, and a group that spans blocks carries its subtotal forward.
    Rows that tie in ``order_by`` are summed in arbitrary order, and the summed values must not be null.
    """
    sort_cols = [*keys, *order_by]
    partitioned = (
        df.repartitionByRange(blocks, *sort_cols)
        if blocks
        else df.repartitionByRange(*sort_cols)
    )
    # Range boundaries are sampled, so stage the result to give both reads below the same partitions.
    partitioned = stage(
        partitioned.withColumns({"_block": spark_partition_id(), **totals})
    )

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        partitioned.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *keys,
            "_block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name in totals
            ),
        )
        .dropna(subset=[f"_carried_{name}" for name in totals])
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a block's first group can start in an earlier block, so at most one row per block is broadcast.
    return (
        join_lookup(partitioned, broadcast(block_offsets), [*keys, "_block"])
        .withColumns(
            {
                name: F.sum(name).over(window) + coalesce(f"_carried_{name}", lit(0))
                for name in totals
            }
        )
        .drop("_block", *(f"_carried_{name}" for name in totals))
    )


def with_neighbour(
    df: DataFrame,
    key: str,
    order_by: Column,
    column: str,
    offset: int,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Add the row ``number`` within each key, and ``lead(column, offset)`` as ``neighbour``.

    Most keys use a window. Rows of ``skewed_keys`` are numbered block by block instead, then
    self-joined on the shifted row number. ``order_by`` must be unique within a key.
    """
    window = Window.partitionBy(key).orderBy(order_by)
    window_cols = {
        "number": row_number().over(window).cast("long"),
        "neighbour": lead(column, offset).over(window),
    }
    if skewed_keys is None:
        return df.withColumns(window_cols)
    regular_df, skewed_df = (
        join_lookup(df, skewed_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    numbered = stage(
        with_running_totals(skewed_df, [order_by], {"number": lit(1)}, keys=[key])
    )
    shifted = numbered.select(key, col("number") - offset, column).toDF(
        key, "number", "neighbour"
    )
    return regular_df.withColumns(window_cols).unionByName(
        join_lookup(numbered, shifted, [key, "number"])
    )
