"""Row-level diff of two stored warehouses, showing what a reload or refresh changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlens.functions import quoted
from orderlens.operators.joins import (
    build_bloom_filter,
    key_hash,
    apply_bloom_filter,
    union_all,
)
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import StoredTable
from orderlens.warehouse.store import TABLES, Warehouse

TABLE_KEYS = {
    "dim_products": ["product_id"],
    "dim_customers": ["customer_id"],
    "dim_sellers": ["seller_id"],
    "dim_geography": ["zip_code_prefix"],
    "fact_orders": ["order_id"],
    "order_items_detail": ["order_id", "order_item_id"],
}
DOUBLE_TOLERANCE = 1e-9


def _find_change_candidates(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows for keys with a row found on only one side, plus some Bloom filter false positives.

    Each row is shuffled as two 64-bit hashes (key and content), so a change is missed with probability 1 in 2^64.
    """
    columns = [quoted(name) for name in combined.columns if name != "_is_new"]
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(
        *(part for column in columns for part in (isnull(column), column))
    )
    hashed_key = key_hash(*keys)
    fingerprints = combined.groupBy(hashed_key.alias("key"), row_hash.alias("content"))
    unmatched = fingerprints.agg(
        (bool_and("_is_new") == bool_or("_is_new")).alias("is_lone")
    ).filter("is_lone")
    return apply_bloom_filter(
        combined, build_bloom_filter(unmatched, col("key")), hashed_key
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_key``, ``change`` and ``changed_columns`` for each inserted, deleted or updated key.

    Duplicate rows count once, comparisons are null-safe, and a column missing from one side is treated as null.
    Only keys whose fingerprints differ are compared in full, with partial aggregation reducing duplicate keys
    before the shuffle.
    """
    combined = union_all(
        [old.withColumn("_is_new", lit(False)), new.withColumn("_is_new", lit(True))]
    )
    value_types = {
        name: dtype for name, dtype in combined.dtypes if name not in (*keys, "_is_new")
    }
    values = struct(*map(quoted, value_types))
    versions = (
        _find_change_candidates(combined, keys)
        .groupBy(*keys)
        .agg(
            F.max(when(~col("_is_new"), values)).alias("old"),
            F.max(when(col("_is_new"), values)).alias("new"),
        )
    )

    def has_changed(name: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        is_close = (
            F.abs(before - after) <= DOUBLE_TOLERANCE
            if value_types[name] == "double"
            else lit(False)
        )
        return ~(before.eqNullSafe(after) | coalesce(is_close, lit(False)))

    changed_cols = concat_ws(
        ",", *(when(has_changed(name), name) for name in value_types)
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(changed_cols != "", "updated")
    )
    return versions.select(
        concat_ws(":", *keys).alias("row_key"),
        change_type.alias("change"),
        when(isnotnull("old") & isnotnull("new"), changed_cols).alias(
            "changed_columns"
        ),
    ).dropna(subset="change")


def compare_warehouses(
    spark: SparkSession, old: str, new: str, location: str | None = None
) -> DataFrame:
    """Diff the warehouses at ``old`` and ``new`` and write the result to ``location``. Neither is modified."""
    old_tables, new_tables = (
        Warehouse(spark, folder).read_all() for folder in (old, new)
    )
    differences = union_all(
        diff_tables(old_tables[name], new_tables[name], TABLE_KEYS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name in TABLES
    )
    return (
        StoredTable(
            spark, resolve_output_folder(spark, location), "warehouse_differences"
        )
        .replace(differences)
        .read()
    )
