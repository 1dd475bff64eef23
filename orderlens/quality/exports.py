"""Data quality checks for the source exports: headers, nulls, duplicates and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from orderlens.functions import quoted
from orderlens.functions.measures import MONEY, sum_or_zero
from orderlens.operators.joins import union_all
from orderlens.sources.catalog import Sources
from orderlens.sources.drops import DROP_SOURCES, header_names, read_drops, record_count
from orderlens.sources.schemas import LINE_NO
from orderlens.storage.scratch import resolve_output_folder
from orderlens.storage.table import StoredTable
from orderlens.warehouse.facts import ITEMS, PAYMENTS, REVIEWS


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = [
            struct(
                lit(column).alias("column_name"), count(quoted(column)).alias("filled")
            )
            for column in df.columns
            if column != LINE_NO
        ]
        return df.agg(
            lit(name).alias("source_name"),
            count("*").alias("row_count"),
            array(*non_null_counts).alias("columns"),
        )

    return (
        union_all(profile_table(name, df) for name, df in tables.items())
        .select("source_name", "row_count", inline("columns"))
        .select(
            "source_name",
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
        )
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all nine exports with their schemas and count missing or unparseable values per column."""
    return count_nulls(Sources(spark, data_dir).open_all())


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate item, payment and review rows and sum the amounts they add.

    Rows are duplicates if all raw values except the line number match. The warehouse does not deduplicate them.
    """
    sources = Sources(spark, data_dir)
    amount_cols = {
        ITEMS: ["price", "freight_value"],
        PAYMENTS: ["payment_value"],
        REVIEWS: [],
    }

    def audit_source(name: str) -> DataFrame:
        df = sources.raw(name).drop(LINE_NO)
        duplicate_count = col("_copies") - 1
        duplicate_amount = sum(
            (
                sum_or_zero(duplicate_count * col(column).try_cast(MONEY))
                for column in amount_cols[name]
            ),
            lit(0),
        )
        return (
            df.groupBy(*map(quoted, df.columns))
            .agg(count("*").alias("_copies"))
            .agg(
                lit(name).alias("source_name"),
                sum_or_zero("_copies").alias("row_count"),
                sum_or_zero(duplicate_count).alias("surplus_rows"),
                count_distinct(when(duplicate_count > 0, col("order_id"))).alias(
                    "affected_orders"
                ),
                duplicate_amount.cast("double").alias("surplus_amount"),
            )
        )

    return union_all(map(audit_source, amount_cols))


def validate_drop_headers(drops: DataFrame) -> DataFrame:
    """Validate each drop file's header against its source's required columns and assign a ``verdict``."""

    def format_column_diff(left_col: str, right_col: str) -> Column:
        return concat_ws(",", sort_array(array_except(left_col, right_col)))

    required = (
        when(col("source_name") == source.name, lit(list(source.required)))
        for source in DROP_SOURCES
    )
    verdict = (
        when(col("required").isNull(), "unknown_source")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        drops.withColumns(
            {
                "records": record_count(),
                "header": header_names(),
                "required": coalesce(*required),
            }
        )
        .withColumns(
            {
                "missing_columns": format_column_diff("required", "header"),
                "extra_columns": format_column_diff("header", "required"),
            }
        )
        .select(
            "file_name",
            "source_name",
            "records",
            "missing_columns",
            "extra_columns",
            verdict.alias("verdict"),
        )
    )


def export_header_check(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate every drop file before loading, and record the rejected files with their rejection reasons."""
    folder = resolve_output_folder(spark, location)
    results = (
        StoredTable(spark, folder, "checked_files")
        .replace(validate_drop_headers(read_drops(spark, data_dir)))
        .read()
    )
    StoredTable(spark, folder, "rejected_files").replace(
        results.filter(col("verdict") != "ok")
    )
    return results


class ForeignKey(NamedTuple):
    child: str
    column: str
    parent: str
    key: str

    @property
    def link(self) -> str:
        return f"raw_{self.child}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_payments", "order_id", "orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def audit_foreign_keys(
    sources: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count null, orphaned and unreferenced keys for each foreign key relationship.

    Child and parent keys are unioned and aggregated instead of joined. This avoids join fan-out, and
    partial aggregation reduces a hot key to one row per task.
    """

    def select_keys(fk_name: str, table: str, column: str, is_child: bool) -> DataFrame:
        key = col(column).cast("string").alias("key")
        return sources[table].select(
            lit(fk_name).alias("link"), key, lit(is_child).alias("is_child")
        )

    key_dfs = [select_keys(fk.link, fk.child, fk.column, True) for fk in foreign_keys]
    key_dfs += [select_keys(fk.link, fk.parent, fk.key, False) for fk in foreign_keys]
    # Add a placeholder parent row per foreign key so it is reported even when its tables are empty.
    fk_names = explode(lit([fk.link for fk in foreign_keys])).alias("link")
    placeholders = (
        key_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(fk_names, lit(False).alias("is_child"))
    )
    key_stats = (
        union_all([*key_dfs, placeholders])
        .groupBy("link", "key")
        .agg(
            count_if("is_child").alias("uses"), bool_or(~col("is_child")).alias("known")
        )
    )
    has_key = col("key").isNotNull()
    is_orphan = has_key & ~col("known")
    return key_stats.groupBy("link").agg(
        F.sum("uses").alias("child_rows"),
        sum_or_zero(when(~has_key, col("uses"))).alias("null_rows"),
        sum_or_zero(when(is_orphan, col("uses"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(has_key & (col("uses") == 0)).alias("unused_keys"),
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that warehouse joins would drop or leave unmatched, for each foreign key in the exports."""
    return audit_foreign_keys(Sources(spark, data_dir).open_all())
