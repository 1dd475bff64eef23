"""Build the JSON document embedded in the standalone dashboard page.

The page filters client-side, so every series is grouped by customer state and half-year and holds
only additive measures (sums and counts). Orders with no matching customer are flagged and have a
null state, so national totals reconcile with the views. The seller ranking is not additive and is
precomputed for every filter combination. Document size scales with dimension cardinality (states,
months, categories and so on), never with the number of orders or sellers.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    first,
    floor,
    grouping,
    isnotnull,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from orderlens.functions.measures import (
    aggregate_over_all_rows,
    rounded_percent,
    sum_or_zero,
)
from orderlens.functions.times import half_year_of, weekday_number
from orderlens.operators.joins import join_lookup, union_all
from orderlens.reports.dashboard import MARGIN_FLAGS, additive_measures
from orderlens.reports.delivery import LATE_PCT_LIMIT, breaches_limit
from orderlens.session import run_concurrently
from orderlens.storage import files
from orderlens.storage.scratch import resolve_output_folder, stage
from orderlens.warehouse.facts import ROLLUPS, is_delivered
from orderlens.warehouse.star import StarSchema, open_star

FILTERS = ("state", "half_year")
KNOWN_CUSTOMER_COL = "known_customer"
TOP_SELLERS = 20

# Maximum number of rows a page can embed. Exceeding it raises an error; series are never truncated.
MAX_PAGE_ROWS = 1_000_000


@dataclass(frozen=True)
class Chart:
    name: str
    title: str
    source: str
    series: DataFrame


def dashboard_page_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_sellers: int = TOP_SELLERS,
    max_rows: int = MAX_PAGE_ROWS,
) -> DataFrame:
    """Write the page's JSON document (filters, series, annotations and source notes) and return it as one row.

    Each filter combination lists its ``top_sellers`` individually and aggregates the rest into one extra row.
    """
    star = open_star(spark, data_dir)
    chart_groups = run_concurrently(
        spark,
        lambda build_charts: build_charts(star),
        [_build_order_charts, partial(_build_item_charts, top=top_sellers)],
    )
    charts = {chart.name: chart for chart in chain(*chart_groups)}
    if union_all(chart.series.select() for chart in charts.values()).count() > max_rows:
        raise ValueError(
            f"The page would embed over {max_rows} rows; look for junk in states or categories"
        )

    sections_df = union_all(
        [
            _build_filter_options(charts["statuses"].series),
            _build_annotations(charts["months"].series),
            *map(_build_chart_section, charts.values()),
        ]
    )
    page_struct = struct("filters", "annotations", struct(*charts).alias("charts"))
    # Escape "<" so the embedded JSON cannot close the page's script element.
    page_json = replace(
        to_json(page_struct, {"ignoreNullFields": "false"}), lit("<"), lit("\\u003c")
    )
    path = files.child(resolve_output_folder(spark, output_dir), "dashboard_page")
    page_df = sections_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in sections_df.columns)
    )
    page_df.select(page_json).write.mode("overwrite").text(path)
    return spark.read.text(path).toDF("document")


def _with_customer(fact_df: DataFrame, star: StarSchema) -> DataFrame:
    customers_df = star.customers().selectExpr(
        "customer_id",
        "customer_state AS state",
        "customer_zip_code_prefix AS zip_code_prefix",
        f"true AS {KNOWN_CUSTOMER_COL}",
    )
    joined_df = fact_df.join(customers_df, "customer_id", "left")
    return joined_df.withColumns(
        {
            KNOWN_CUSTOMER_COL: isnotnull(KNOWN_CUSTOMER_COL),
            "half_year": half_year_of("order_month"),
        }
    )


def _build_order_charts(star: StarSchema) -> list[Chart]:
    """Build all order-level charts in a single pass using grouping sets."""
    zip_grid_df = stage(
        star.placed_zips().withColumns({axis: floor(axis) for axis in ("lat", "lng")})
    )
    orders_df = (
        _with_customer(star.orders(*ROLLUPS), star)
        .join(zip_grid_df, "zip_code_prefix", "left")
        .withColumn("dow_number", weekday_number("order_date"))
    )
    measures = {
        **additive_measures(),
        "paid": F.sum("payment_value"),
        "installments_sum": F.sum("payment_installments"),
        "installments_count": count("payment_installments"),
    }
    chart_keys = {
        "months": ["order_month"],
        "activity": ["dow_number", "order_hour"],
        "payments": ["payment_type"],
        "map": ["lat", "lng"],
    }
    shared_keys = [*FILTERS, KNOWN_CUSTOMER_COL, "order_status"]
    aggregated_df = stage(
        orders_df.groupingSets(
            [shared_keys + keys for keys in chart_keys.values()],
            *shared_keys,
            *chain(*chart_keys.values()),
        ).agg(
            coalesce(
                *(
                    when(grouping(keys[0]) == 0, name)
                    for name, keys in chart_keys.items()
                )
            ).alias("chart"),
            *(
                coalesce(measure, lit(0)).alias(name)
                for name, measure in measures.items()
            ),
        )
    )

    def get_delivered_series(chart_name: str, measure_cols: Iterable[str]) -> DataFrame:
        delivered_df = aggregated_df.filter(
            (col("chart") == chart_name) & is_delivered()
        )
        return delivered_df.select(
            *FILTERS, KNOWN_CUSTOMER_COL, *chart_keys[chart_name], *measure_cols
        )

    source_note = "Delivered orders (fact_orders, dim_customers)."
    return [
        Chart(
            "months",
            "Revenue, delivery time, late orders and review score by state and month",
            f"{source_note} Late means more whole days than estimated; scores are means per order.",
            get_delivered_series("months", additive_measures()),
        ),
        Chart(
            "activity",
            "Orders by weekday and hour of purchase",
            f"{source_note} Weekday 1 is Monday; hours are wall-clock time.",
            get_delivered_series("activity", ["orders"]).dropna(subset="order_hour"),
        ),
        Chart(
            "payments",
            "Payment methods",
            f"{source_note} An order counts wholly under its first payment type.",
            get_delivered_series(
                "payments",
                ["orders", "paid", "spend", "installments_sum", "installments_count"],
            ),
        ),
        Chart(
            "map",
            "Where orders go",
            f"{source_note} Zip positions from dim_geography, in squares of one degree named by their south-west corner.",
            get_delivered_series("map", ["orders", "spend"]).dropna(subset="lat"),
        ),
        Chart(
            "statuses",
            "Orders by status",
            "All orders (fact_orders, dim_customers).",
            aggregated_df.filter(col("chart") == "months")
            .groupBy(*shared_keys)
            .agg(F.sum("orders").alias("orders")),
        ),
    ]


def _build_item_charts(star: StarSchema, top: int) -> list[Chart]:
    shared_keys = [*FILTERS, KNOWN_CUSTOMER_COL]
    aggregated_df = stage(
        _with_customer(star.items().filter(is_delivered()), star)
        .join(star.products().select("product_id", "category"), "product_id", "left")
        .groupingSets(
            [[*shared_keys, "category"], [*shared_keys, "seller_id"]],
            *shared_keys,
            "category",
            "seller_id",
        )
        .agg(count("*").alias("items_sold"), sum_or_zero("price").alias("revenue"))
    )
    source_note = "Items of delivered orders (order_items_detail, dim_customers)."
    return [
        Chart(
            "categories",
            "Revenue by product category",
            f"{source_note} Categories from dim_products; revenue excludes freight.",
            aggregated_df.dropna(subset="category").drop("seller_id"),
        ),
        Chart(
            "sellers",
            f"The {top} largest sellers",
            f"{source_note} Sellers from dim_sellers, ranked within each selection; the row without a rank sums the others.",
            stage(
                _build_seller_tables(
                    aggregated_df.dropna(subset="seller_id"), star.sellers(), top
                )
            ),
        ),
    ]


def _build_seller_tables(
    aggregated_df: DataFrame, sellers_df: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` sellers by revenue plus an "others" row per state and half-year, including all rollups."""
    filter_cols = [*MARGIN_FLAGS.values(), *FILTERS]
    seller_cols = ["seller_id", "seller_city", "seller_state"]
    grouping_sets = [
        [*keys, *seller_cols] for keys in (FILTERS, FILTERS[:1], FILTERS[1:], ())
    ]
    agg_exprs = [
        F.sum("items_sold").alias("items_sold"),
        F.sum("revenue").alias("revenue"),
    ]
    seller_sales_df = stage(
        aggregated_df.join(sellers_df.select(*seller_cols), "seller_id")
        .groupingSets(grouping_sets, *FILTERS, *seller_cols)
        .agg(
            *((grouping(name) == 1).alias(flag) for name, flag in MARGIN_FLAGS.items()),
            *agg_exprs,
        )
    )
    # Each task shuffles only its local top N rows, which avoids a full sort of any window partition.
    rank = row_number().over(
        Window.partitionBy(*filter_cols).orderBy(desc("revenue"), "seller_id")
    )
    top_sellers_df = seller_sales_df.withColumn("rank", rank).filter(col("rank") <= top)
    other_sellers_df = join_lookup(
        seller_sales_df,
        top_sellers_df.select(*filter_cols, "seller_id"),
        [*filter_cols, "seller_id"],
        "left_anti",
    )
    combined_df = union_all(
        [top_sellers_df, other_sellers_df.groupBy(*filter_cols).agg(*agg_exprs)]
    )
    return combined_df.select(
        *filter_cols, "rank", *seller_cols, "items_sold", "revenue"
    )


def _build_chart_section(chart: Chart) -> DataFrame:
    series = sort_array(collect_list(struct(*chart.series.columns))).alias("series")
    section = struct(
        lit(chart.title).alias("title"), lit(chart.source).alias("source"), series
    )
    return chart.series.agg(section.alias(chart.name))


def _build_filter_options(series_df: DataFrame) -> DataFrame:
    options = (sort_array(collect_set(name)).alias(f"{name}s") for name in FILTERS)
    return series_df.agg(struct(*options).alias("filters"))


def _build_annotations(monthly_df: DataFrame) -> DataFrame:
    """Build chart annotations for the peak revenue months, the SLA threshold and the months that breach it."""
    national_df = (
        monthly_df.dropna(subset="order_month")
        .groupBy("order_month")
        .agg(F.sum("revenue"), F.sum("late_orders"), F.sum("delivery_days_count"))
        .toDF("order_month", "revenue", "late_orders", "delivered_orders")
        .withColumn(
            "is_peak", col("revenue") == aggregate_over_all_rows(F.max("revenue"))
        )
    )
    marker = struct(
        "order_month",
        "revenue",
        rounded_percent("late_orders", "delivered_orders").alias("late_pct"),
    )

    def collect_markers(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, marker)))

    annotations = struct(
        collect_markers(col("is_peak")).alias("peak_months"),
        lit(LATE_PCT_LIMIT).alias("late_pct_limit"),
        collect_markers(breaches_limit(LATE_PCT_LIMIT)).alias("breached_months"),
    )
    return national_df.agg(annotations.alias("annotations"))
