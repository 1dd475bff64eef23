"""Product category recommendations per buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, row_number

from orderlens.models import DEFAULT_CUTOFF
from orderlens.operators.joins import union_all
from orderlens.reports.buyers import BUYER_KEY, get_buyer_orders
from orderlens.sources.catalog import Sources
from orderlens.storage.scratch import stage
from orderlens.warehouse.facts import ITEMS, PURCHASED_AT_COL
from orderlens.warehouse.star import StarSchema

CATEGORY_COLUMN = "product_category_name"

# Weight of the global popularity prior, as a pseudo-count of the buyer's own orders.
CROWD_ORDERS = 4


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, top: int = 3
) -> DataFrame:
    """Return the ``top`` categories each buyer is most likely to order from next. Requires the source exports.

    A category's score combines the buyer's order count in it with its share of all buyers: a multinomial
    with global popularity as its prior. Only a buyer's own categories and the ``top`` most popular ones
    can rank high enough, which avoids a cross join of buyers with the whole catalogue.
    """
    sources = Sources(spark, data_dir)
    orders = get_buyer_orders(StarSchema(sources)).filter(
        col(PURCHASED_AT_COL) < lit(cutoff).cast("timestamp_ntz")
    )
    history = stage(
        sources[ITEMS]
        .join(sources["products"].dropna(subset=CATEGORY_COLUMN), "product_id")
        .select("order_id", CATEGORY_COLUMN)
        .distinct()
        .join(orders, "order_id")
        .groupBy(BUYER_KEY, CATEGORY_COLUMN)
        .agg(count("*").alias("own_orders"))
    )
    popularity = stage(history.groupBy(CATEGORY_COLUMN).agg(count("*").alias("buyers")))
    top_categories = [
        row[0]
        for row in popularity.orderBy(desc("buyers"), CATEGORY_COLUMN)
        .limit(top)
        .collect()
    ]
    popular_category = explode(
        array(*map(lit, top_categories)).cast("array<string>")
    ).alias(CATEGORY_COLUMN)
    score = col("own_orders") * history.count() + CROWD_ORDERS * col("buyers")
    rank_window = Window.partitionBy(BUYER_KEY).orderBy(score.desc(), CATEGORY_COLUMN)
    return (
        union_all(
            [
                history,
                history.select(BUYER_KEY, popular_category, lit(0).alias("own_orders")),
            ]
        )
        .groupBy(BUYER_KEY, CATEGORY_COLUMN)
        .agg(F.max("own_orders").alias("own_orders"))
        .join(popularity, CATEGORY_COLUMN)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(BUYER_KEY, col("position").cast("long"), CATEGORY_COLUMN)
    )
