"""Streaming jobs for reviews: deduplication, and detection of low scores soon after a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, floor
from pyspark.sql.streaming import DataStreamWriter

from orderlens.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    elapsed_seconds,
    parse_time,
)
from orderlens.operators.joins import join_lookup, filter_by_keys, union_all
from orderlens.sources.catalog import Sources
from orderlens.sources.schemas import ORDER_REVIEWS, ORDERS
from orderlens.storage.scratch import resolve_output_folder
from orderlens.streaming.sinks import (
    BATCH_ID_COL,
    BatchLog,
    run_available_now,
    date_range_filter,
    foreach_batch_writer,
)
from orderlens.warehouse.facts import LOW_SCORE, PURCHASED_AT_COL, REVIEWS

ANSWERED_AT_COL = "review_answer_timestamp"
MATCH_WINDOW_DAYS = 30


def distinct_reviews_log(spark: SparkSession, location: str) -> BatchLog:
    schema = """review_id string, order_id string, review_score bigint, review_comment_message string,
        review_creation_date string, review_answer_timestamp string, answer_date date"""
    return BatchLog(spark, location, "distinct_reviews", schema)


def review_dedup_writer(reviews: DataFrame, location: str) -> DataStreamWriter:
    """Build a writer that deduplicates a raw review stream. Rows are duplicates only if all raw values are equal.

    Duplicates share an answer date and review ID, so each batch reads only the stored reviews in its
    date range and compares only those with a matching ID.
    """
    reviews_log = distinct_reviews_log(reviews.sparkSession, location)
    columns = list(ORDER_REVIEWS.required)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(*columns).withColumn(
            "answer_date", parse_time(ANSWERED_AT_COL).cast("date")
        )
        deduped_df = incoming_df.distinct()
        if batch_id > 0:
            date_filter = (
                date_range_filter(incoming_df, "answer_date")
                | col("answer_date").isNull()
            )
            stored_df = filter_by_keys(
                reviews_log.read(col(BATCH_ID_COL) < batch_id).filter(date_filter),
                batch_df,
                "review_id",
            )
            deduped_df = join_lookup(
                deduped_df, stored_df.select(*columns), columns, "left_anti"
            )
        reviews_log.append(deduped_df, batch_id)

    return foreach_batch_writer(reviews, location, reviews_log.name, deduplicate_batch)


def stream_review_dedup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return daily review counts and average scores, excluding duplicates no matter how late they arrive."""
    location = resolve_output_folder(spark, location)
    run_available_now(
        review_dedup_writer(
            Sources(spark, data_dir).stream(REVIEWS, files_per_batch), location
        )
    )
    return (
        distinct_reviews_log(spark, location)
        .read()
        .groupBy("answer_date")
        .agg(
            count("*").alias("reviews"),
            count_if(col("review_score") <= LOW_SCORE).alias("low_reviews"),
            avg("review_score").alias("avg_score"),
        )
    )


def review_matches_log(spark: SparkSession, location: str) -> BatchLog:
    schema = f"""order_id string, review_id string, review_score bigint, {PURCHASED_AT_COL} timestamp_ntz,
        {ANSWERED_AT_COL} timestamp_ntz, hours_after_purchase bigint"""
    return BatchLog(spark, location, "review_matches", schema)


def _match_reviews_to_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    seconds_after_purchase = elapsed_seconds(PURCHASED_AT_COL, ANSWERED_AT_COL)
    return (
        reviews.select(
            "order_id", "review_id", "review_score", col("time").alias(ANSWERED_AT_COL)
        )
        .join(
            orders.select("order_id", col("time").alias(PURCHASED_AT_COL)), "order_id"
        )
        .filter(seconds_after_purchase.between(0, MATCH_WINDOW_DAYS * SECONDS_PER_DAY))
        .withColumn(
            "hours_after_purchase", floor(seconds_after_purchase / SECONDS_PER_HOUR)
        )
    )


def review_match_writer(
    orders: DataFrame, reviews: DataFrame, location: str
) -> DataStreamWriter:
    """Build a writer that joins raw order and review streams, regardless of arrival order or delay.

    Both inputs are logged. Each batch joins its reviews to all orders so far and its orders to earlier
    reviews, so every match is emitted once. Only dates within the match window are read.
    """
    schema = "order_id string, review_id string, review_score bigint, time timestamp_ntz, day date"
    events_log = BatchLog(orders.sparkSession, location, "review_match_inputs", schema)
    matches_log = review_matches_log(orders.sparkSession, location)
    low_reviews = ORDER_REVIEWS.typed(reviews).filter(col("review_score") <= LOW_SCORE)
    events = union_all(
        [
            ORDERS.typed(orders).select(
                "order_id", col(PURCHASED_AT_COL).alias("time")
            ),
            low_reviews.select(
                "order_id",
                "review_id",
                "review_score",
                col(ANSWERED_AT_COL).alias("time"),
            ),
        ]
    )
    is_order = col("review_score").isNull()

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_log.append(
            batch_df.dropna(subset=["order_id", "time"]).withColumn(
                "day", date_of("time")
            ),
            batch_id,
        )
        new_events = events_log.read(col(BATCH_ID_COL) == batch_id)
        new_orders = new_events.filter(is_order)
        new_reviews = new_events.filter(~is_order)
        matches = _match_reviews_to_orders(new_orders, new_reviews)
        if batch_id > 0:
            earlier_events = events_log.read(col(BATCH_ID_COL) < batch_id)
            earlier_orders = earlier_events.filter(
                is_order
                & date_range_filter(new_reviews, "day", before=MATCH_WINDOW_DAYS)
            )
            earlier_reviews = earlier_events.filter(
                ~is_order
                & date_range_filter(new_orders, "day", after=MATCH_WINDOW_DAYS)
            )
            matches = union_all(
                [
                    matches,
                    _match_reviews_to_orders(earlier_orders, new_reviews),
                    _match_reviews_to_orders(new_orders, earlier_reviews),
                ]
            )
        matches_log.append(matches, batch_id)

    return foreach_batch_writer(events, location, matches_log.name, match_batch)


def stream_review_match(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return low-score reviews answered within 30 days of purchase, while support can still resolve the issue."""
    sources = Sources(spark, data_dir)
    location = resolve_output_folder(spark, location)
    orders, reviews = (
        sources.stream(name, files_per_batch) for name in ("orders", REVIEWS)
    )
    run_available_now(review_match_writer(orders, reviews, location))
    return review_matches_log(spark, location).read()
