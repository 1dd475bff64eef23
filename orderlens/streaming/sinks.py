"""Shared streaming utilities: checkpointed writers, an idempotent batch log and lookup tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from orderlens.storage import files
from orderlens.storage.layout import (
    BUCKET_COL,
    NARROW_PAGE_ROWS,
    Layout,
    LookupKeys,
    compute_bucket_count,
)
from orderlens.storage.scratch import create_scratch_folder
from orderlens.storage.table import create_empty_df

BATCH_ID_COL = "batch_id"
LOOKUP_ROW_BYTES = 64


def checkpointed_writer(
    stream: DataFrame, location: str, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", files.child(location, "_checkpoints", name)
    )


def foreach_batch_writer(
    stream: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to ``process_batch``.

    An interrupted batch is replayed on restart.
    """
    return (
        checkpointed_writer(stream, location, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def date_range_filter(
    rows: DataFrame, date_col: str, before: int = 0, after: int | None = 0
) -> Column:
    """Return a predicate for the range of ``date_col`` in ``rows``, extended by ``before`` and ``after`` days.

    There is no upper bound if ``after`` is None. The predicate enables file skipping through Parquet
    statistics, so a batch doesn't scan the full history.
    """
    min_day, max_day = rows.agg(
        unix_date(F.min(date_col)), unix_date(F.max(date_col))
    ).first()
    if min_day is None:
        return lit(False)
    predicate = col(date_col) >= date_from_unix_date(lit(min_day - before))
    return (
        predicate
        if after is None
        else predicate & (col(date_col) <= date_from_unix_date(lit(max_day + after)))
    )


class BatchLog:
    """An append-only table partitioned by micro-batch id. A replayed batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, location: str, name: str, schema_ddl: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = files.child(location, name)
        self.schema = StructType.fromDDL(schema_ddl)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.parquet(
            files.child(self.path, f"{BATCH_ID_COL}={batch_id}"), mode="overwrite"
        )

    def read(self, batch_filter: Column | None = None) -> DataFrame:
        """Return all rows, or only those whose ``batch_id`` matches ``batch_filter``."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        rows = self.spark.read.schema(
            StructType(list(self.schema)).add(BATCH_ID_COL, LongType())
        ).parquet(self.path)
        return (rows if batch_filter is None else rows.filter(batch_filter)).drop(
            BATCH_ID_COL
        )


class LookupTable:
    """A large, narrow, static table joined to each micro-batch. It is written once, bucketed by the join ``key``."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        spark, self._key = rows.sparkSession, key
        path = files.child(create_scratch_folder(spark, "lookup"), "rows")
        self._layout = Layout(
            None,
            key,
            compute_bucket_count(rows.count() * LOOKUP_ROW_BYTES),
            NARROW_PAGE_ROWS,
        )
        self._layout.write(rows, path)
        self._rows = self._layout.read(spark, path, rows.schema)

    def joined(self, batch_df: DataFrame) -> DataFrame:
        """Inner join a micro-batch to the table as a batch join, so Spark can split any keys skewed in that batch.

        Only the buckets containing the batch's keys are read, and for a small batch only the matching pages.
        """
        lookup_keys = LookupKeys(batch_df, self._key)
        return batch_df.join(
            self._layout.find(self._rows, lookup_keys, lookup_keys.keys).drop(
                BUCKET_COL
            ),
            self._key,
        )
