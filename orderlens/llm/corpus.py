"""Shared operator helpers: reading tables, splitting words, deduplicating by id and materializing results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)

from orderlens.functions import quoted
from orderlens.operators.joins import join_lookup
from orderlens.storage.files import child
from orderlens.storage.scratch import stage, staged

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose JSON representation sorts last.

    Operators that reference documents by id call this first. Duplicate detection reads only the id column,
    and only rows with duplicate ids are compared.
    """
    valid = rows.filter(col(id_column).isNotNull())
    dup_ids = valid.groupBy(id_column).count().filter("count > 1").select(id_column)
    if dup_ids.isEmpty():
        return valid
    dup_ids = stage(dup_ids)
    record = struct(*map(quoted, rows.columns))
    deduped = (
        valid.join(dup_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(max_by(record, to_json(record)))
    )
    unique_rows = valid.join(dup_ids, id_column, "left_anti").select(
        *map(quoted, rows.columns)
    )
    return unique_rows.union(deduped.toDF("id", "row").select("row.*"))


def exclude_ids(
    rows: DataFrame, excluded_ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Anti-join ``rows`` against ``excluded_ids``, preserving the input columns."""
    filtered = rows.join(
        written(excluded_ids.select(id_column)), id_column, "left_anti"
    )
    return filtered.select(*map(quoted, rows.columns))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each job's shuffle files as soon as the job finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and return the copy, cleaning up upstream shuffle files immediately."""
    with releasing_shuffles(rows.sparkSession):
        return stage(rows)


@contextmanager
def written_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`written`, but delete the copy on exit. Use for large intermediate results."""
    with ExitStack() as stack:
        with releasing_shuffles(rows.sparkSession):
            materialized = stack.enter_context(staged(rows))
        yield materialized


def find_duplicate_keys(doc_keys: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``key``) rows with a duplicate key, plus its ``occurrences`` and lowest doc_id (``leader``).

    Hot keys are partially aggregated before the shuffle and split again in the join to handle skew.
    """
    key_counts = doc_keys.groupBy("key").agg(
        count("*").alias("occurrences"), F.min("doc_id").alias("leader")
    )
    return join_lookup(
        doc_keys, written(key_counts.filter("occurrences > 1")), ["key"], "inner"
    )
