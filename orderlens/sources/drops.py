"""CSV drops: small incremental files that arrive after a full export, each with its own column order.

Spark's CSV reader applies one column order to all files in a scan. Drops are therefore loaded as
a table with one row per file (``file_name``, ``source_name``, ``csv_text``), and each task parses
its files into records and fields with built-in functions. The same logic serves batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    url_decode,
    when,
)

from orderlens.sources.schemas import (
    CUSTOMERS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    Source,
    unless_missing,
)
from orderlens.storage import files

DROP_SOURCES = (CUSTOMERS, ORDER_PAYMENTS, ORDER_REVIEWS)

# Possessive quantifiers keep Java's regex engine from recursing, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per drop from ``export_files.parquet``, falling back to the files in ``drops/``."""
    table_path = files.child(data_dir, "export_files.parquet")
    if files.exists(spark, table_path):
        return spark.read.parquet(table_path)
    return _with_file_metadata(
        spark.read.text(files.child(data_dir, "drops"), wholetext=True)
    )


def has_drops(spark: SparkSession, data_dir: str) -> bool:
    return any(
        files.exists(spark, files.child(data_dir, name))
        for name in ("export_files.parquet", "drops")
    )


def create_empty_drops(spark: SparkSession) -> DataFrame:
    return spark.sql(
        "SELECT '' AS file_name, '' AS source_name, '' AS csv_text LIMIT 0"
    )


def read_drops_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per file in ``folder``, picking up new files as they arrive."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _with_file_metadata(reader.text(folder, wholetext=True))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and source names. For example, ``order_payments_2018-09-04.csv`` maps to ``order_payments``."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        regexp_extract(file_name, r"\A[A-Za-z]+(?:_[A-Za-z]+)*", 0).alias(
            "source_name"
        ),
        col("value").alias("csv_text"),
    )


def _text_without_bom() -> Column:
    return when(
        col("csv_text").startswith("\ufeff"), substr("csv_text", lit(2))
    ).otherwise(col("csv_text"))


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def header_names() -> Column:
    """Return a drop's column names in header order."""
    header = regexp_extract(_text_without_bom(), _RECORD_PATTERN, 0)
    return when(header != "", transform(_fields(header), _unquote)).otherwise(
        array().cast("array<string>")
    )


def record_count() -> Column:
    """Count a drop's records, excluding the header and empty lines. Quoted line breaks do not start a new record."""
    return greatest(
        regexp_count(_text_without_bom(), lit(_RECORD_PATTERN)) - 1, lit(0)
    ).cast("long")


def parse_drop_records(drops_df: DataFrame, source: Source) -> DataFrame:
    """Parse a source's drops into typed records, each with its ``file_name`` and ``position`` in the file.

    Files missing a required column are skipped entirely. Non-required columns are ignored.
    """
    required_columns = list(source.required)
    valid_df = (
        drops_df.filter(col("source_name") == source.name)
        .select("file_name", "csv_text", header_names().alias("header"))
        .filter(size(array_except(array(*map(lit, required_columns)), "header")) == 0)
    )
    column_positions = array(
        *(array_position("header", name).cast("int") for name in required_columns)
    )
    records = posexplode(
        regexp_extract_all(_text_without_bom(), lit(_RECORD_PATTERN), 0)
    ).alias("position", "record")
    values = (
        _unquote(try_element_at("fields", col("places")[i])).alias(name)
        for i, name in enumerate(required_columns)
    )
    return source.typed(
        valid_df.select("file_name", "csv_text", column_positions.alias("places"))
        .select("file_name", "places", records)
        .filter(col("position") > 0)
        .select(
            "file_name", "position", "places", _fields(col("record")).alias("fields")
        )
        .select("file_name", "position", *values)
        .selectExpr("file_name", "position", *map(unless_missing, required_columns))
    )
