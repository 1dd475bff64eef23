"""Physical table layout: partitioning, bucketing, Parquet page sizing and data skipping for key lookups."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit
from pyspark.sql.types import StructType

from orderlens.operators.joins import (
    build_bloom_filter,
    key_hash,
    filter_by_keys,
    apply_bloom_filter,
    union_all,
)
from orderlens.storage.files import COMPRESSION, qualify_path

BUCKET_COL = "key_bucket"
BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 4096

# A point lookup reads one page per key and column.
PAGE_ROWS, NARROW_PAGE_ROWS = 512, 128
POINT_LOOKUP_KEYS = 1_000
POINT_LOOKUP_SCANS = 32

# For longer IN lists, Parquet's page index filters only on the min/max range.
_EXACT_IN_VALUES = 10
# Spark's partition directory naming: the placeholder for null, and the characters escaped as %XX.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

Partition = Sequence[str | None]


def compute_bucket_count(size_bytes: float) -> int:
    """Return the power-of-two bucket count that keeps buckets under ``BUCKET_BYTES``, up to ``MAX_BUCKETS``."""
    return min(1 << int(size_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)


class LookupKeys:
    """The distinct values of ``key`` in ``rows``. Small sets (``are_few``) are pushed down to the Parquet reader."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.keys = rows.select(key).distinct()
        collected_keys = self.keys.limit(POINT_LOOKUP_KEYS + 1).toArrow()
        self.are_few = len(collected_keys) <= POINT_LOOKUP_KEYS
        if self.are_few:
            self.keys = rows.sparkSession.createDataFrame(
                collected_keys, self.keys.schema
            )


@dataclass(frozen=True)
class Layout:
    """A layout partitioned by the string column ``partition_by``, then split into ``buckets`` by a hash of ``key``.

    Both levels are optional. If ``key`` is set, files are sorted by it and use small pages. A bucket-only layout can
    be ``clustered``, which exposes the bucketing to Spark's planner so that a join on the key shuffles only the other
    side. Spark cannot split a skewed key in such a join.
    """

    partition_by: str | None = None
    key: str | None = None
    buckets: int = 1
    page_rows: int = PAGE_ROWS
    clustered: bool = False

    @property
    def folders(self) -> list[str]:
        """The partition columns, in directory order. Together, their values identify a partition."""
        return [
            name
            for name in (self.partition_by, self.buckets > 1 and BUCKET_COL)
            if name
        ]

    def stored_schema(self, schema: StructType) -> StructType:
        return (
            StructType(list(schema)).add(BUCKET_COL, "string")
            if self.buckets > 1
            else schema
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if bucketed. Clustered layouts use Spark's native bucketing and shuffle hash."""
        bucket_expr = f"string(pmod({'hash' if self.clustered else 'xxhash64'}({self.key}), {self.buckets})) AS {BUCKET_COL}"
        return rows.selectExpr("*", bucket_expr) if self.buckets > 1 else rows

    def partitions(self, rows: DataFrame) -> list[Partition]:
        return (
            list(
                map(tuple, self.placed(rows).select(*self.folders).distinct().collect())
            )
            if self.folders
            else [()]
        )

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate on the given partitions that Spark can use for partition pruning."""
        labels = [
            "/".join(value or "" for value in partition) for partition in partitions
        ]
        values = (coalesce(name, lit("")) for name in self.folders)
        return concat_ws("/", *values).isin(labels)

    def folder_names(self, partition: Partition) -> list[str]:
        values = (
            _ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION
            )
            for value in partition
        )
        return [f"{name}={value}" for name, value in zip(self.folders, values)]

    def write(self, rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        rows = self.placed(rows)
        options = {"partitionOverwriteMode": "static", "compression": COMPRESSION}
        options["parquet.compression.codec.zstd.level"] = 1
        if self.folders or self.key:
            # Rebalance by partition to avoid small files; Spark still splits oversized partitions.
            rows = (
                rows.selectExpr("*", "0 AS _all")
                .hint("rebalance", *self.folders or ["_all"])
                .drop("_all")
            )
        if self.key:
            rows = rows.sortWithinPartitions(*self.folders, self.key)
            options |= {
                "parquet.page.row.count.limit": self.page_rows,
                "parquet.dictionary.page.size": 64 << 10,
            }
        writer = (
            rows.write.format("parquet")
            .mode(mode)
            .partitionBy(self.folders)
            .options(**options)
        )
        if not self.clustered:
            writer.save(path)
            return
        with _temporary_catalog_table(rows.sparkSession) as name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key)
            writer.saveAsTable(name, path=qualify_path(rows.sparkSession, path))

    def declare(
        self, spark: SparkSession, name: str, path: str, schema: StructType
    ) -> None:
        """Register the files in the Spark catalog as the external table ``name``."""
        if self.clustered:
            # Only non-empty files have a bucket ID in their name, following an underscore.
            layout_ddl = "OPTIONS (recursiveFileLookup true, pathGlobFilter '*_*')"
            layout_ddl += f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        else:
            schema = self.stored_schema(schema)
            layout_ddl = (
                f"PARTITIONED BY ({', '.join(self.folders)})" if self.folders else ""
            )
        statement = f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {layout_ddl} LOCATION :path"
        spark.sql(statement, {"path": qualify_path(spark, path)})
        if self.folders and not self.clustered:
            spark.catalog.recoverPartitions(name)

    def read_clustered(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        with _temporary_catalog_table(spark) as name:
            self.declare(spark, name, path, schema)
            return spark.table(name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return spark.read.schema(self.stored_schema(schema)).parquet(path)

    def find(
        self, stored_df: DataFrame, lookup: LookupKeys, key_partitions: DataFrame
    ) -> DataFrame:
        """Return the rows of ``stored_df`` whose key is in ``lookup``.

        ``key_partitions`` maps each key to its ``partition_by`` values, and only those partitions are read. For small
        key sets, each scan pushes down only the keys in its partitions, which skips the other pages. For large sets,
        a Bloom filter drops non-matching rows before the shuffle.
        """
        if not lookup.are_few:
            hash_col = key_hash(self.key)
            pruned_df = stored_df.filter(self.within(self.partitions(key_partitions)))
            keys = lookup.keys.select(
                col(self.key).cast(stored_df.schema[self.key].dataType)
            )
            return filter_by_keys(
                apply_bloom_filter(
                    pruned_df, build_bloom_filter(keys, hash_col), hash_col
                ),
                keys,
                self.key,
            )
        keys = defaultdict(list)
        for key, *partition in (
            self.placed(key_partitions).select(self.key, *self.folders).collect()
        ):
            keys[tuple(partition)].append(key)
        scans = (
            list(keys)[offset::POINT_LOOKUP_SCANS]
            for offset in range(min(len(keys), POINT_LOOKUP_SCANS) or 1)
        )
        return union_all(
            stored_df.filter(
                self.within(scan)
                & _build_in_filter(
                    self.key, [key for part in scan for key in keys[part]]
                )
            )
            for scan in scans
        )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only reads and writes bucketed data through the catalog.

    The table is dropped on exit, leaving its files in place.
    """
    name = f"orderlens_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _build_in_filter(column: str, values: Sequence) -> Column:
    if None in values:
        return isnull(column) | _build_in_filter(
            column, [value for value in values if value is not None]
        )
    if len(values) <= _EXACT_IN_VALUES:
        return col(column).isin(values)
    return _build_in_filter(column, values[::2]) | _build_in_filter(
        column, values[1::2]
    )
