"""Secondary index for finding a key's partitions when they cannot be derived from it, e.g. order ID to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.operators.joins import join_lookup
from orderlens.storage.layout import BUCKET_COL, NARROW_PAGE_ROWS, Layout, LookupKeys


class KeyIndex:
    """An index of (key, partition value) entries, stored at ``path`` and organized by key only.

    An entry is added before its row is written and is kept if the row moves to another partition. A lookup may return
    a stale partition, which costs an extra page read, but never misses one, even after an interrupted write.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_layout: Layout, schema: StructType
    ) -> None:
        self._spark, self._path = spark, path
        self._layout = Layout(
            None, table_layout.key, table_layout.buckets, NARROW_PAGE_ROWS
        )
        self._schema = StructType(
            [schema[table_layout.key], schema[table_layout.partition_by]]
        )

    def rebuild(self, table_df: DataFrame) -> None:
        self._layout.write(self._pairs(table_df), self._path)

    def places(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the (key, partition value) entries for ``lookup_keys``."""
        index_df = self._layout.read(self._spark, self._path, self._schema)
        return self._layout.find(index_df, lookup_keys, lookup_keys.keys).drop(
            BUCKET_COL
        )

    def add(self, df: DataFrame, existing_df: DataFrame) -> None:
        """Append the index entries for ``df`` that are not already in ``existing_df``."""
        self._layout.write(
            join_lookup(self._pairs(df), existing_df, self._schema.names, "left_anti"),
            self._path,
            "append",
        )

    def _pairs(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).distinct()
