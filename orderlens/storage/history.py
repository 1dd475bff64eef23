"""Log of the changes applied to a table since its last full load, stored next to it rather than in its columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from orderlens.operators.joins import filter_by_keys
from orderlens.operators.summaries import get_latest_per_key
from orderlens.storage import files
from orderlens.storage.scratch import staged
from orderlens.storage.table import StoredTable, create_empty_df


class HistoryLog:
    """An append-only log with idempotent writes. Retrying an interrupted batch appends only the missing rows."""

    def __init__(self, table: StoredTable, name: str, schema: StructType) -> None:
        self._spark = table.spark
        self._path = table.history_folder(name)
        self._schema = schema

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def add_unseen(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Deduplicate on ``key_columns`` and append the rows whose key is not yet in the log."""
        self._append(
            df.dropDuplicates(list(key_columns)).join(
                self.read(), list(key_columns), "left_anti"
            )
        )

    def add_newer(self, df: DataFrame, key: str, order_by: Sequence[str]) -> None:
        """Append the latest row per key by ``order_by``, unless the log already has the same or a newer version."""
        version = struct(*order_by)
        with staged(get_latest_per_key(df, key, order_by)) as latest_df:
            logged_versions_df = (
                filter_by_keys(self.read(), latest_df, key)
                .groupBy(key)
                .agg(F.max(version))
                .toDF("known_key", "known")
            )
            is_stale = (col(key) == col("known_key")) & (version <= col("known"))
            self._append(latest_df.join(logged_versions_df, is_stale, "left_anti"))

    def _append(self, df: DataFrame) -> None:
        df.hint("rebalance").write.parquet(self._path, mode="append")
