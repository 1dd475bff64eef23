"""Extract step of a full load: scan each source completely and collect row counts during the scan."""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from orderlens.session import run_concurrently
from orderlens.sources.catalog import Sources

# Both fact tables read these sources. At or above this size, staging an export is cheaper than parsing it twice.
SHARED_SOURCES = ("orders", "order_items")
STAGED_BYTES = 16 << 20

# An export is considered small if it makes up at most this fraction of the load's bytes.
SMALL_SHARE = 1 / 32

# monotonically_increasing_id() starts at a multiple of 2^33 in every task.
_TASK_START_IDS_SQL = f"collect_list(if(_row % {1 << 33} = 0, _row, NULL))"
_ROW_COUNT_SQL = f"if(size({_TASK_START_IDS_SQL}) = size(array_distinct({_TASK_START_IDS_SQL})), count(*), NULL) AS rows"


class Extract(Sources):
    """The nine sources in ``data_dir`` for one load. Filters are not pushed below the count, so it covers every row."""

    def __init__(
        self, spark: SparkSession, data_dir: str, newer: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, newer)
        self._tallies = {name: Observation() for name in self}

    def __getitem__(self, name: str) -> DataFrame:
        should_stage = name in SHARED_SOURCES and self.size(name) >= STAGED_BYTES
        return self.rereadable(name) if should_stage else super().__getitem__(name)

    def read_small_exports(self) -> None:
        """Fully scan the small CSV exports of a large load up front, to fail fast if one is malformed."""
        sizes = {name: self.size(name) for name in self.exports}
        if (total_bytes := sum(sizes.values())) >= STAGED_BYTES:
            small_exports = [
                name
                for name, size in sizes.items()
                if size <= total_bytes * SMALL_SHARE
            ]
            run_concurrently(
                self.spark, lambda name: self.raw(name).count(), small_exports
            )

    def rows_read(self) -> dict[str, int]:
        """Return the row count of each source. Call this after the tables have been built.

        Counts come from metrics observed during the build. A source is rescanned only if Spark optimized its scan
        away (e.g. in a join with an empty source), or if executor loss caused a task to be counted twice.
        """
        return {name: self._rows(name) for name in self}

    def _open(self, name: str) -> DataFrame:
        numbered_df = (
            super()._open(name).selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        return numbered_df.observe(self._tallies[name], expr(_ROW_COUNT_SQL)).drop(
            "_row"
        )

    def _rows(self, name: str) -> int:
        with suppress(Py4JJavaError):
            if (row_count := self._tallies[name].get.get("rows")) is not None:
                return row_count
        return self.raw(name).count()
