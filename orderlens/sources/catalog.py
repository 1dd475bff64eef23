"""Catalog for looking up the sources in a data directory by name."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderlens.session import run_concurrently
from orderlens.sources.csv_exports import CsvExport, export_pattern, open_exports
from orderlens.sources.schemas import (
    LINE_NO,
    WAREHOUSE_SOURCES,
    ExportError,
    get_source,
)
from orderlens.storage import files
from orderlens.storage.scratch import stage


class Sources(Mapping[str, DataFrame]):
    """Typed, lazy DataFrames for the exports in ``data_dir``. Iteration yields the nine warehouse source names.

    A source is read from the Parquet table ``raw_<name>.parquet`` if it exists, otherwise from its CSV export.
    Sources are opened on first use, so a job only requires the files it reads. Sources in the ``newer`` directory
    take precedence, so a partial re-export does not have to include the unchanged ones.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, newer: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self._folders = defaultdict(
            lambda: self.data_dir,
            {name: str(newer) for name in _list_source_names(spark, newer)},
        )
        self.exports: dict[str, CsvExport] = {}
        self._opened: dict[str, DataFrame] = {}
        self._parsed: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def __getitem__(self, name: str) -> DataFrame:
        return self._typed(name)

    def __iter__(self) -> Iterator[str]:
        return (source.name for source in WAREHOUSE_SOURCES)

    def __len__(self) -> int:
        return len(WAREHOUSE_SOURCES)

    def open_all(self) -> Sources:
        """Open all nine sources concurrently. Fails if one is missing, lacks a column or has an unclosed quote."""
        self._open_exports(name for name in self if name not in self._opened)
        run_concurrently(self.spark, self.raw, self)
        return self

    def rereadable(self, name: str) -> DataFrame:
        """Return a typed source for repeated scans. CSV is parsed once and staged; Parquet is read directly."""
        df = self._typed(name)
        with self._locks[name]:
            if name not in self._parsed:
                self._parsed[name] = (
                    stage(df, files.COMPRESSION) if name in self.exports else df
                )
            return self._parsed[name]

    def raw(self, name: str) -> DataFrame:
        """Return a source as exported, with timestamps still as strings."""
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
            return self._opened[name]

    def size(self, name: str) -> int:
        """Return the total size of a source's files in bytes."""
        self.raw(name)
        export = self.exports.get(name)
        return (
            sum(file.size for file in export.files)
            if export
            else files.size(self.spark, self._table(name))
        )

    def listing(self, name: str) -> dict[str, int]:
        """Return a source's ``size`` and a ``checksum`` of its file paths, sizes and mtimes, using metadata only."""
        table_path = self._table(name)
        path = (
            table_path
            if files.exists(self.spark, table_path)
            else export_pattern(self._folders[name], get_source(name))
        )
        try:
            files_df = self.spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
        except AnalysisException:
            # Opening the source raises a more descriptive error.
            self.raw(name)
            raise
        checksum_sql = "bit_xor(xxhash64(path, length, modificationTime)) AS checksum"
        return (
            files_df.selectExpr("coalesce(sum(length), 0) AS size", checksum_sql)
            .first()
            .asDict()
        )

    def most_rows(self, name: str) -> int:
        """Return an upper bound on the row count from CSV line estimates or Parquet footers, without an extra scan."""
        self.raw(name)
        if name in self.exports:
            return sum(file.lines for file in self.exports[name].files)
        return self.spark.read.parquet(self._table(name)).count()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source's Parquet files as a stream of raw rows, including files that arrive later."""
        if not files.exists(self.spark, self._table(name)):
            raise FileNotFoundError(
                f"A stream of {name} needs Parquet files in {self._table(name)}"
            )
        reader = self.spark.readStream.schema(self.raw(name).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source requires a directory or a glob, and the table may be a single file.
        return reader.parquet(
            files.child(self._folders[name], f"{{raw_{name}.parquet}}")
        )

    @contextmanager
    def naming_the_damaged(self) -> Iterator[None]:
        """Re-raise a Spark error that mentions a source file as an :class:`ExportError` for that source."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            error_lines = str(error).splitlines()
            for name in self:
                export = self.exports.get(name)
                paths = (
                    [urlparse(file.uri).path for file in export.files]
                    if export
                    else [f"/raw_{name}.parquet"]
                )
                if reason := next(
                    (
                        line
                        for line in error_lines
                        if any(path in line for path in paths)
                    ),
                    None,
                ):
                    raise ExportError(
                        name, f"is damaged: {reason.lstrip(': ')}"
                    ) from error
            raise

    def _typed(self, name: str) -> DataFrame:
        return get_source(name).typed(self.raw(name))

    def _table(self, name: str) -> str:
        return files.child(self._folders[name], f"raw_{name}.parquet")

    def _open_exports(self, names: Iterable[str]) -> None:
        sources_by_folder = defaultdict(list)
        for name in names:
            if not files.exists(self.spark, self._table(name)):
                sources_by_folder[self._folders[name]].append(get_source(name))
        for folder, sources in sources_by_folder.items():
            self.exports |= open_exports(self.spark, folder, sources)

    def _open(self, name: str) -> DataFrame:
        source = get_source(name)
        table_path = self._table(name)
        if name not in self.exports:
            self._open_exports([name])
        if name in self.exports:
            return self.exports[name].read()
        df = self.spark.read.parquet(table_path)
        source.check(df.columns, table_path)
        if source.ordered and LINE_NO not in df.columns:
            raise ExportError(
                name, f"lacks {LINE_NO}, the position of each row, in {table_path}"
            )
        return df


def _list_source_names(spark: SparkSession, folder: str | None) -> list[str]:
    """List the warehouse sources present in ``folder``. Raises ``FileNotFoundError`` if it contains none."""
    if folder is None:
        return []
    names = [
        source.name
        for source in WAREHOUSE_SOURCES
        if files.exists(spark, files.child(folder, f"raw_{source.name}.parquet"))
        or files.matches_any(spark, export_pattern(folder, source))
    ]
    if not names:
        raise FileNotFoundError(f"{folder} holds no export")
    return names
