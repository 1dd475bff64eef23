"""A plain Parquet table with crash-safe overwrites and upserts.

Parquet folders have no transactions, and Spark's overwrite deletes before it writes. New data is therefore
written to a staging folder first and recorded in a one-line state file. Only then is the old data deleted and
the staged files moved in, so each row is written once. An interrupted commit is resumed from the state file.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlens.functions import quoted
from orderlens.operators.joins import (
    build_bloom_filter,
    key_hash,
    join_lookup,
    filter_by_keys,
    apply_bloom_filter,
    union_all,
)
from orderlens.session import run_concurrently
from orderlens.storage import files
from orderlens.storage.key_index import KeyIndex
from orderlens.storage.layout import POINT_LOOKUP_KEYS, Layout, Partition, LookupKeys
from orderlens.storage.scratch import staged

# Every merge adds files to a table's key index, so the index is rebuilt after this many merges.
MERGES_PER_INDEX = 200
# The state file is padded so its size encodes the commit count modulo this value, visible from a file listing alone.
_MOVES_CYCLE = 1021


class IncompleteTableError(RuntimeError):
    """The table was never loaded, or an interrupted write must be recovered first."""


@dataclass(frozen=True)
class _TableState:
    schema_json: str | None = None
    layout: Layout = Layout()
    load_id: str = "first"
    load_notes: dict | None = None
    pending_rows: str | None = None
    # None means the whole table.
    pending_partitions: Sequence[Partition] | None = None
    emptied: bool = False
    # Commit count: the number of times staged files have been moved into the table.
    moves: int = 0
    # None if the key index is missing or stale.
    merges_since_indexed: int | None = None
    batch_id: int | None = None
    catalog_name: str | None = None
    # The state prepared by a multi-table load. It takes effect once the commit marker file ``go_ahead`` exists.
    successor: dict | None = None
    go_ahead: str | None = None

    @classmethod
    def parse(cls, fields: dict) -> _TableState:
        return cls(**{**fields, "layout": Layout(**fields["layout"])})

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def columns(self) -> list[str]:
        return list(map(quoted, self.schema.names))

    @property
    def is_indexed(self) -> bool:
        return bool(self.layout.partition_by and self.layout.key)


class StoredTable:
    """The Parquet table ``name`` stored under ``location``.

    The remaining arguments define the :class:`Layout` applied by a full load. Reads and merges use
    the layout of the last load. The layout never affects the columns or their order.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        partition_by: str | None = None,
        key: str | None = None,
        buckets: int = 1,
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = files.child(location, name)
        self._layout = Layout(partition_by, key, buckets, clustered=clustered)
        self._side_folder = files.child(location, "_state", name)
        self._state_file = files.child(self._side_folder, "state.json")

    def exists(self) -> bool:
        """Return whether a full load has completed."""
        return self._state().schema_json is not None

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the latest write came from this micro-batch, which a restarted stream will replay."""
        return self._settled(self._state()).batch_id == batch_id

    def load_notes(self) -> dict | None:
        """Return the result of the last full load's ``check`` callback."""
        return self._loaded_state().load_notes

    def history_folder(self, name: str) -> str:
        """Return a folder for the changes applied since the last full load. Each load starts a new one."""
        return files.child(
            self._side_folder, f"since-{self._loaded_state().load_id}", name
        )

    def helper(self, name: str, key: str, buckets: int) -> StoredTable:
        """Return an auxiliary table used only for merges into this one. It persists across full loads."""
        return StoredTable(
            self.spark,
            files.child(self._side_folder, "helpers"),
            name,
            None,
            key,
            buckets,
        )

    def read(self) -> DataFrame:
        """Return the current rows, even if the last write was interrupted."""
        state = self._loaded_state()
        if state.layout.clustered and state.pending_rows is None:
            # Without write access to the catalog, fall back to an unbucketed read of the same rows.
            with suppress(AnalysisException):
                return state.layout.read_clustered(self.spark, self.path, state.schema)
        rows = self._current(state)
        return rows.selectExpr(*state.columns) if state.layout.folders else rows

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match a value in the single-column DataFrame ``keys``.

        A lookup on the table's key reads only the matching partitions, and for small key sets only the matching pages.
        """
        state, (key,) = self._loaded_state(), keys.columns
        if key != state.layout.key:
            return filter_by_keys(self.read(), keys, key)
        lookup = LookupKeys(
            keys.withColumn(key, col(key).cast(state.schema[key].dataType)), key
        )
        key_partitions = (
            self._index().places(lookup) if state.is_indexed else lookup.keys
        )
        return state.layout.find(
            self._current(state), lookup, key_partitions
        ).selectExpr(*state.columns)

    def live_query(self, column_filter: Callable[[str], object] = bool) -> str:
        """Build a SQL query for the selected columns that lists the files on every run, so it sees later writes.

        The query lists the state file before the data files and reads it after them. If a commit moved files in at
        any point in between, it fails rather than return incomplete results.
        """
        fields = (
            field for field in self._loaded_state().schema if column_filter(field.name)
        )
        columns = (
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in fields
        )
        error_expr = f"raise_error('New content is being moved into {self.name}; ask again, or rerun the stopped job')"
        is_unchanged = (
            f"(octet_length(value) - _metadata.file_size) % {_MOVES_CYCLE} = 0"
        )
        is_consistent = f"bool_and(if(get_json_object(value, '$.pending_rows') IS NULL AND {is_unchanged}, true, {error_expr}))"
        table_path, state_path = (
            quoted(files.qualify_path(self.spark, path))
            for path in (self.path, self._state_file)
        )
        guard_cte = (
            f"WITH guard AS (SELECT {is_consistent} AS is_whole FROM text.{state_path})"
        )
        return f"{guard_cte} SELECT {', '.join(columns)} FROM parquet.{table_path} WHERE (SELECT is_whole FROM guard)"

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Replace the schema and all rows. If computing the rows fails, the table is left unchanged."""
        self.replace_together([self], lambda name: rows, batch_id=batch_id)
        return self

    @staticmethod
    def replace_together(
        tables: Sequence[StoredTable],
        build: Callable[[str], DataFrame],
        check: Callable[[], dict | None] = lambda: None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically replace every table with ``build(name)``: stage them all, run ``check``, then commit.

        A single marker file commits all the tables, so after a crash at any point they are either all old or all new.
        """
        spark = tables[0].spark
        staging = files.ManagedFolder(spark, tables[0]._side_folder, "pending")
        try:
            pending_states = run_concurrently(
                spark,
                lambda table: table._draft(build(table.name), staging.path),
                tables,
            )
            check_result = check()
        except BaseException:
            staging.remove()
            raise
        states = {
            table: replace(state, load_notes=check_result, batch_id=batch_id)
            for table, state in zip(tables, pending_states)
        }
        if len(tables) > 1:
            commit_marker = files.child(staging.path, "go-ahead")
            run_concurrently(
                spark,
                lambda table: table._announce(states[table], commit_marker),
                tables,
            )
            files.write_line(spark, commit_marker, "")
        # Live queries check each table's own state, so all tables must be marked pending before any is published.
        run_concurrently(spark, lambda table: table._save(states[table]), tables)
        run_concurrently(spark, lambda table: table._publish(states[table]), tables)
        staging.remove()

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions``, or the whole table by default, with ``rows``.

        The rows may derive from the table itself. A listed partition with no rows is dropped, and
        the files of all other partitions are left untouched.
        """
        state = self._loaded_state()
        if state.pending_rows is not None:
            raise IncompleteTableError(
                f"A write to {self.path} stopped halfway; call recover() first"
            )
        self._rewrite(
            rows,
            partitions,
            replace(state, batch_id=batch_id, merges_since_indexed=None),
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        keep: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows`` on ``keys``, creating the table if it does not exist.

        A row that fails ``keep`` acts as a delete. Only partitions that gain or lose a row are rewritten. If the
        merge keys include the table's key or determine the partition, no other partitions are read.
        """
        keep = lit(True) if keep is None else keep
        if not self.exists():
            self.replace(rows.filter(keep), batch_id)
            return
        with staged(rows) as incoming_df:
            self.recover()
            partitions = self._touched(incoming_df, keys)
            state = replace(self._state(), batch_id=batch_id)
            stored_df = (
                self._current(state)
                .filter(state.layout.within(partitions))
                .selectExpr(*state.columns)
            )
            self._rewrite(
                _exclude_incoming_keys(stored_df, incoming_df, keys).unionByName(
                    incoming_df.filter(keep)
                ),
                partitions,
                state,
            )

    def recover(self) -> None:
        """Complete an interrupted write, if there is one."""
        self._settled(self._state())

    def register(self, catalog_name: str) -> None:
        """Register the table in the Spark catalog. Every later write refreshes the entry."""
        state = replace(self._settled(self._loaded_state()), catalog_name=catalog_name)
        self._declare(state)
        self._save(state)

    def _state(self) -> _TableState:
        line = files.first_line(self.spark, self._state_file)
        state = _TableState.parse(json.loads(line)) if line else _TableState()
        return (
            _TableState.parse(state.successor)
            if state.successor and files.exists(self.spark, state.go_ahead)
            else state
        )

    def _loaded_state(self) -> _TableState:
        state = self._state()
        if state.schema_json is None:
            raise IncompleteTableError(
                f"{self.path} has no complete load; run the load (again)"
            )
        return state

    def _save(self, state: _TableState) -> _TableState:
        line = json.dumps(asdict(state))
        files.write_line(
            self.spark,
            self._state_file,
            line + " " * ((state.moves - len(line)) % _MOVES_CYCLE),
        )
        return state

    def _current(self, state: _TableState) -> DataFrame:
        def read_path(path: str) -> DataFrame:
            if state.pending_rows and not files.exists(self.spark, path):
                return create_empty_df(
                    self.spark, state.layout.stored_schema(state.schema)
                )
            return state.layout.read(self.spark, path, state.schema)

        if state.pending_rows is None:
            return read_path(self.path)
        if state.emptied:
            return read_path(self.path).unionByName(read_path(state.pending_rows))
        if state.pending_partitions is None:
            return read_path(state.pending_rows)
        unchanged_df = read_path(self.path).filter(
            ~state.layout.within(state.pending_partitions)
        )
        return unchanged_df.unionByName(read_path(state.pending_rows))

    def _index(self) -> KeyIndex:
        """Return the key index, building it lazily on the first lookup or merge after a load.

        A table that only receives full loads therefore never builds one.
        """
        state = self._state()
        index = KeyIndex(
            self.spark,
            files.child(self._side_folder, "keys"),
            state.layout,
            state.schema,
        )
        if state.merges_since_indexed is None:
            index.rebuild(self._current(state))
            self._save(replace(state, merges_since_indexed=0))
        return index

    def _touched(self, incoming_df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Return the partitions that gain or lose rows in a merge, and add new key locations to the index."""
        state = self._state()
        layout = state.layout
        if state.is_indexed and layout.key in keys:
            index = self._index()
            merge_count = (state.merges_since_indexed or 0) + 1
            with staged(
                index.places(LookupKeys(incoming_df, layout.key))
            ) as key_partitions:
                index.add(incoming_df, key_partitions)
                self._save(
                    replace(
                        state,
                        merges_since_indexed=(
                            merge_count if merge_count < MERGES_PER_INDEX else None
                        ),
                    )
                )
                return layout.partitions(union_all([incoming_df, key_partitions]))
        if state.is_indexed:
            self._save(replace(state, merges_since_indexed=None))
        if {layout.partition_by, layout.key} <= {None, *keys}:
            return layout.partitions(incoming_df)
        return layout.partitions(
            union_all([incoming_df, filter_by_keys(self.read(), incoming_df, *keys)])
        )

    def _draft(self, rows: DataFrame, staging_folder: str) -> _TableState:
        pending_path = files.child(staging_folder, self.name)
        layout = self._layout
        layout.write(rows, pending_path)
        if layout.folders and not files.has_data(self.spark, pending_path):
            # Write an empty file so that readers can still infer the schema.
            partition_path = files.child(
                pending_path, *layout.folder_names([None] * len(layout.folders))
            )
            create_empty_df(self.spark, rows.schema).drop(
                *layout.folders
            ).write.parquet(partition_path)
        previous = self._state()
        state = _TableState(
            rows.schema.json(),
            layout,
            uuid.uuid4().hex,
            moves=previous.moves,
            catalog_name=previous.catalog_name,
        )
        return replace(
            state,
            pending_rows=pending_path,
            emptied=not files.exists(self.spark, self.path),
        )

    def _announce(self, state: _TableState, commit_marker: str) -> None:
        self._save(
            replace(self._state(), successor=asdict(state), go_ahead=commit_marker)
        )

    def _publish(self, state: _TableState) -> None:
        self._settled(state)

    def _rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None,
        state: _TableState,
    ) -> None:
        staging = files.ManagedFolder(self.spark, self._side_folder, "pending")
        pending_path = files.child(staging.path, self.name)
        state.layout.write(rows.selectExpr(*state.columns), pending_path)
        state = replace(
            state,
            pending_rows=pending_path,
            pending_partitions=partitions and list(partitions),
        )
        self._publish(self._save(state))
        staging.remove()

    def _settled(self, state: _TableState) -> _TableState:
        """Commit any pending write: delete the old data, then move in the new files. Both steps are safe to retry."""
        if state.pending_rows is None:
            return state
        if not state.emptied:
            self._empty_pending_partitions(state)
            state = self._save(replace(state, emptied=True))
        files.move_data_files(self.spark, state.pending_rows, self.path)
        committed = replace(
            state,
            pending_rows=None,
            pending_partitions=None,
            emptied=False,
            moves=state.moves + 1,
        )
        return self._finish(committed)

    def _empty_pending_partitions(self, state: _TableState) -> None:
        # Overwriting with an empty DataFrame leaves no data files, as long as the write is partitioned.
        empty_df = self.spark.sql("SELECT 0 AS value, 0 AS part LIMIT 0")

        def truncate_partition(partition: Partition) -> None:
            folder = files.child(self.path, *state.layout.folder_names(partition))
            if files.exists(self.spark, folder):
                empty_df.write.option("partitionOverwriteMode", "static").parquet(
                    folder, "overwrite", "part"
                )

        run_concurrently(
            self.spark,
            truncate_partition,
            [()] if state.pending_partitions is None else state.pending_partitions,
        )

    def _finish(self, state: _TableState) -> _TableState:
        self._save(state)
        if state.catalog_name and self.spark.catalog.tableExists(state.catalog_name):
            self._declare(state)
        return state

    def _declare(self, state: _TableState) -> None:
        """Recreate the table's catalog entry.

        Spark puts partition columns last, so a partitioned table is exposed as a view over ``<name>_files``.
        """
        name = state.catalog_name
        table_name = (
            f"{name}_files"
            if state.layout.folders and not state.layout.clustered
            else name
        )
        for entry in {name, table_name}:
            self._forget(entry)
        state.layout.declare(self.spark, table_name, self.path, state.schema)
        if table_name != name:
            self.spark.sql(
                f"CREATE VIEW {name} AS SELECT {', '.join(state.columns)} FROM {table_name}"
            )

    def _forget(self, name: str) -> None:
        if self.spark.catalog.tableExists(name):
            # Dropping an external table removes only its metadata; dropping a managed table would delete its data.
            if (table_type := self.spark.catalog.getTable(name).tableType) not in (
                "EXTERNAL",
                "VIEW",
            ):
                raise ValueError(f"{name} exists and is not an external table")
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _exclude_incoming_keys(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join stored rows with incoming keys. For large batches, only rows that pass a Bloom filter are shuffled."""
    incoming_keys = incoming_df.select(*keys).distinct()
    if (
        incoming_keys.dtypes != stored_df.select(*keys).dtypes
        or incoming_df.count() <= POINT_LOOKUP_KEYS
    ):
        return join_lookup(stored_df, incoming_keys, keys, "left_anti")
    hash_col = key_hash(*keys)
    bloom_filter = build_bloom_filter(incoming_df, hash_col)
    false_positives = join_lookup(
        apply_bloom_filter(stored_df, bloom_filter, hash_col),
        incoming_keys.hint("merge"),
        keys,
        "left_anti",
    )
    return apply_bloom_filter(
        stored_df, bloom_filter, hash_col, "left_anti"
    ).unionByName(false_positives)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
