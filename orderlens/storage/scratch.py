"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.storage.files import ManagedFolder, child


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A single-machine session falls back on its warehouse folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return child(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is removed when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"orderlens-{label}")
    folder.remove_on_exit()
    return folder.path


def resolve_output_folder(spark: SparkSession, location: str | None) -> str:
    """Return a job's output folder: ``location`` if given, otherwise a scratch folder for a trial run."""
    return str(location) if location else create_scratch_folder(spark, "output")


def _materialize(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    path = child(folder, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage, avoids recomputation downstream, and gives the planner accurate
    size statistics, so it broadcasts the result only if it really is small.
    """
    return _materialize(
        rows, create_scratch_folder(rows.sparkSession, "stage"), compression
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but remove the staged files when the block exits. Use this in long-running jobs."""
    folder = ManagedFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "orderlens-stage"
    )
    try:
        yield _materialize(rows, folder.path)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints a loop in which each result derives from the previous one, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        folder = ManagedFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession), "orderlens-stage"
        )
        folder.remove_on_exit()
        staged_df = _materialize(rows, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df
