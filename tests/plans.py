"""Helpers for inspecting a DataFrame's executed physical plan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame


def _walk_plan(node: Any) -> Iterator[Any]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def find_plan_nodes(df: DataFrame, prefix: str) -> list[Any]:
    """Return the executed plan nodes whose names start with ``prefix``."""
    return [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(prefix)
    ]


def count_scanned_rows(collected_df: DataFrame, file_format: str = "parquet") -> int:
    """Count the rows output by a collected DataFrame's file scans, after data skipping but before any filter."""
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in find_plan_nodes(collected_df, f"Scan {file_format}")
    )
