"""Run parametrized test cases concurrently, since query planning dominates job runtime on small tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, work: Callable, test: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` for each selected case of ``test`` and yield the futures, keyed by parameter values."""
    spark = request.getfixturevalue("spark")
    # Warm up the session: the initialization triggered by its first foreachBatch call is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(lambda *_: None)
    param_names = inspect.signature(work).parameters
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test
    )
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(inheritable_thread_target(spark)(work), *case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
