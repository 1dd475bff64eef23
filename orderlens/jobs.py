"""Job discovery. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "warehouse", "reports", "quality", "streaming", "models")


def _is_job(obj: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module_name
        or obj.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(obj)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_jobs() -> dict[str, Job]:
    """Return all public jobs keyed by name, grouped by module and in definition order."""
    jobs = {}
    for package in (import_module(f"orderlens.{name}") for name in _PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module_info.name))
            jobs.update(
                {
                    name: obj
                    for name, obj in members.items()
                    if _is_job(obj, module_info.name)
                }
            )
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
