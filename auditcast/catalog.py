"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "auditcast.plans.fraud",
    "auditcast.plans.forecast",
    "auditcast.streaming",
)


def jobs() -> dict[str, Job]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name. See :func:`discover_jobs` for what counts as a job."""
    registry = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``(spark, data_dir)``, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    public = {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
    return {
        name: job
        for name, job in public.items()
        if [*inspect.signature(job).parameters][:2] == ["spark", "data_dir"]
    }


def read_reference_sql(job: Job) -> str | None:
    """Return the brute-force DuckDB reference query stored next to the job's module, or None if there is none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql" if package else None
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )
