"""End-to-end jobs on e-commerce data. Each job is a function taking ``(spark, data_dir)``.

``data_dir`` is a read-only input containing the datasets in ``partwise.sources.datasets``. Jobs
that write use an isolated warehouse in the shared scratch directory and return a DataFrame over
their output. Each module has a companion ``<module>_sql`` with DuckDB reference queries for tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "tables",
    "loads",
    "files",
    "workflows",
    "maintenance",
    "sales",
    "events",
    "logs",
    "streams",
    "estimates",
    "predictions",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for module_name in AREAS:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs
