"""Job registry, and reference SQL that defines the expected output of deterministic jobs."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from rooftop.plans import (
    comparables,
    dashboard,
    loading,
    market,
    recommendation,
    saved_models,
    site,
    training,
    valuation,
    visitors,
)
from rooftop.streaming import feed, valuations

_JOB_MODULES = (
    loading,
    site,
    market,
    dashboard,
    recommendation,
    valuation,
    comparables,
    training,
    saved_models,
    visitors,
    feed,
    valuations,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all listing jobs, keyed by name."""
    return collect_jobs(*_JOB_MODULES)


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_queries() -> dict[str, str]:
    """Return a DuckDB query over the input tables for each job that can be expressed in SQL.

    The queries are written for clarity, not speed. Tests compare job output against them.
    """
    return {
        file.name.removesuffix(".sql"): with_shared_definitions(
            file.read_text(encoding="utf-8")
        )
        for package in ("rooftop.plans", "rooftop.streaming")
        for file in sorted((resources.files(package) / "sql").iterdir(), key=str)
        if not file.name.startswith("_")
    }


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions, such as the `clean` listings, to a DuckDB query."""
    definitions = resources.files("rooftop.plans") / "sql" / "_definitions.sql"
    return f"{definitions.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
