"""Job discovery and lookup of each job's equivalent SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "tillstar.plans.modeling.jobs",
    "tillstar.plans.loading.jobs",
    "tillstar.plans.quality.jobs",
    "tillstar.plans.revenue.jobs",
    "tillstar.plans.margins.jobs",
    "tillstar.plans.customers.jobs",
    "tillstar.plans.publishing.jobs",
    "tillstar.plans.maintenance.jobs",
    "tillstar.streaming.jobs",
    "tillstar.plans.drilldown.overviews",
    "tillstar.plans.drilldown.periods",
    "tillstar.plans.drilldown.products",
    "tillstar.plans.drilldown.places",
    "tillstar.plans.drilldown.lines",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a SparkSession and an input directory, then options."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return DuckDB SQL equivalent to ``job`` with default options, or None if it has none."""
    subpackages = job.__module__.split(".")[1:-1]
    sql_file = resources.files(__package__).joinpath(
        *subpackages, "sql", f"{job.__name__}.sql"
    )
    return (
        _expand_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    """Recursively replace each ``-- include PATH`` line with the packaged SQL file it names."""

    def read_include(match: re.Match) -> str:
        return _expand_includes(
            (resources.files(__package__) / match[1]).read_text(encoding="utf-8")
        )

    return re.sub(r"^ *-- include (\S+)\n", read_include, sql, flags=re.MULTILINE)
