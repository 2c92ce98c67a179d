"""Registry of jobs and reports by name, with equivalent reference SQL for most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from landfall.plans.analysis import reports as analysis
from landfall.plans.cleaning import intake
from landfall.plans.cleaning import jobs as cleaning
from landfall.plans.evaluation import reports as evaluation
from landfall.plans.features import tables as features
from landfall.plans.forecasting import jobs as forecasting
from landfall.plans.ports import jobs as ports
from landfall.plans.statistics import jobs as statistics
from landfall.plans.streams import jobs as streams
from landfall.plans.training import comparison, forests, legacy, refresh

_TRAINING_MODULES = (forests, refresh, comparison, legacy)
_JOB_MODULES = (
    intake,
    cleaning,
    ports,
    statistics,
    features,
    *_TRAINING_MODULES,
    forecasting,
    evaluation,
    analysis,
    streams,
)


def discover_jobs(
    modules: Iterable[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def _steps(name: str) -> dict[str, str]:
    """Return a SQL statement and its transitive dependencies in topological order.

    A ``-- uses: a, b`` line declares dependencies. A ``-- reads: a as t`` line substitutes ``a`` for input ``t``.
    """
    statement, ctes = _load_sql_statements()[name], {}
    for source, table in re.findall(
        r"^-- reads: (\w+) as (\w+)$", statement, re.MULTILINE
    ):
        ctes |= _steps(source) | {table: f"SELECT * FROM {source}\n"}
    for dependencies in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: statement}


def build_standalone_sql(name: str) -> str:
    """Combine a ``.sql`` file and its dependencies as CTEs in a single DuckDB query over the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_equivalent_sql() -> dict[str, str]:
    """Return the reference query for each job that has a SQL equivalent.

    The ``.sql`` files next to the jobs favour readability over performance. Tests check job output against them.
    """
    return {
        name: build_standalone_sql(name)
        for name in discover_jobs()
        if name in _load_sql_statements()
    }
