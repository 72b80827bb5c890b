"""Lookup of plans and their reference SQL by name.

Each plan's reference query is in ``sql/<topic>/<plan>.sql``. Queries are written for DuckDB and favour
simplicity over scalability, so that tests can validate each plan against a second engine.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flatlake.plans import (
    loads,
    models,
    monitoring,
    prices,
    quality,
    rates,
    steps,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (loads, monitoring, quality, prices, rates, models, streams, steps)


def topic_name(topic: ModuleType) -> str:
    return topic.__name__.rpartition(".")[2]


def get_topic_plans(topic: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in a topic module, keyed by name."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in topic order."""
    return {
        name: plan for topic in TOPICS for name, plan in get_topic_plans(topic).items()
    }


def load_sql_statements() -> dict[str, str]:
    """Load a self-contained query over the input tables for each plan that can be expressed in SQL."""
    return {
        name: with_shared_views(sql)
        for topic in TOPICS
        for name, sql in _read_sql(topic_name(topic)).items()
    }


def with_shared_views(statement: str) -> str:
    """Prepend a CTE for each ``sql/shared`` view that the statement depends on, directly or transitively."""
    views, ctes = _read_sql("shared"), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", re.sub("--.*", "", sql)):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(statement)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _read_sql(folder_name: str) -> dict[str, str]:
    folder = resources.files(__package__) / "sql" / folder_name
    files = (
        sorted(folder.iterdir(), key=lambda file: file.name) if folder.is_dir() else []
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
