"""Catalog of the predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe import queries


@dataclass(frozen=True)
class Query:
    """A query function and its reference SQL, if the result can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover all public functions in this package that take ``(spark, data_dir)``, in module order."""
    queries_by_name = {}
    for module in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module.name))
        for name, member in members.items():
            if not name.startswith("_") and _is_query(member):
                queries_by_name[name] = Query(
                    member, members.get(f"{name.upper()}_SQL")
                )
    return queries_by_name


def _is_query(member: object) -> bool:
    param_names = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return param_names == ["spark", "data_dir"]
