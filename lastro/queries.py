"""Query discovery and parameter parsing for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from lastro import plans, streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir) -> DataFrame` functions in `lastro.plans` and `lastro.streaming` by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _is_query(name, inspect.signature(function))
    }


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return the query's optional parameters and their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse `name=value` strings into query arguments, converting each value to the type of its default."""
    defaults = get_query_parameters(query)
    arguments = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it has {list(defaults)}."
            )
        param_type = type(defaults[name])
        arguments[name] = (
            date.fromisoformat(raw_value)
            if param_type is date
            else param_type(raw_value)
        )
    return arguments


def _is_query(name: str, signature: inspect.Signature) -> bool:
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation == "DataFrame"
        and not name.startswith("_")
    )
