"""Registry of the queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "operators", "reports", "streaming", "models")
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"pagereel.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parameters(query: Query) -> dict[str, object]:
    """Return the query parameters that can be parsed from strings, with their defaults."""
    signature = inspect.signature(query)
    return {
        name: param.default
        for name, param in signature.parameters.items()
        if type(param.default) in _PARSERS
    }


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse each string value into the type of that query parameter's default."""
    defaults = parameters(query)
    if unknown := sorted(raw_params.keys() - defaults.keys()):
        raise ValueError(
            f"{query.__name__} has the parameters {sorted(defaults)}, but not {unknown}."
        )
    return {
        name: _PARSERS[type(defaults[name])](value)
        for name, value in raw_params.items()
    }
