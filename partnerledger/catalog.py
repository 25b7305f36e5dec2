"""Discovery of reports, jobs, streams and models by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in (import_module(f"partnerledger.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries
