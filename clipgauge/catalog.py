"""Catalog of named queries, discovered from the library's ``run_<name>(spark, data_dir)`` functions."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("jobs", "plans", "recommender", "learning", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name. Queries that write output also accept ``out_dir``."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"clipgauge.{package_name}")
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module.name))
            queries |= {
                key.removeprefix("run_"): value
                for key, value in members.items()
                if key.startswith("run_")
            }
    return queries
