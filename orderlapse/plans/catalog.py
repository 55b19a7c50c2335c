"""Discovery and lookup of named queries."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from orderlapse import plans


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the :mod:`orderlapse.plans` subpackages, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return {
        name: function
        for package in (
            import_module(module.name) for module in modules if module.ispkg
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
