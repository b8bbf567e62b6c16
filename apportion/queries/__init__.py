"""Every job exposed as a function that takes a SparkSession and a folder and returns a DataFrame.

The folder contains plain tables or a store and is never modified. Jobs that write use a scratch store under
``spark.checkpoint.dir`` and return the result read back from it, so each of these functions is a dry run.

Most functions have a matching ``..._SQL`` constant: a DuckDB reference query written for clarity rather than
performance. The tests compare each function's output with its reference query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
