"""Discovery of built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywick import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
