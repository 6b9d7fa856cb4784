"""Discover all plans and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pestlake import plans

Plan = Callable[[SparkSession, str], DataFrame]


def _is_plan(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_plans() -> dict[str, Plan]:
    """Return the public `(spark, data_dir) -> DataFrame` functions of all `queries` modules."""
    subpackages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{pkg}.queries")
        for pkg in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_plan(function)
    }
