"""The jobs by name, such as ``renovation.premium``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from deedlens import models, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions that take ``(spark, data_dir, ...)``, by name."""
    registry = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public and parameters(function)[:2] == ["spark", "data_dir"]:
                    registry[f"{module_info.name}.{name}"] = function
    return registry


def parameters(job: Callable) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)
