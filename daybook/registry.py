"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "plans",
    "reports",
    "privacy",
    "quality",
    "analytics",
    "models",
    "streaming",
    "tracing",
)

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable, module_name: str) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    is_public = function.__module__ == module_name and not name.startswith("_")
    return is_public and required == ["spark", "source"]


def jobs() -> dict[str, Job]:
    """Return the public functions that require exactly ``spark`` and ``source``, keyed by name."""
    registry = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"daybook.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: job for name, job in functions if _is_job(name, job, module.name)
            }
    return registry
