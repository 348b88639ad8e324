"""Job discovery. A job is a public function taking ``(spark, source)`` and keyword-only options."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from clickloom import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, func: Callable) -> bool:
    return not name.startswith("_") and inspect.getfullargspec(func).args == [
        "spark",
        "source",
    ]


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(name, func)
    }
