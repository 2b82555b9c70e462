"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = ("plans", "quality", "analytics", "models", "streaming")

Job = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the jobs for one of the ``AREAS``."""
    return get_public_functions(importlib.import_module(f"barloom.{area}.queries"))


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs for all areas. Each takes a SparkSession, an input directory and options."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
