"""Registry of runnable jobs.

A job is a function ``(spark, source, **options) -> DataFrame``. It reads its input tables from ``source``, writes any
outputs and returns its result. The CLI exposes every job as a subcommand, with its options as flags.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("cartwake.plans", "cartwake.streaming", "cartwake.models")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name and return it unchanged."""
    if _jobs.setdefault(function.__name__, function).__module__ != function.__module__:
        raise ValueError(f"two jobs are named {function.__name__}")
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
