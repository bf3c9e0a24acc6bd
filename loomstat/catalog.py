"""Job discovery for ``loomstat.plans``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loomstat import plans


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that take ``spark``, excluding ``read_`` helpers."""
    jobs = {}
    for name, function in vars(module).items():
        defined_here = (
            inspect.isfunction(function) and function.__module__ == module.__name__
        )
        if (
            defined_here
            and not name.startswith(("_", "read_"))
            and "spark" in inspect.signature(function).parameters
        ):
            jobs[name] = function
    return jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from every module under ``loomstat.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
