"""Job discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spanhouse import jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job subpackages that require only ``spark`` and ``data_dir``."""
    registry = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        is_in_subpackage = module.name.count(".") > jobs.__name__.count(".") + 1
        if is_in_subpackage:
            members = inspect.getmembers(importlib.import_module(module.name), _is_job)
            registry.update(
                (name, job) for name, job in members if job.__module__ == module.name
            )
    return dict(sorted(registry.items()))


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
