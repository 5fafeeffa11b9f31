"""Job discovery: finds every ``run_<job>(spark, data_dir)`` function in the batch and streaming packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflens import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in alphabetical order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = function
    return dict(sorted(jobs.items()))
