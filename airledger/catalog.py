"""Discovery of the jobs that run on a directory of landing tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airledger import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job_function(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith(
        ("_", "read_")
    )


def jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions by name, excluding ``read_`` helpers."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry.update(
                (name, function)
                for name, function in members
                if _is_job_function(function)
            )
    return dict(sorted(registry.items()))


def job_options(job: Job) -> dict[str, object]:
    """Map each optional parameter of a job to its type annotation."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.annotation for p in parameters if p.default is not p.empty}
