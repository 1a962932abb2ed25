"""Discovery of the jobs that run on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from placelex import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the ``plans`` and ``streaming`` functions taking ``(spark, tables_dir)``, by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def parameters(job: Job) -> list[str]:
    """Return a job's optional parameter names. Jobs that write data accept ``output``."""
    return list(inspect.signature(job).parameters)[2:]
