"""Job discovery and introspection."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadtoll import plans, streaming
from roadtoll.records.cleaning import Cleaning

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir)``.
    """
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_files(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def get_default_cleaning(job: Job) -> Cleaning | None:
    """Return the job's default cleaning config, or None if it has no ``cleaning`` parameter."""
    parameter = inspect.signature(job).parameters.get("cleaning")
    return parameter and parameter.default


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
