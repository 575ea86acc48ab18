"""Job registry: public functions that take a SparkSession and return a DataFrame, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import get_origin

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]

JOB_MODULES = {
    "sources": ("remote", "landed"),
    "plans": ("build", "loads", "patches", "statements", "defaults", "quarantine"),
    "deliveries": ("manifest", "staging", "repair", "upgrades"),
    "audits": ("constraints", "rejections", "learnsets", "gaps", "profiles"),
    "reports": (
        "forms",
        "stats",
        "types",
        "moves",
        "counters",
        "texts",
        "sprites",
        "breeding",
        "evolution",
        "exports",
    ),
    "streaming": ("learnsets", "deliveries", "forms", "names"),
    "models": ("similarity", "predictions", "suggestions"),
}


def discover_jobs(module_name: str) -> dict[str, Job]:
    """Return a module's jobs by name. Functions that take a callback are helpers, not jobs."""
    jobs = {}
    for name, function in vars(import_module(module_name)).items():
        if (
            inspect.isfunction(function)
            and function.__module__ == module_name
            and name[0] != "_"
        ):
            signature = inspect.signature(function)
            if Callable in (
                get_origin(param.annotation) for param in signature.parameters.values()
            ):
                continue
            if (
                "spark" in signature.parameters
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


JOBS = {
    name: job
    for package, modules in JOB_MODULES.items()
    for module in modules
    for name, job in discover_jobs(f"bestiary.{package}.{module}").items()
}
