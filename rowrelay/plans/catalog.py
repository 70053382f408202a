"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowrelay.plans import (
    history,
    monitoring,
    quality,
    recovery,
    replication,
    schemas,
    steps,
    streams,
    tables,
    topics,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    replication,
    recovery,
    topics,
    schemas,
    tables,
    streams,
    history,
    quality,
    monitoring,
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public (spark, data_dir) functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
