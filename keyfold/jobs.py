"""Find a job by name among the batch and streaming job modules."""

from __future__ import annotations

from collections.abc import Callable

from keyfold.plans import contacts, lists, numbers, scores
from keyfold.streaming import jobs as streaming_jobs

JOB_MODULES = (contacts, scores, numbers, lists, streaming_jobs)


def job_names() -> list[str]:
    """Names of all jobs; each takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
    return sorted(fn.__name__ for module in JOB_MODULES for fn in module.JOBS)


def job(name: str) -> Callable:
    """The job function called ``name``."""
    for module in JOB_MODULES:
        for fn in module.JOBS:
            if fn.__name__ == name:
                return fn
    raise KeyError(f"no job named {name!r}")
