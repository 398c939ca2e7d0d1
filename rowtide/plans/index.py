"""Registry of all jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtide.plans import (
    capture,
    ingestion,
    live_views,
    merging,
    monitoring,
    reporting,
    upkeep,
)

_JOB_MODULES = (ingestion, merging, capture, upkeep, monitoring, reporting, live_views)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name, in definition order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
