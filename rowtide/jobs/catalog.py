"""Look up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtide.jobs import (
    auditing,
    checking,
    ingestion,
    merging,
    monitoring,
    partitioning,
    progress,
    recovery,
    replication,
)

Job = Callable[..., DataFrame]

_MODULES = (
    replication,
    recovery,
    ingestion,
    merging,
    progress,
    partitioning,
    checking,
    auditing,
    monitoring,
)


def discover_jobs() -> dict[str, Job]:
    """Find functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
