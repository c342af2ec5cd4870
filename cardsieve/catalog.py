"""Discover the available jobs and index them by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cardsieve.plans import (
    duplicates,
    evaluation,
    explaining,
    exploration,
    imbalance,
    ingestion,
    lifecycle,
    monitoring,
    profiling,
    scaling,
    serving,
    splitting,
    thresholds,
    training,
)
from cardsieve.streaming import jobs as streams

# Listed in typical workflow order.
MODULES = (
    ingestion,
    profiling,
    duplicates,
    exploration,
    splitting,
    scaling,
    imbalance,
    training,
    evaluation,
    thresholds,
    explaining,
    serving,
    monitoring,
    streams,
    lifecycle,
)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` and ``data`` and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
