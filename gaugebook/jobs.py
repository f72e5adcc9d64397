"""Job registry. A job is a public function that takes a SparkSession, a data directory and optional parameters."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gaugebook.plans import (
    analysis,
    audits,
    catalog,
    climate,
    delivery,
    distances,
    exports,
    learning,
    maintenance,
    neighbours,
    overview,
    rainfall,
)
from gaugebook.streaming import feed, observations


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    analysis,
    delivery,
    catalog,
    overview,
    audits,
    climate,
    rainfall,
    distances,
    neighbours,
    learning,
    exports,
    maintenance,
    observations,
    feed,
)
