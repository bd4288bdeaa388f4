"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from courtside.plans import (
    analysis,
    feeds,
    loads,
    predictions,
    publishing,
    quality,
    ratings,
    scoreboards,
    stages,
    standings,
    streams,
)

_MODULES = (
    publishing,
    standings,
    scoreboards,
    feeds,
    quality,
    loads,
    streams,
    analysis,
    ratings,
    predictions,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
