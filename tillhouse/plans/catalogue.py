"""Registry of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    end_to_end,
    live,
    loads,
    marts,
    merges,
    models,
    quality,
    reports,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, merges, marts, end_to_end, live, quality, reports, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def get_folder_options(name: str) -> list[str]:
    """Return a job's directory parameters other than its input, such as `warehouse_dir`."""
    _spark, _input, *options = inspect.signature(JOBS[name]).parameters
    return [option for option in options if option.endswith("_dir")]
