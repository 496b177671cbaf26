"""Job registry, built from the public functions defined in the `jobs` modules.

A job takes a SparkSession and a tables directory and returns a DataFrame. Jobs with a lookback window
also take `as_of`, and jobs that write tables also take `output_dir`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierscope.plans.costs import jobs as costs
from tierscope.plans.estimates import jobs as estimates
from tierscope.plans.incremental import jobs as incremental
from tierscope.plans.inventory import jobs as inventory
from tierscope.plans.models import jobs as models
from tierscope.plans.quality import jobs as quality
from tierscope.plans.report import jobs as report
from tierscope.plans.traffic import jobs as traffic
from tierscope.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        report,
        costs,
        inventory,
        traffic,
        quality,
        incremental,
        estimates,
        models,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(job_name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]


def has_parameter(job_name: str, parameter: str) -> bool:
    """Return whether the job's signature includes the given parameter."""
    return parameter in inspect.signature(JOBS[job_name]).parameters
