"""Job registry. Each job takes a SparkSession and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierlake.drills import bronze as bronze_drills
from tierlake.drills import silver as silver_drills
from tierlake.layers import jobs as layers
from tierlake.maintenance import jobs as maintenance
from tierlake.marts import jobs as marts
from tierlake.models import jobs as models
from tierlake.monitoring import jobs as monitoring
from tierlake.quality import jobs as quality
from tierlake.summaries import jobs as summaries
from tierlake.zones import jobs as zones

_JOB_MODULES = (
    layers,
    bronze_drills,
    silver_drills,
    maintenance,
    quality,
    monitoring,
    marts,
    summaries,
    zones,
    models,
)


def get_jobs_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
