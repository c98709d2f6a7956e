"""Registry of built-in queries for the command line, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.audience import queries as audience
from playtally.plans.audits import queries as audits
from playtally.plans.ingest import queries as ingest
from playtally.plans.kpi import queries as kpi
from playtally.plans.models import queries as models
from playtally.plans.networks import queries as networks
from playtally.plans.playback import queries as playback
from playtally.plans.programming import queries as programming
from playtally.plans.reports import queries as reports
from playtally.plans.steps import classification, periods, storage
from playtally.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    kpi,
    reports,
    ingest,
    networks,
    audits,
    programming,
    playback,
    audience,
    models,
    streaming,
    classification,
    periods,
    storage,
)


def get_all_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name. Each takes `(spark, data_dir)`."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
