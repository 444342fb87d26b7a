"""Registry of named queries, built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payerlake.analytics import queries as analytics
from payerlake.models import queries as models
from payerlake.plans import queries as plans
from payerlake.reports import queries as reports
from payerlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
