"""Helpers for serialising Python functions and running them as UDFs on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def pickle_by_value(function: Callable) -> Callable:
    """Register the module of `function` for pickling by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def make_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated only once per row.

    Marking it non-deterministic stops the optimiser from duplicating the call in filters inferred from
    downstream joins and explodes.
    """
    return arrow_udf(pickle_by_value(function), return_type).asNondeterministic()
