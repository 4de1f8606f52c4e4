"""Entry points for running every job and report on a folder of Parquet tables.

A query takes a SparkSession and that folder, and returns a DataFrame. It never modifies the folder: jobs
that write use a copy of the store under `spark.checkpoint.dir` and return results from that copy. To
modify a real store, call the jobs in `plans`, `streaming` and `learning`, or use the command line.
"""

import inspect
import os
import pkgutil
from collections.abc import Callable
from functools import wraps
from importlib import import_module

from pyspark.sql import DataFrame

# Maps each review key secret parameter to the environment variable that supplies it.
SECRET_ENV_VARS = {"secret": "ARDOISE_SECRET", "new_secret": "ARDOISE_NEW_SECRET"}


def keyed(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to read omitted secrets from the environment, raising ValueError if one is unset or empty."""
    signature = inspect.signature(query)

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound_args = signature.bind_partial(*args, **kwargs).arguments
        for parameter, env_var in SECRET_ENV_VARS.items():
            if parameter in signature.parameters and parameter not in bound_args:
                if not os.environ.get(env_var):
                    raise ValueError(f"pass {parameter}, or set {env_var}")
                kwargs[parameter] = os.environ[env_var]
        return query(*args, **kwargs)

    return wrapper


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    )
    modules = (import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
