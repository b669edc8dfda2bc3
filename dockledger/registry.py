"""Registry of queries that can be run by name.

A query takes a session and a feed directory and returns a DataFrame. Queries that write data also
take an ``output`` directory, which defaults to a temporary one under the checkpoint directory.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("jobs", "plans", "models", "streaming")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"dockledger.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_QUERIES.items()))
