"""Registry of reporting queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyboard.analytics import queries as analytics
from tallyboard.drilldowns import accounts, activity, billing
from tallyboard.metrics import monthly
from tallyboard.metrics import queries as metrics
from tallyboard.ml import queries as ml
from tallyboard.quality import queries as quality


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that require exactly two arguments (session and inputs)."""

    def is_query(function: Callable, module: ModuleType) -> bool:
        required_params = [
            p
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]
        return (
            function.__module__ == module.__name__
            and not function.__name__.startswith("_")
            and len(required_params) == 2
        )

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if is_query(function, module)
    }


REPORTS = discover_queries(
    metrics, monthly, analytics, quality, ml, accounts, activity, billing
)
