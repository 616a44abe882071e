"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hexmeter.queries import (
    cell_features,
    geography,
    history,
    loading,
    model_records,
    places,
    predictions,
    streams,
    training,
)

MODULES = (
    loading,
    geography,
    places,
    cell_features,
    history,
    training,
    predictions,
    model_records,
    streams,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
