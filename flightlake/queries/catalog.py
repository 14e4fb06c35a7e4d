"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightlake.queries import (
    loads,
    models,
    movement,
    publishing,
    quality,
    registry,
    runs,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    runs,
    loads,
    publishing,
    quality,
    registry,
    traffic,
    movement,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
