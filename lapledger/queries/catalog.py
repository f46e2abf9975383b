"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from lapledger.queries import (
    attribution,
    audits,
    exploration,
    features,
    hypotheses,
    models,
    pit_lane,
    strategy,
    upkeep,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` by name, excluding imported functions."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    features,
    audits,
    pit_lane,
    strategy,
    exploration,
    hypotheses,
    attribution,
    models,
    upkeep,
)
