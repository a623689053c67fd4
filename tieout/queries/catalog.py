"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.queries import (
    audit,
    bank,
    differences,
    estimates,
    jobs,
    ledger,
    matching,
    monthly,
    report,
    streams,
)

_QUERY_MODULES = (
    report,
    ledger,
    bank,
    differences,
    matching,
    monthly,
    audit,
    jobs,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
