"""Registry of reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from followgraph.queries import (
    changes,
    clustering,
    distances,
    estimates,
    followers,
    models,
    motifs,
    ranking,
    streams,
    structure,
    text_files,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    text_files,
    followers,
    structure,
    motifs,
    ranking,
    distances,
    clustering,
    changes,
    streams,
    estimates,
    models,
)


def get_reports() -> dict[str, Report]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_report_sql(report: Report) -> str | None:
    """Return a report's DuckDB reference query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None)
