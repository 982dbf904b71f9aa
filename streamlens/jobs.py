"""Catalogue of the jobs over stored tables, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.plans import (counters, geo, graph, logs, patterns, payloads, sensors, sources,
                              streams, tables, tags, text)

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job that reads the tables of one folder, by name."""
    modules = (tags, sensors, counters, logs, patterns, payloads, geo, graph, sources, tables,
               streams, text)
    out: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
