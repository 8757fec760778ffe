"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They call the library with the settings in ``defaults``. Queries that write output use a new
directory under ``spark.checkpoint.dir`` unless ``output_dir`` is given. Where results are exact,
``<module>_sql.py`` provides the reference SQL that the tests compare them against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "timing",
    "features",
    "prediction",
    "evaluation",
    "upkeep",
    "quality",
    "live",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
