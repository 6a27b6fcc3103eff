"""Named queries: functions that take `(spark, data_dir)` and run one operator or job on a data directory.

Queries with exact results have a matching `<NAME>_SQL` constant: a simple, independently written
reference implementation in DuckDB SQL. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by function name."""
    module_names = [
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if module.name != "common"
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
