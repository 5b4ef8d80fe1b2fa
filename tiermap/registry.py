"""Registry of named queries, discovered from the public functions of the `queries` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tiermap import plans


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a data directory; some also take an `output` directory."""
    packages = [
        module_info.name
        for module_info in iter_modules(plans.__path__, "tiermap.plans.")
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{package}.queries")
        for package in (*packages, "tiermap.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
