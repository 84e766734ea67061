"""Discovery of named queries and their SQL definitions."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"{package}.queries") for package in _list_query_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load each query's DuckDB SQL, if any, expanding ``${name}`` to the contents of ``name.sql`` as a subquery."""
    files = [
        file
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
    ]
    templates = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in discover_queries() if name in templates}


def list_queries() -> None:
    """Print each query's name and the first line of its docstring."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a data directory, and show the result or write it to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data)
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def _list_query_packages() -> list[str]:
    return [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    ]
