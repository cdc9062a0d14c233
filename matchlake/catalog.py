"""Registry of the jobs that run on a directory of input tables, and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = ("raw", "clean", "star", "quality", "plans", "analytics", "models", "streaming")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public `(spark, data_dir)` functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"matchlake.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's output from the input tables, or None if it has none."""
    return load_sql_statement(job.__module__.split(".")[1], job.__name__)


def load_sql_statement(area: str, name: str) -> str | None:
    """Load `<area>/sql/<name>.sql` if it exists, prepending `shared_views.sql` to make it self-contained."""
    package_root = resources.files(__package__)
    sql_path = package_root / area / "sql" / f"{name}.sql"
    if not sql_path.is_file():
        return None
    views_sql = (package_root / "shared_views.sql").read_text("utf-8")
    return f"{views_sql}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
