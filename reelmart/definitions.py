"""Reference SQL definitions of job results.

Each package's ``sql`` directory holds one DuckDB query per job, written against the source tables
with the job's default parameters. The queries specify the expected output and are not tuned for
scale; tests compare the Spark jobs against them. ``{package/name}`` inlines another definition as
a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_REFERENCE_PATTERN = re.compile(r"\{(\w+)/(\w+)\}")


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference query, or None if the job has no SQL equivalent."""
    package = job.__module__.removeprefix("reelmart.").partition(".")[0]
    return (
        _load_sql(package, job.__name__)
        if _get_sql_path(package, job.__name__).is_file()
        else None
    )


def _get_sql_path(package: str, name: str):
    return files("reelmart") / package / "sql" / f"{name}.sql"


def _load_sql(package: str, name: str) -> str:
    sql = _get_sql_path(package, name).read_text(encoding="utf-8")
    return _SQL_REFERENCE_PATTERN.sub(
        lambda match: f"(\n{_load_sql(*match.groups())})", sql
    )
