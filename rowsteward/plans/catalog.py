"""Registry of jobs by name, with lookup of their equivalent SQL."""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from rowsteward.plans import access, campus, payroll, shop, staffing

Job = Callable[..., DataFrame]

AREAS = [staffing, payroll, shop, campus, access]
JOBS: dict[str, Job] = {
    name: getattr(area, name) for area in AREAS for name in area.__all__
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, which queries views named after the input tables.

    Returns None for jobs whose results are approximate or cannot be expressed in SQL.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_dir = files(package) / "sql"
    return (
        _load_script(sql_dir, job.__name__)
        if (sql_dir / f"{job.__name__}.sql").is_file()
        else None
    )


def _load_script(sql_dir: Traversable, name: str) -> str:
    """Load a script, recursively expanding ``${other}`` to ``other.sql`` from ``sql_dir``."""
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_script(sql_dir, match[1]), sql)
