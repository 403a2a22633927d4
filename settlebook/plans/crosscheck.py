"""DuckDB reference queries that tests compare job results against.

Each query is stored next to its job as `<job>.sql` and expects each table as a view of the same
name. It may reference the CTEs defined in terms.sql, such as `sales` or `verdicts`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_TERMS_SQL_PATH = Path(__file__).with_name("terms.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's reference query. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def build_job_sql(job: Callable) -> str:
    """Return a job's reference query, prefixed with its direct and transitive CTE dependencies."""
    statement = get_sql_path(job).read_text("utf-8")
    _header, *ctes = _TERMS_SQL_PATH.read_text("utf-8").strip().split("\n\n")
    required_ctes: list[str] = []
    for cte in reversed(ctes):
        name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if re.search(
            rf"\b(FROM|JOIN) {name}\b", "\n".join([statement, *required_ctes])
        ):
            required_ctes.insert(0, cte)
    if not required_ctes:
        return statement
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
