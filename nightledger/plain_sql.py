"""Plain SQL reference implementations of the built-in queries.

Each statement is stored in the ``sql`` directory next to its query. They are deliberately naive
DuckDB SQL, using self-joins and correlated subqueries, and share no logic with the Spark code. They
are too slow for production volumes, but serve as a readable specification and an independent check.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def plain_sql_names() -> set[str]:
    """Return the names of all statements, including fragments used only by other statements."""
    return set(_find_sql_files())


def load_plain_sql(name: str) -> str:
    """Load a statement, recursively expanding each ``${other}`` to the statement of that name."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"\n{load_plain_sql(match[1])}", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
