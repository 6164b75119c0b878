"""Reference SQL definitions (DuckDB dialect) of each job's result over the input tables.

Each query is stored next to its job as `<job>.sql`. It is written for clarity rather than scale and serves as an
independent check. A `-- include: <name>` line expands to the shared CTEs in `<name>.sql`.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load the named query or shared fragment, expanding includes recursively."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL definition of {name!r}")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]), path.read_text(encoding="utf-8")
    )
