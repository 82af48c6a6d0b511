"""Reference SQL statements that define the expected query results.

Each package stores them in its `sql` folder, written in DuckDB's dialect against the tables of a
data folder. They are an independent implementation used to validate the Spark plans. A statement
can include another as a subquery by referencing its name in double braces.
"""

import re
from pathlib import Path

_STATEMENTS_DIR = Path(__file__).parent
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> set[str]:
    """Return the names of the library's SQL statements."""
    return {path.stem for path in _STATEMENTS_DIR.glob("*/sql/*.sql")}


def statement(name: str, *extra_roots: Path) -> str:
    """Load statement `name` from the library or packages in `extra_roots`, inlining subqueries."""
    paths = [
        path
        for root in (_STATEMENTS_DIR, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"Expected one statement called {name}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{statement(match[1], *extra_roots)})", sql
    )
