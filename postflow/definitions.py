"""Reference DuckDB SQL queries that define each job's result over the stored tables.

Each query is stored next to its job in a file of the same name. The queries specify the expected
output without regard for scale, and the tests validate the jobs against them. ``@name`` references
the result of another SQL file.
"""

import re
from pathlib import Path


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the named query, recursively inlining ``@name`` references as subqueries."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_sql(match[1])})", sql)
