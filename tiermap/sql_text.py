"""Load the DuckDB SQL reference implementations that tests compare query results against.

The statements are stored in `sql` directories next to the code and favour clarity over performance.
A `{{name}}` placeholder expands to the statement `name` as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("**/sql/*.sql"))}


def expand_sql(statement: str) -> str:
    """Replace each `{{name}}` placeholder in a statement with the corresponding subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


def load_sql(name: str) -> str:
    """Load a statement and expand its placeholders. The SQL expects views named after the input tables."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))
