"""Reference SQL definitions of the reports, stored in each package's ``sql`` folder.

They target DuckDB and favor clarity over scalability. Tests validate the Spark jobs against them.
A ``${name}`` placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def sql_definition(name: str) -> str:
    """Return the SQL of the named definition with all placeholders expanded."""
    files = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(files) != 1:
        raise KeyError(f"Found {len(files)} SQL definitions called {name}")
    sql = files[0].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])}\n)", sql
    )
