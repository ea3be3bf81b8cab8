"""DuckDB reference implementations of the queries, stored in each package's ``sql`` directory.

They are written for readability rather than scale. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Read and expand ``<name>.sql``. The statement expects views named after the input tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
