"""DuckDB reference queries that define each job's expected output for the tests.

The queries reference the input tables by name. ``{{name}}`` expands to the common table expressions
in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_expected_sql(job: str, sql_dir: Path = SQL_DIR) -> str:
    """Load the reference query for ``job``, expanding shared CTE placeholders."""
    statement = (sql_dir / f"{job}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_expected_sql(match[1], SQL_DIR / "shared"),
        statement,
    )


def load_all_expected_sql(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load all reference queries in ``sql_dir``, keyed by job name."""
    return {
        path.stem: load_expected_sql(path.stem, sql_dir)
        for path in sorted(sql_dir.glob("*.sql"))
    }
