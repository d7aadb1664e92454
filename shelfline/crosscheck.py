"""Reference SQL for cross-checking query results against DuckDB.

Each statement is stored in its package's ``sql`` directory, in a file named after the query. It reads the
landed tables as views, along with the common table expressions in ``shared_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_statements() -> dict[str, str]:
    """Return the available SQL statements keyed by query name, with the shared CTEs prepended."""
    shared_ctes = (_PACKAGE_DIR / "feeds" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    sql_files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        file.stem: f"{shared_ctes}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sql_files
    }
