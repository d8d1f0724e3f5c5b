"""Reference SQL queries that specify the expected output of the jobs.

Most jobs have an adjacent ``<job>.sql`` with an equivalent DuckDB query that is not tuned for
scale. The tests compare each job's output against its query.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_TABLES = _PACKAGE / "plans" / "inputs.sql"


def with_shared_tables(query: str) -> str:
    """Combine the table definitions in ``inputs.sql`` and a query into a standalone statement."""
    return f"{_SHARED_TABLES.read_text('utf-8')}SELECT * FROM (\n{query})"


def load_sql_specs(folder: Path = _PACKAGE) -> dict[str, str]:
    """Load a folder's queries by job name; they read views named after the landing tables."""
    files = sorted(path for path in folder.rglob("*.sql") if path != _SHARED_TABLES)
    return {path.stem: with_shared_tables(path.read_text("utf-8")) for path in files}
