"""DuckDB SQL reference implementations of the queries, for testing.

Each statement is named after its query and reads the input tables through views of the same names. The statements favor
readability over speed, and deliberately use a different approach from the Spark code.
"""

from importlib.resources import files

_COMMON_SQL_FILE = "common.sql"


def prepend_common_sql(statement: str) -> str:
    """Prepend the shared definitions in ``common.sql`` to a statement."""
    return f"{(files(__name__) / _COMMON_SQL_FILE).read_text('utf-8')}SELECT * FROM (\n{statement})"


def load_statements() -> dict[str, str]:
    """Return all executable SQL statements, keyed by query name."""
    sql_files = [
        path
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql") and path.name != _COMMON_SQL_FILE
    ]
    return {
        path.name.removesuffix(".sql"): prepend_common_sql(path.read_text("utf-8"))
        for path in sorted(sql_files, key=str)
    }
