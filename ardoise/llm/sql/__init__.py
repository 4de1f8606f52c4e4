"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

Tests compare each query against the SQL file of the same name. Queries that tokenise text or train a model cannot be
expressed in SQL and have no file.
"""

from importlib.resources import files


def get_sql_statement(query_name: str) -> str:
    """Return the reference SQL for a query. It expects views named after the tables."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
