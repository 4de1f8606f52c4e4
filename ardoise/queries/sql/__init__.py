"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

The tests compare each query against the SQL file of the same name. Queries that parse HTML, normalise Unicode,
generate ids or use approximation have no reference file, since SQL cannot reproduce their results.
"""

from importlib.resources import files

_TERMS = "shared_terms"


def get_statements() -> dict[str, str]:
    """Return a self-contained SQL statement per query name. Each reads from views named after the tables."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    shared_sql = sql_by_name.pop(_TERMS)
    return {
        name: f"{shared_sql}SELECT * FROM (\n{query_sql})"
        for name, query_sql in sorted(sql_by_name.items())
    }
