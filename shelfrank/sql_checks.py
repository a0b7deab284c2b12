"""Reference DuckDB SQL used to test the named queries.

Each query's SQL file is named after the query and stored in the ``sql`` directory next to its
module. It may use the relations that ``shared_relations.sql`` defines over the input tables.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS = Path(__file__).with_name("shared_relations.sql")


def equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL equivalent to ``query``, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement."""
    return (
        f"{SHARED_RELATIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )
