"""DuckDB reference SQL for validating query results on small datasets.

Each query's reference SQL is in ``crosscheck/<query name>.sql`` in its package. The statements are
deliberately naive: they use pairwise joins, full scans and recursion wherever that is clearest.
They may reference the dataset's tables and the views in this package's ``views`` directory.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def crosscheck_sql(query: Callable) -> str | None:
    """Return a query's reference SQL with its required views, or None if it has no SQL version."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package).joinpath("crosscheck", f"{query.__name__}.sql")
    return (
        prepend_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it references as CTEs."""
    ctes = []
    for view in sorted(
        files(__package__).joinpath("views").iterdir(), key=lambda view: view.name
    ):
        name = view.name.removesuffix(".sql")
        if re.search(rf"\b{name}\b", statement):
            view_sql = prepend_shared_views(view.read_text(encoding="utf-8"))
            ctes.append(f"{name} AS MATERIALIZED (\n{view_sql})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
