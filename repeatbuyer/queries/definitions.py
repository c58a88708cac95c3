"""Reference implementations of the queries in DuckDB SQL.

The files in ``sql/`` define each query's expected result, favouring clarity over scalability.
They document the queries, and the tests validate the Spark output against them. A file may select
from an input table or from any other file by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def exists(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Build a single SQL statement over the input tables, with its dependencies inlined as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            sql_by_name[current] = (_SQL_FOLDER / f"{current}.sql").read_text(
                encoding="utf-8"
            )
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
            dependencies[current] = [source for source in sources if exists(source)]
            pending += dependencies[current]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
