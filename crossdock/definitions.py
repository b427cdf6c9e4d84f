"""Reference SQL definitions of the queries, used to validate their results against a second engine.

Each package stores its statements in `sql/<name>.sql`, in the DuckDB dialect, over views named after the input
tables. They are written for clarity rather than scale. A `-- uses:` line declares a statement's dependencies.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load the SQL statement `name` from this package or `extra_roots`, with its dependencies inlined as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        statements[current] = sql_files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(statements[current])
            for dep in line.split(", ")
        ]
        pending.extend(dependencies[current])
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
