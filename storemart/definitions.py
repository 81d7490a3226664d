"""Reference SQL definitions (DuckDB dialect) of the query results.

Each package stores them in its `sql` directory, one file per result. They are written independently
of the Spark code, and the tests compare the two. A file declares its dependencies in a
`-- uses:` comment, where `x AS raw_orders` shadows that table in subsequent CTEs with the rows
of `x` whose `raw_table` is `raw_orders`.
"""

import re
from collections.abc import Collection
from pathlib import Path

from storemart.schemas import RAW_SCHEMAS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate and random results have none."""
    return name in _SQL_FILES


def build_sql(name: str, precomputed: Collection[str] = ()) -> str:
    """Build a single SQL statement that computes `name` from the input tables.

    Results listed in `precomputed` are read from tables of the same name instead of recomputed.
    """
    ctes = (
        f"{cte} AS (\n{sql})"
        for cte, sql in _steps(name).items()
        if cte not in precomputed
    )
    return f"WITH {',\n'.join(ctes)}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            source, _, table = dependency.strip().partition(" AS ")
            ctes |= _steps(source)
            if table:
                ctes[table] = (
                    f"SELECT {', '.join(RAW_SCHEMAS[table].names)} FROM {source}\n"
                )
                ctes[table] += f"WHERE raw_table = '{table}'\n"
    return ctes | {name: sql}
