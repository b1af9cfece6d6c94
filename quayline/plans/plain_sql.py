"""Reference implementations of the jobs in DuckDB SQL, not optimized for scale.

Each file in ``sql`` is named after its job and may use the shared CTEs in ``sql/_terms.sql``. Result timestamps are
timezone-naive UTC. Where SQL cannot express the full result, as with estimates, graphs and models, the queries in
``FACT_SQL_DIRS`` compute exact reference values that the result must be consistent with.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FACT_SQL_DIRS = (SQL_DIR / "facts", SQL_DIR.parents[1] / "models" / "sql")


def prepend_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a query references, directly or transitively."""
    required_ctes: list[str] = []
    for cte in reversed((SQL_DIR / "_terms.sql").read_text().strip().split("\n\n")):
        cte_name = re.search(r"^(\w+) AS ", cte, re.MULTILINE)[1]
        if any(re.search(rf"\b{cte_name}\b", query) for query in (sql, *required_ctes)):
            required_ctes.insert(0, cte)
    return (
        "WITH\n{}\nSELECT * FROM (\n{}\n)".format(
            ",\n".join(required_ctes), sql.strip()
        )
        if required_ctes
        else sql
    )


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load a directory's queries, keyed by name and ready to run against views named after the input tables."""
    return {
        path.stem: prepend_ctes(path.read_text())
        for path in sorted(sql_dir.glob("[!_]*.sql"))
    }
