"""Reference SQL (DuckDB dialect) that states what some queries return.

Each file in sql/ is named for the query it describes and reads the tables as
views under their folder names. The queries' own tests compare the Spark
result with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
