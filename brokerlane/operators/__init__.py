"""DataFrame -> DataFrame operators, one module per subject.

Reference SQL that restates a query for DuckDB lives beside the code as
``sql/<name>.sql``; ``reference_sql(name)`` returns it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
