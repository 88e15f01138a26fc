"""SQL restatements of queries for DuckDB, read from the .sql files beside this module.

``sql/warehouse_ctes.sql`` states landing, staging, the price history, the
marts and the fact as common table expressions over the raw tables; each
other file is one query's final SELECT over them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
SHARED = "warehouse_ctes"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _load() -> dict[str, str]:
    shared = _read(SHARED)
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        name = fname[:-4]
        if fname.endswith(".sql") and name != SHARED:
            out[name] = f"{shared}\n{_read(name)}"
    return out


ORACLE_SQL = _load()
