"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``operators/sql/<query>.sql`` file is a complete query over the input
tables registered as views under their table names. A file may include
another file's query as a subquery by writing ``{name}``. Tests run these
against DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Files that are building blocks of other queries, not queries of their own.
FRAGMENTS = {"ledger_samples"}


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def expand(name: str, _seen=()) -> str:
    """Text of a query with ``{other}`` references replaced by their expanded text."""
    if name in _seen:
        raise ValueError(f"cyclic SQL reference through {name}")
    text = _raw(name)
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def sub(m):
        return expand(m.group(1), _seen + (name,))

    return re.sub(r"\{([a-z_0-9]+)\}", sub, text)


def oracle_queries() -> dict[str, str]:
    """Expanded SQL per query name."""
    return {p.stem: expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in FRAGMENTS}
