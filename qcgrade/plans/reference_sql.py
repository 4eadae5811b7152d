"""Reference SQL of the queries, for checking them with an independent engine.

Each query's file under `sql/` holds its final SELECT; `grading_chain.sql`
holds the common table expressions that write the grading the direct way
(pairwise joins and repeated rows, no rewrites). The SQL reads the four
source tables as relations named `results`, `activities`, `activity_groups`
and `anomalies`, in the DuckDB dialect.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_CHAIN = "grading_chain"


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _CHAIN)


def reference_sql(name: str) -> str:
    """One SELECT statement computing the named query."""
    chain = "\n".join(
        line for line in _read(_CHAIN).splitlines() if not line.lstrip().startswith("--")
    )
    body = "\n".join(line for line in _read(name).splitlines() if not line.lstrip().startswith("--"))
    return f"WITH\n{chain}\n{body}"
