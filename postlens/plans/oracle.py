"""DuckDB SQL stating the expected result of queries, for testing.

Each ``sql/<query>.sql`` holds the final SELECT of one query; it runs after the
common table expressions of ``sql/warehouse_chain.sql`` over views named like
the input tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_CHAIN = "warehouse_chain"


def reference_sql(name: str) -> str:
    """The whole DuckDB statement for query ``name``."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    chain = (_SQL_DIR / f"{_CHAIN}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    final = "\n".join(lines).strip()
    if final.startswith(","):
        return f"{chain}{final}"
    return f"{chain}\n{final}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_SQL_DIR.glob("*.sql")) if p.stem != _CHAIN}
