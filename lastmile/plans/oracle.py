"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the common
cleaning, gating and current-plan steps are shared CTEs in ``sql/_kept.sql``.
The texts run over the landed tables registered as views under their names
and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Full DuckDB SQL for one query: the shared CTEs followed by its own SELECT."""
    shared = (SQL_DIR / "_kept.sql").read_text().strip()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
