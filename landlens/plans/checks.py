"""SQL statements (DuckDB dialect) that state what some jobs return, by brute force.

They are written independently of the Spark plans (cross joins, windows) so that the
two can be compared on small tables. Each statement reads the input tables as views
named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def check_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def check_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
