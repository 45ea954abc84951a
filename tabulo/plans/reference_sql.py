"""What queries return, stated in SQL for DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

SQL = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Reference SQL by query. Files in ``sql/prepared`` go on from the common table expressions in
    ``sql/shared``, which read and clean the accident and survey files."""
    tables = (SQL / "shared" / "prepared_tables.sql").read_text()
    whole = {p.stem: p.read_text() for p in SQL.glob("*.sql")}
    return whole | {p.stem: tables.rstrip() + "\n" + p.read_text() for p in (SQL / "prepared").glob("*.sql")}
