"""Pipelines (ingest, star loads, replays, streams) and the jobs that run them on table folders."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables.

    Only jobs whose result SQL can state exactly have one.
    """
    p = _SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
