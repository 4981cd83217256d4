"""Jobs over the music tables: reports, data checks, feature stages and models.

Each job has a core that takes DataFrames and an entry point ``name(spark, root)``
that reads the raw tables under ``root``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Plain SQL stating what job ``name`` returns, for checking the job against a second engine."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
