"""Jobs: each reads the landing tables of a source folder and returns a DataFrame.

Job functions take ``(spark, source_dir)``; the composable parts they are built from
take DataFrames, so the same logic runs on tables from any catalog or path.

Beside the jobs, ``*.sql`` files state what several jobs return as plain SQL over the
landing tables (registered as views under their own names). They are written in the
long form, for DuckDB, and serve as independent reference queries in the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query ``<name>.sql`` shipped with the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
