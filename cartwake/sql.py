"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each job whose result can be expressed exactly has a ``<job>.sql`` file next to its module. The queries are not meant
to scale. They document the expected output and are used to verify the jobs on small datasets.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE / "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions, such as ``ad_clicks``, to a query."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def load_statements() -> dict[str, str]:
    """Load the reference queries, keyed by job name. They run against views named after the input tables."""
    sql_paths = sorted(set(_PACKAGE.rglob("*.sql")) - {_SHARED_VIEWS_PATH})
    return {
        path.stem: with_shared_views(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
