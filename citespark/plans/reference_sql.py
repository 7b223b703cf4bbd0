"""DuckDB SQL stating what a query returns, for checking the Spark jobs.

Each query with a statement in SQL has a ``<name>.sql`` file beside the
jobs in ``citespark/plans/``; the tables are registered as views under their
names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("citespark.plans")
    if not folder.is_dir():
        return out
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
