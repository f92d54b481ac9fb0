"""DuckDB reference SQL for the jobs, one ``<job>.sql`` file per job that SQL can state.

Tests run each file over the same Parquet tables (registered as views under their table
names) and compare the rows with the Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
