"""Write small hand-built entity tables as Parquet with the library's fixed schemas."""

from __future__ import annotations

import os

from ratelens.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write each named table (list of dicts; missing fields are null) to ``folder``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
