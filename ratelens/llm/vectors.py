"""What near-duplicate search and nearest-neighbour search over embeddings share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that have a direction, in double precision.

    Vectors that are null, empty, zero, or hold null or non-finite components are left out.
    """
    kind = "array<double>"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast(kind).alias("vector")).where(
        finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one; scaled first, so that no square overflows."""
    rows = np.stack(vectors.to_numpy())
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
