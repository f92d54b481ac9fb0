"""Near-duplicate embeddings by quantised tile products.

Vectors are dealt into blocks, and every two blocks meet in one task, which multiplies them
tile by tile in 8-bit precision, so no pair is left out. Each vector knows how far quantisation
moved it, which bounds the error of every product: only pairs that may lie on either side of
the threshold are multiplied again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.tables import keep
from ratelens.llm.vectors import unit_rows, usable

TILE = 2000  # vectors on one side of a tile
BLOCKS = 12  # at least; each vector is sent to so many tasks
BLOCK = 16_000  # vectors in a block at most, about


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and how far each vector was moved."""
    scales = np.abs(rows).max(axis=1) / 127
    codes = np.rint(rows / scales[:, None]).astype(np.int8)
    moved = np.linalg.norm(rows - codes * scales[:, None], axis=1)
    return codes, scales, moved


def linked(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right``, rows at unit length, of the pairs that reach the cosine."""
    codes_l, scales_l, moved_l = quantise(left)
    codes_r, scales_r, moved_r = quantise(right)
    products = codes_l.astype(np.float32) @ codes_r.astype(np.float32).T
    products *= scales_r.astype(np.float32)
    rounding = 1e-6 + left.shape[1] * 2.0**-23  # of sums in single precision
    # Most pairs are ruled out by the largest error that their row can have.
    least = (cosine - moved_l - (1 + moved_l) * moved_r.max() - rounding) / scales_l
    rows, columns = np.nonzero(products >= least.astype(np.float32)[:, None])
    found = products[rows, columns] * scales_l[rows]
    error = moved_l[rows] + (1 + moved_l[rows]) * moved_r[columns] + rounding
    result = found - error >= cosine
    unsure = np.flatnonzero(~result & (found + error >= cosine))
    for first in range(0, len(unsure), 100_000):
        part = unsure[first : first + 100_000]
        result[part] = (left[rows[part]] * right[columns[part]]).sum(axis=1) >= cosine
    return rows[result], columns[result]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per row of ``vec_id, embedding``: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine, in double precision, is at least ``cosine``; all pairs are
    compared. ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` marks the vector that has it. Vectors without a direction
    link with nothing. Equal vectors are compared once and counted as often as they occur. All
    vectors must have the same number of components.
    """
    names = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    rows = usable(vectors)
    distinct = keep(
        rows.select("vec_id", "vector", *names)
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("times"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    blocks = max(BLOCKS, -(-distinct.count() // BLOCK))
    tiles = (
        distinct.select("vec_id", "times", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        low, high = pair["low"].iloc[0], pair["high"].iloc[0]
        ids, times, block = (pair[c].to_numpy() for c in ("vec_id", "times", "block"))
        units = unit_rows(pair["vector"])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype="int64")]
        for i in range(0, len(left), TILE):
            for j in range(i if low == high else 0, len(right), TILE):
                rows, columns = left[i : i + TILE], right[j : j + TILE]
                a, b = linked(units[rows], units[columns], cosine)
                a, b = rows[a], columns[b]
                if low == high and i == j:  # each pair once, and none of a vector with itself
                    a, b = a[a < b], b[a < b]
                if not len(a):
                    continue
                links = np.bincount(a, times[b], len(ids)) + np.bincount(b, times[a], len(ids))
                root = ids.copy()
                while True:  # the smallest id that links lead to within the tile
                    before = root.copy()
                    np.minimum.at(root, a, before[b])
                    np.minimum.at(root, b, before[a])
                    if (root == before).all():
                        break
                some = links > 0
                found.append(pd.DataFrame({"vec_id": ids[some], "links": links[some].astype("int64"), "root": root[some]}))
        return pd.concat(found)

    found = keep(
        tiles.select("low", "high", "block", "vec_id", "times", "vector")
        .groupBy("low", "high")
        .applyInPandas(compare, "vec_id long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    described = keep(
        distinct.join(links, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "k1",
            "k2",
            (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-groups",
    )
    members = rows.select("vec_id", *names).join(described, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = vectors.select("vec_id").join(members.select("vec_id"), "vec_id", "left_anti")
    everyone = members.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return everyone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
