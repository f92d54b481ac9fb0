"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, so a few centroids per half make a fine
grid of cells. A query walks the grid from the nearest pair of centroids outwards, in order of
summed distance, until the cells it has passed hold a given share of all vectors. Those
vectors are scored exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep
from ratelens.llm.vectors import unit_rows, usable

CENTROIDS = 16  # per half
SAMPLED_VECTORS = 20_000  # vectors that the centroids are fitted on, about
BLOCK = 4000  # vectors, and queries, that a task scores together, about


def fit_centroids(points: np.ndarray, count: int, seed: int = 3, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by k-means."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of ``left[i] + right[j]`` until they hold ``wanted`` vectors.

    A heap holds the frontier of the walk over both distances in ascending order.
    """
    rows, columns = np.argsort(left), np.argsort(right)
    heap, seen, found, held = [(left[rows[0]] + right[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[rows[a]] + right[columns[b]], a, b))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, share: float = 0.75) -> DataFrame:
    """For each query the nearest vectors found: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``. Nearness is the cosine in double precision, ties
    go to the smaller ``vec_id``, and a query is no neighbour of itself. Each query is scored
    against the cells nearest to it that hold at least ``share`` of all vectors, and more than
    ``count``; where there are no clusters to exploit, recall needs a large share. Vectors without
    a direction take no part. Centroids are fitted on about SAMPLED_VECTORS of the distinct
    vectors; every row is indexed.
    """
    rows = usable(vectors)
    total, distinct = rows.agg(F.count("*"), F.count_distinct(F.xxhash64("vector"))).first()
    wanted = max(share * total, count + 1)  # one may be the query itself
    drawn = F.pmod(F.xxhash64(F.lit(9), "vector"), F.lit(1 << 30)) < int(
        min(1.0, SAMPLED_VECTORS / max(1, distinct)) * (1 << 30)
    )
    sample = rows.where(drawn).select("vector").distinct().toPandas()["vector"]
    if not len(sample):
        return queries.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").where("false")
    points = unit_rows(sample)
    half = points.shape[1] // 2
    grids = [fit_centroids(part, CENTROIDS) for part in (points[:, :half], points[:, half:])]

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        units = unit_rows(column)
        first, second = (squared_distances(u, g).argmin(axis=1) for u, g in zip((units[:, :half], units[:, half:]), grids, strict=True))
        return pd.Series(first * len(grids[1]) + second)

    indexed = keep(rows.withColumn("cell", cell_of("vector")), "vector-index")
    sizes = np.zeros(len(grids[0]) * len(grids[1]), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]

    @F.pandas_udf("array<int>")
    def cells_near(column: pd.Series) -> pd.Series:
        units = unit_rows(column)
        first, second = (squared_distances(u, g) for u, g in zip((units[:, :half], units[:, half:]), grids, strict=True))
        return pd.Series([nearest_cells(a, b, sizes, wanted) for a, b in zip(first, second, strict=True)])

    asked = keep(usable(queries).withColumn("cells", cells_near("vector")), "vector-queries")
    # Blocks of a cell's vectors meet blocks of the queries that reach the cell.
    blocks = F.get(F.lit([int(s) // BLOCK + 1 for s in sizes]), F.col("cell"))
    groups = asked.count() // BLOCK + 1
    probes = asked.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        F.explode("cells").alias("cell"),
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("query_block"),
    ).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    stored = indexed.select(
        "vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block")
    ).withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def score(probes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(probes) and len(stored):
            units, ids = unit_rows(stored["vector"]), stored["vec_id"].to_numpy()
            for query, unit in zip(probes["query_id"], unit_rows(probes["vector"]), strict=True):
                # Summed row by row, so that equal vectors get equal scores everywhere.
                scores = (units * unit).sum(axis=1)
                scores[ids == query] = -np.inf
                least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
                best = np.flatnonzero((scores >= least) & (scores > -np.inf))
                best = best[np.lexsort((ids[best], -scores[best]))[:count]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["cell", "block", "query_block"]
    scored = probes.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(score, "query_id long, vec_id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
