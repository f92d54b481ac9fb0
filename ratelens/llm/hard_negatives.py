"""Hard negatives for contrastive training: close vectors of other labels, mined exactly.

An anchor's positives are its closest vectors of the same label. For each positive, the hard
negatives are the closest vectors of other labels whose score lies in a window below the
positive's. Scores are inner products of integer vectors, so they are exact.

Blocks of anchors meet blocks of candidates. The anchors of a block form a minimum spanning
tree, and scores pass down its edges: a candidate's score at an anchor differs from that at the
anchor's parent by at most the edge's length times the candidate's norm. Only candidates whose
bounds reach what is asked for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep

ANCHORS_PER_BLOCK = 500  # about; blocks are hashed from ids
ROWS_PER_BLOCK = 10_000
EXACT = 2.0**53  # doubles hold all integers up to here


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Edges of a minimum spanning tree as ``(child, parent, length)``, parents first.

    The first point is the root, its own parent.
    """
    nearest, parent = np.full(len(points), np.inf), np.zeros(len(points), dtype=int)
    waiting = np.ones(len(points), dtype=bool)
    nearest[0] = 0
    while waiting.any():
        child = int(np.where(waiting, nearest, np.inf).argmin())
        waiting[child] = False
        yield child, int(parent[child]), float(nearest[child])
        distances = np.sqrt(((points - points[child]) ** 2).sum(axis=1))
        closer = waiting & ((distances < nearest) | np.isinf(nearest))
        nearest[closer], parent[closer] = distances[closer], child


def as_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def inner_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products; large values leave the doubles for Python's integers."""
    a, b = rows.astype(np.float64), vector.astype(np.float64)
    if len(rows) and np.sqrt((a * a).sum(axis=1).max() * (b * b).sum()) >= EXACT:
        return (rows.astype(object) * vector.astype(object)).sum(axis=1).astype(np.int64)
    return (a @ b).astype(np.int64)


def bounded_scores(
    anchors: np.ndarray, rows: np.ndarray, needed: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may matter and their exact scores.

    ``needed(anchor, low, high)`` tells from bounds on the scores of all rows which to score.
    """
    points = anchors.astype(np.float64)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    # Room for rounding: far above the error of doubles in lengths, norms and their product.
    norms = norms * (1 + 1e-9)
    bounds = {}
    for child, parent, length in spanning_tree(points):
        if child == parent:
            low, high = np.full(len(rows), -np.inf), np.full(len(rows), np.inf)
            which = np.arange(len(rows))
        else:
            reach = length * (1 + 1e-9) * norms + 1
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            which = np.flatnonzero(needed(child, low, high))
        scores = inner_products(rows[which], anchors[child])
        low[which] = high[which] = scores
        bounds[child] = low, high
        yield child, which, scores


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id."""
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _meet(anchors: DataFrame, vectors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Apply ``find`` to every pair of a block of anchors and a block of vectors."""
    n_anchors = anchors.count() // ANCHORS_PER_BLOCK + 1
    n_blocks = vectors.count() // ROWS_PER_BLOCK + 1
    every_anchor_block = F.sequence(F.lit(0), F.lit(n_anchors - 1))
    every_block = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(n_anchors)).cast("int")
    asked = anchors.withColumn("anchor_block", own).withColumn("block", F.explode(every_block))
    own = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).cast("int")
    stored = vectors.withColumn("block", own).withColumn("anchor_block", F.explode(every_anchor_block))
    key = ["anchor_block", "block"]

    def pair(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})
        width = max(asked["vector"].str.len().max(), stored["vector"].str.len().max())
        return find(asked, as_rows(asked["vector"], width), stored, as_rows(stored["vector"], width))

    return asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(pair, schema)


def closest_of_same_label(anchors: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Per anchor its ``count`` best other vectors of the same label: ``anchor_id, positive_id, score``."""

    def find(asked: pd.DataFrame, points: np.ndarray, stored: pd.DataFrame, rows: np.ndarray) -> pd.DataFrame:
        ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
        anchor_ids, anchor_labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()

        def fits(anchor: int) -> np.ndarray:
            return (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])

        def needed(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = fits(anchor)
            certain = low[own]
            least = np.partition(certain, -count)[-count] if len(certain) > count else -np.inf
            return own & (high >= least)

        found = []
        for anchor, which, scores in bounded_scores(points, rows, needed):
            own = fits(anchor)[which]
            which, scores = which[own], scores[own]
            top = best(scores, ids[which], count)
            found.append(
                pd.DataFrame({"anchor_id": anchor_ids[anchor], "positive_id": ids[which[top]], "score": scores[top]})
            )
        return pd.concat(found)

    found = _meet(anchors, vectors, find, "anchor_id long, positive_id long, score long")
    rank = F.expr("row_number() over (partition by anchor_id order by score desc, positive_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, label, vector``, with vectors of whole numbers whose inner
    products fit 64 bits; ``anchors`` are rows of ``vectors``. For each anchor and each of its
    ``positives`` best vectors of the same label, the ``negatives`` best vectors of other labels
    come back whose score is ``low_percent`` to ``high_percent`` of the positive's. Ties go to
    the smaller ``vec_id``. Where fewer fit, all of them come back, and pairs without any have no row.

    Rows with a null label, id or vector, or a null component, take no part. Missing components
    of shorter vectors count as zero, and repeated rows count once. Other columns are ignored;
    empty tables give an empty one.
    """
    complete = "vec_id is not null and label is not null and forall(vector, x -> x is not null)"
    columns = ["vec_id", "label", F.col("vector").cast("array<long>").alias("vector")]
    stored = keep(vectors.select(*columns).where(complete).distinct(), "candidate-vectors")
    asked = keep(anchors.select(*columns).where(complete).distinct(), "anchor-vectors")
    pairs = keep(closest_of_same_label(asked, stored, positives), "positive-pairs")
    own = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("positive_id", "score"))).alias("positives")
    )
    asked = keep(
        asked.join(own, "vec_id").select(
            "vec_id", "label", "vector", "positives.positive_id", F.col("positives.score").alias("positive_score")
        ),
        "anchors-with-positives",
    )

    def in_window(score: np.ndarray, positive: int) -> np.ndarray:
        # Rounded to whole scores in Python's integers, so that no product overflows.
        least, most = -(-low_percent * int(positive) // 100), high_percent * int(positive) // 100
        return (score >= least) & (score <= most)

    def find(asked: pd.DataFrame, points: np.ndarray, stored: pd.DataFrame, rows: np.ndarray) -> pd.DataFrame:
        ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
        anchor_labels, windows = asked["label"].to_numpy(), asked["positive_score"].to_numpy()

        def needed(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            least = min(low_percent * int(p) / 100 for p in windows[anchor])
            most = max(high_percent * int(p) / 100 for p in windows[anchor])
            return (labels != anchor_labels[anchor]) & (high >= least - 1) & (low <= most + 1)

        found = []
        for anchor, which, scores in bounded_scores(points, rows, needed):
            other = labels[which] != anchor_labels[anchor]
            which, scores = which[other], scores[other]
            for positive_id, positive in zip(asked["positive_id"].iloc[anchor], windows[anchor], strict=True):
                inside = np.flatnonzero(in_window(scores, positive))
                top = inside[best(scores[inside], ids[which[inside]], negatives)]
                found.append(
                    pd.DataFrame(
                        {
                            "anchor_id": asked["vec_id"].iloc[anchor],
                            "positive_id": positive_id,
                            "negative_id": ids[which[top]],
                            "positive_score": positive,
                            "negative_score": scores[top],
                        }
                    )
                )
        return pd.concat(found)

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _meet(asked, stored, find, schema)
    rank = "row_number() over (partition by anchor_id, positive_id order by negative_score desc, negative_id)"
    return (
        found.withColumn("rank", F.expr(rank))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
