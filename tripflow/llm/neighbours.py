"""Nearest vectors by collision-counting hashing.

Each hash function projects a vector on one random line, and a block of vectors is sorted
along every line. Around a query's projections, windows of equal width are opened and
widened step by step, which has the effect of hashing again with larger buckets. A vector
that lies in enough windows is compared exactly. Blocks of vectors and of queries meet in
tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors and most queries in a task, about.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096
LINES = 24
#: A vector is compared once it lies in so many of the windows.
COLLISIONS = 13
#: Windows are wide enough at this half-width times the distance of the k-th best vector: a
#: nearer one lies in each window with a probability of 0.8, and in 13 of 24 with 0.998.
REACH = 1.28
#: Half-widths of the windows. Unit vectors are at most 2 apart; the last holds all vectors.
WIDTHS = (0.1, 0.3, 0.6, 0.9, 1.3, 1.8, 2.6, float("inf"))


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best of a block for each query: ``(query_id, vec_id, score)``."""
    lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], LINES))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    units = vectors / norms[:, None]
    places = units @ lines
    order = np.argsort(places, axis=0).T.astype(np.int32)
    places = np.take_along_axis(places, order.T, axis=0).T
    lengths = np.sqrt((queries * queries).sum(axis=1))
    centres = ((queries / lengths[:, None]) @ lines).T
    edges = np.array([[[np.searchsorted(p, x + side * width) for p, x in zip(places, centres, strict=True)] for side in (-1, 1)] for width in WIDTHS])
    found = []
    for i, (query, query_id) in enumerate(zip(queries, query_ids, strict=True)):
        low = high = edges[0, 0, :, i]
        hits = np.zeros(len(ids), np.int64)
        scores = np.full(len(ids), -np.inf)
        new = ids != query_id
        kth = -np.inf
        for width, (wider_low, wider_high) in zip(WIDTHS, edges[..., i], strict=True):
            entered = [o[a:b] for o, a, b in zip(order, wider_low, low, strict=True) if a < b]
            entered += [o[a:b] for o, a, b in zip(order, high, wider_high, strict=True) if a < b]
            low, high = wider_low, wider_high
            if not entered:
                continue
            hits += np.bincount(np.concatenate(entered), minlength=len(ids))
            some = np.flatnonzero(new & (hits >= COLLISIONS))
            scores[some] = units[some] @ (query / lengths[i])
            new[some] = False
            kth = np.partition(scores, -k)[-k] if len(ids) >= k else -np.inf
            # The squared distance of two unit vectors is 2 - 2 times their cosine.
            if kth > -np.inf and width >= REACH * np.sqrt(max(0.0, 2 - 2 * kth)):
                break
        # Products of matrices round differently from row to row; equal vectors must tie.
        best = np.flatnonzero(scores >= max(kth, -2.0) - 1e-9)
        scores[best] = (vectors[best] * query).sum(axis=1) / (norms[best] * lengths[i])
        best = best[np.lexsort((ids[best], -scores[best]))][:k]
        found += [(int(query_id), int(ids[i]), float(scores[i])) for i in best]
    return found


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The rows where
    ``is_query`` holds are searched among all others. The cosine is computed in double
    precision; ties go to the smaller id, and ``rank`` starts from 1. A query with fewer
    than ``k`` others gets all of them.

    Vectors that are NULL, zero, or hold NULL or a non-finite component take no part, nor do
    rows without an id. Vectors are compared with those of their own length. Repeated rows
    count once, and rows with the id of the query count as its own.
    """
    rows = (
        vectors.where(F.col("vec_id").isNotNull())
        .withColumn("asked", F.coalesce(is_query, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "asked")
        .where(_usable(F.col("embedding")))
        .dropDuplicates(["vec_id", "embedding"])
        .withColumn("size", F.size("embedding"))
    )
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    vector_blocks, query_blocks = -(-total // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = rows.select("size", block(vector_blocks).alias("v"), every(query_blocks).alias("q"), "vec_id", "embedding")
    queries = rows.where("asked").select("size", every(vector_blocks).alias("v"), block(query_blocks).alias("q"), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["embedding"].combine_chunks()
        vectors = column.flatten().to_numpy().reshape(len(column), -1)
        # Powers of two change no digit of a cosine, but keep the squares of extreme vectors in range.
        return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]), table["vec_id"].to_numpy()

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _search(*matrix(left), *matrix(right), k) if len(left) and len(right) else []
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    key = ["size", "v", "q"]
    near = indexed.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
