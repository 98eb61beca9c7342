"""Exact nearest vectors by inner product, pruned with segment statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
SEGMENTS = (1, 4, 16)
# Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors with every component x turned into floor(scale * x): vec_id, vector.

    Leaves out null ids and vectors that are null, empty, or hold a null or non-finite component.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("bigint"), wide.alias("wide"))
        .filter(F.col("vec_id").isNotNull() & F.col("wide").isNotNull() & (F.size("wide") > 0))
        .filter(finite)
        .select("vec_id", F.transform("wide", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that the product of two
    rows is never below the vectors' inner product (Cauchy-Schwarz within each segment)."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [part.mean(axis=1) * np.sqrt(part.shape[1]) for part in parts]
    deviations = [part.std(axis=1) * np.sqrt(part.shape[1]) for part in parts]
    return np.stack(means + deviations, axis=1)


def inner(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products with a query; Python integers where doubles could round."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).max() * len(query) >= EXACT:
        return np.array([sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in vectors], dtype=object)
    return vectors @ query


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of the block for each query.

    The squared distance of two vectors is their squared lengths less twice their inner
    product, so a lower bound on one is an upper bound on the other. Bounds
    from one segment, then 4, then 16 drop vectors that can't reach the k-th best exact
    score found so far; what survives all three is scored exactly.
    """
    found: list[tuple[int, int, int]] = []
    vectors = vectors.sort_values("vec_id", kind="stable")
    for size, own in queries.groupby(queries["vector"].str.len()):
        same = vectors[vectors["vector"].str.len() == size]
        if same.empty:
            continue
        ids, rows = same["vec_id"].to_numpy(), np.stack(same["vector"].to_numpy())
        levels = [statistics(rows, n) for n in SEGMENTS]
        slack = 1e-9 * size * max(np.abs(rows).max(), 1)
        for query_id, query in zip(own["vec_id"], own["vector"], strict=True):
            alive = np.flatnonzero(ids != query_id)
            bounds = [statistics(query[None, :], n)[0] for n in SEGMENTS]
            room = slack * max(np.abs(query).max(), 1)
            # A first threshold: the exact scores of the vectors with the best finest bounds.
            finest = levels[-1][alive] @ bounds[-1]
            first = alive[np.argpartition(-finest, k)[:k]] if len(alive) > k else alive
            least = min(inner(rows[first], query), default=0) if len(first) == k else -np.inf
            for level, bound in zip(levels, bounds, strict=True):
                alive = alive[level[alive] @ bound + room >= least]
            scores = inner(rows[alive], query)
            best = np.lexsort((ids[alive], -scores))[:k] if scores.dtype != object else sorted(
                range(len(alive)), key=lambda i: (-scores[i], ids[alive[i]])
            )[:k]
            found += [(query_id, ids[alive[i]], int(scores[i])) for i in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Queries are the vectors whose id is divisible by ``every``. Queries and vectors are
    dealt into blocks by hash, each pair of blocks is searched as one group, and the blocks'
    bests are merged. Ties go to the smaller ``vec_id``; a row with the query's own id is no
    candidate; vectors of another dimension than the query's don't compare with it.
    A query id that several rows have is searched once, with the smallest of their vectors; as
    candidates, repeated rows count each. Components are floored after scaling by 256; vectors that are null or
    hold nulls or non-finite numbers take no part. Returns query_id, rank, vec_id, score.
    """
    whole = whole_vectors(vectors)
    total = vectors.count()
    spread = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks = -(-total // (every * QUERY_BLOCK)) or 1
    vector_blocks = max(-(-total // VECTOR_BLOCK), spread)

    def dealt(blocks: int):
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))

    def every_block(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))

    queries = (
        whole.filter(F.col("vec_id") % every == 0)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("query_block", dealt(query_blocks))
        .withColumn("vector_block", every_block(vector_blocks))
    )
    others = whole.withColumn("vector_block", dealt(vector_blocks)).withColumn("query_block", every_block(query_blocks))
    keys = ["query_block", "vector_block"]
    best = (
        queries.groupBy(*keys)
        .cogroup(others.groupBy(*keys))
        .applyInPandas(lambda a, b: search_block(a, b, k), "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
