"""Nearest neighbours by cosine, searched with one-bit codes of randomly rotated vectors.

A unit vector is rotated at random and only the signs of its components are kept, packed
into bits, with one correction scalar: the inner product of the vector and its code. Bits
and scalar give an unbiased estimate of the inner product with a query, and an error bound
(Gao and Long, 2024). The best estimates are computed exactly first; then every vector
whose bound still reaches the k-th best score is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

FOUND = "query_id long, vec_id long, score double"


def rotation(dim: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and the correction scalar of each."""
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Estimated inner products, one row per query."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    return ((queries @ turn).astype(np.float32) @ signs.T) / (math.sqrt(dim) * scalars.astype(np.float32))


def error_bound(scalars: np.ndarray, dim: int, sureness: float) -> np.ndarray:
    """How far an estimate may be off, for ``sureness`` standard deviations."""
    return sureness * np.sqrt(np.maximum(0, 1 / scalars**2 - 1) / max(1, dim - 1))


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, sureness: float = 3.0
) -> pd.DataFrame:
    """The k nearest of ``vectors`` for each query, without the query itself."""
    norms, query_norms = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    turn = rotation(vectors.shape[1])
    codes, scalars = encode(vectors / norms[:, None], turn)
    bound = error_bound(scalars, vectors.shape[1], sureness)
    out = []
    for start in range(0, len(query_ids), 256):
        some = slice(start, start + 256)
        guesses = estimate(codes, scalars, queries[some] / query_norms[some, None], turn)
        for q, guess in enumerate(guesses, start):
            guess[ids == query_ids[q]] = -np.inf

            def exact(at: np.ndarray, q: int = q) -> np.ndarray:
                return (vectors[at] * queries[q]).sum(axis=1) / (norms[at] * query_norms[q])

            first = np.argpartition(-guess, min(8 * k, len(ids) - 1))[: 8 * k]
            first = first[guess[first] > -np.inf]
            least = np.sort(exact(first))[-k] if len(first) >= k else -np.inf
            near = np.flatnonzero((guess + bound >= least - 1e-6) & (guess > -np.inf))
            near = np.union1d(near, first)
            scores = exact(near)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, all components finite, not all zero."""
    return F.expr(
        f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        f" and exists({vector}, x -> x != 0)"
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 65_536) -> DataFrame:
    """The k nearest rows of ``vectors`` (vec_id, embedding) for each row of ``queries``.

    Returns query_id, rank, vec_id and score (cosine), nearest first, ties to the smaller
    id. Unusable vectors take no part, and vectors of another length than the query's are
    not compared. Blocks of queries meet blocks of vectors, each pair in a task of its own;
    every row is searched. Repeated ids count once.
    """
    clean = [
        saved(
            part.where(usable("embedding")).where("vec_id is not null")
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .dropDuplicates(["vec_id"]).withColumn("dim", F.size("embedding")),
            name,
        )
        for part, name in ((vectors, "vectors"), (queries, "queries"))
    ]
    n_vectors, n_queries = (part.count() for part in clean)
    rows = min(block_rows, max(2_048, n_vectors // 32))
    blocks, query_blocks = max(1, math.ceil(n_vectors / rows)), max(1, math.ceil(n_queries / block_rows))

    def dealt(part: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return part.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))),
        })

    def searched(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(
            vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]),
            queries["vec_id"].to_numpy(), np.stack(queries["embedding"]), k,
        )

    keys = ["dim", "block", "query_block"]
    found = (
        dealt(clean[0], "block", blocks, "query_block", query_blocks).groupBy(*keys)
        .cogroup(dealt(clean[1], "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInPandas(searched, FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
