"""Nearest neighbours by inner product, through blocks of int8 products.

Queries and candidates meet as blocks of vectors.  A product of their int8
roundings bounds every inner product from both sides; only pairs whose upper
bound reaches the k-th best lower bound are computed again from the original
vectors, and the best of all blocks are merged by a heap.  Nothing is missed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# Most vectors in a block of candidates and of queries, and pairs looked at in one go.
CANDIDATE_ROWS, QUERY_ROWS, TILE_PAIRS = 32_768, 16_384, 4_000_000
SALTS = 16


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 roundings, their scales, the length of each rounding's error and each vector's length."""
    scale = np.abs(vectors).max(1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(vectors - whole * scale, axis=1), np.linalg.norm(vectors, axis=1)


def best_pairs(queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(query, candidate, inner product)`` that hold every query's ``k`` best and all that tie with them."""
    found = []
    c_whole, c_scale, c_error, c_length = _rounded(candidates)
    # sums of int8 products are exact in single precision up to 2**24
    exact = np.float32 if candidates.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    c_wide = c_whole.astype(exact).T.copy()
    step = max(1, TILE_PAIRS // len(candidates))
    for at in range(0, len(queries), step):
        part = queries[at:at + step]
        q_whole, q_scale, q_error, q_length = _rounded(part)
        near = (q_whole.astype(exact) @ c_wide) * q_scale[:, None] * c_scale
        # |qc - q'c'| <= |q - q'||c| + |q'||c - c'|, and a little for the rounding of this sum
        slack = q_error[:, None] * c_length + (q_length + q_error)[:, None] * c_error
        slack += 1e-5 * q_length[:, None] * c_length
        if k < len(candidates):
            least = np.partition(near - slack, len(candidates) - k, axis=1)[:, len(candidates) - k]
            q, c = np.nonzero(near + slack >= least[:, None])
        else:
            q, c = (x.ravel() for x in np.indices(near.shape))
        for start in range(0, len(q), 200_000):
            i, j = q[start:start + 200_000], c[start:start + 200_000]
            found.append((i + at, j, (part[i] * candidates[j]).sum(1)))
    return tuple(map(np.concatenate, zip(*found)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of vectors that are whole, finite and not zero."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine
                      & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other rows.

    Ties go to the smaller ``vec_id``; with fewer candidates all are returned.
    Vectors that are NULL, zero or hold NULL or non-finite components take no
    part.  Vectors are compared with those of their own length.  Other columns
    are ignored, and repeated ``vec_id``s count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable(vectors).dropDuplicates(["vec_id"])
    # Equal vectors tie everywhere, so of each set of copies only the k + 1 smallest ids can be
    # among anyone's k nearest.  Hot sets are thinned out in two steps.
    salted = Window.partitionBy("embedding", "_salt").orderBy("vec_id")
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = (rows.withColumn("_salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)))
           .withColumn("_n", F.row_number().over(salted)).where(F.col("_n") <= k + 1)
           .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1))
    distinct = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asked = rows.where(is_query).select("vec_id", "embedding")
    questions = asked.groupBy("embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    # the grid of blocks: every block of questions meets every block of candidates once
    across = max(1, -(-distinct.count() // CANDIDATE_ROWS), min(spark.sparkContext.defaultParallelism, distinct.count() // 2048))
    down = max(1, -(-questions.count() // QUERY_ROWS))
    left = questions.select("query", F.col("embedding").alias("question"), F.size("embedding").alias("size"),
                            F.pmod(F.xxhash64("query"), F.lit(down)).cast("int").alias("row"),
                            F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"))
    right = distinct.select("ids", F.col("embedding").alias("candidate"), F.size("embedding").alias("size"),
                            F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"),
                            F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(across)).cast("int").alias("column"))
    cell = ["size", "row", "column"]  # of the same types on both sides, else they never meet

    def meet(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(questions) or not len(candidates):
            return pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        # one more than k, as a query may meet its own vector
        q, c, score = best_pairs(_matrix(questions["question"]), _matrix(candidates["candidate"]), k + 1)
        order = np.lexsort((-score, q))
        rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        last = score[order][np.minimum(np.searchsorted(q[order], q[order]) + k, np.searchsorted(q[order], q[order], "right") - 1)]
        kept = order[(rank <= k) | (score[order] == last)]
        return pa.table({"query": questions["query"].take(pa.array(q[kept])), "ids": candidates["ids"].take(pa.array(c[kept])).cast(pa.list_(pa.int64())),
                         "score": score[kept]})

    met = (left.groupBy(*cell).cogroup(right.groupBy(*cell))
           .applyInArrow(meet, "query long, ids array<long>, score double"))

    def merge(found: pa.Table) -> pa.Table:
        pairs = ((-score, i) for ids, score in zip(found["ids"].to_pylist(), found["score"].to_pylist()) for i in ids)
        best = heapq.nsmallest(k + 1, pairs)
        return pa.table({"query": [found["query"][0].as_py()], "best": pa.array([[{"score": -s, "vec_id": i} for s, i in best]],
                         pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))})

    merged = met.groupBy("query").applyInArrow(merge, "query long, best array<struct<score: double, vec_id: long>>")
    own = asked.withColumnRenamed("vec_id", "query_id").join(questions, "embedding").select("query_id", "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (own.join(merged, "query").select("query_id", F.posexplode(others).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score")))
