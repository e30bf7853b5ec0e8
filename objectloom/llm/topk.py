"""Exact nearest rows by integer inner product, with blocks pruned by their bounds.

Candidates are stored in blocks of consecutive ids, each with its rows and the
largest and smallest value of every component. A query's best possible score
in a block follows from these alone. Blocks are scored from the highest bound
down, until no bound left can reach the query's k-th best score.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objectloom.sources.tables import read_table

BLOCK_ROWS = 64
# Rows that one task holds: candidates of a range, and queries against it.
RANGE_ROWS = 16_384
QUERY_ROWS = 1_024
# Float products are exact while every partial sum stays below this.
EXACT = 2**53


def quantize(vectors: DataFrame, scale: int, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``id, v`` and the columns ``more`` of every row, with ``v`` = floor(scale * component);
    rows without a whole, finite vector are left out."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(usable)
    return rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), *more)


def once_per_id(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id, v, asked`` of the rows that have an id (see ``quantize``), once for each id.

    Of rows that share an id the largest vector counts, compared component by component.
    """
    rows = quantize(vectors.where(F.col(id_col).isNotNull()), scale, id_col, vector_col, F.coalesce(is_query, F.lit(False)).alias("asked"))
    return rows.groupBy("id").agg(F.max("v").alias("v"), F.max("asked").alias("asked"))


def matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def best_in_range(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best rows by score, ties to the smaller id: query ids, row ids, scores."""
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0)) * rows.shape[1]
    kind = np.float64 if largest < EXACT else object
    queries, rows = queries.astype(kind), rows.astype(kind)
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for q, own, bound in zip(queries, query_ids, bounds):
        order = np.argsort(-bound, kind="stable")
        scores, where, at, step = np.empty(0, kind), np.empty(0, np.int64), 0, max(1, -(-2 * k // BLOCK_ROWS))
        while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[-1]):
            blocks = order[at : at + step]
            if len(scores) == k:
                blocks = blocks[bound[blocks] >= scores[-1]]
            new = (starts[blocks][:, None] + np.arange(BLOCK_ROWS)).ravel()
            new = new[new < len(rows)]
            new = new[ids[new] != own]
            scores, where = np.concatenate([scores, rows[new] @ q]), np.concatenate([where, new])
            best = np.lexsort((ids[where], -scores))[:k]
            scores, where, at, step = scores[best], where[best], at + step, step * 2
        found.append((np.full(len(where), own), ids[where], scores.astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows most similar to each query row: ``query_id, rank, <id_col>, score``.

    ``is_query`` is a condition on the rows; every row but the query's own is a
    candidate, and rows that share an id count as one. Scores are inner products of ``floor(scale * component)``; ties
    go to the smaller id. Vectors that are null, empty, or hold a null or a
    non-finite component take no part; shorter vectors count as filled up with
    zeros. Queries and candidates meet in blocks: each task scores one block
    of queries against one range of ids and returns at most ``k`` rows a query.
    """
    used = once_per_id(vectors, is_query, scale, id_col, vector_col)
    size = used.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.count_if("asked").alias("asked")).first()
    ranges = max(1, -(-size["n"] // RANGE_ROWS))
    groups = max(1, -(-size["asked"] // QUERY_ROWS))
    width = size["width"] or 1
    # Hashed ids deal rows evenly; within a task they are put in order of id.
    part = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = used.where("asked").select("id", "v", part(groups, 1).alias("g"), each(ranges).alias("r"))
    right = used.select("id", "v", each(groups).alias("g"), part(ranges, 2).alias("r"))

    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not queries.num_rows or not rows.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        rows = rows.sort_by("id")
        sides = [(matrix(t["v"].combine_chunks(), width), t["id"].to_numpy()) for t in (queries, rows)]
        return pa.table(dict(zip(names, best_in_range(*sides[0], *sides[1], k))))

    found = left.groupBy("g", "r").cogroup(right.groupBy("g", "r")).applyInArrow(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth vector."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
