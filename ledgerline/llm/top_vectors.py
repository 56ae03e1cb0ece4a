"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

Each dimension is a query term, and a shard stores for it the weight of every
vector. A term adds between a least and a greatest product of the query's weight
with the shard's weights. The essential terms are those without which no vector
can pass the k-th best score so far: they are read for all vectors, the others only
for vectors that can still pass it. The better the scores found, the fewer terms
are essential.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.whole_numbers import all_finite, as_long, exact_products, rows_of, scaled

# Every shard meets every block of queries once, so larger ones mean fewer copies of both.
SHARD_ROWS = 8192
QUERY_ROWS = 4096
# Further terms are probed in steps of so many, after which vectors that fell behind are dropped.
STEP = 32


def best_of_shard(queries: np.ndarray, own: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row its k best vectors of a shard, as (row, positions, scores), ties to smaller ids.

    `ids` ascend; `own` holds each query's id, which never answers itself. Scores
    are whole numbers that doubles hold exactly.
    """
    low, high = weights.min(axis=0), weights.max(axis=0)
    by_term = np.ascontiguousarray(weights.T)
    for row, query in enumerate(queries):
        least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
        order = np.argsort(least - most, kind="stable")
        asked = query[order]
        # What the terms from each place in the order on can add, and what those before it add at least.
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
        floor = np.append(0.0, np.cumsum(least[order]))
        best, scores, needed = np.empty(0, np.int64), np.empty(0), -np.inf
        start, size = 0, 4 * k
        while start < len(ids):
            part = slice(start, start + size)
            essential = np.count_nonzero(floor + rest > needed)
            done = min(essential, len(order))
            found = asked[:done] @ by_term[order[:done], part]
            # Later vectors have larger ids, so an equal score is not enough.
            alive = np.flatnonzero((found + rest[done] > needed) & (ids[part] != own[row]))
            at, found = start + alive, found[alive]
            while done < len(order) and len(at):
                probed = np.zeros(len(order))
                probed[order[done : done + STEP]] = asked[done : done + STEP]
                # Rows of the few vectors left are quicker to fetch than their places in every term.
                found += weights[at] @ probed
                done = min(done + STEP, len(order))
                alive = found + rest[done] > needed
                at, found = at[alive], found[alive]
            if len(at):
                best, scores = np.append(best, at), np.append(scores, found)
                top = np.argsort(-scores, kind="stable")[:k]
                best, scores = best[top], scores[top]
                needed = scores[-1] if len(top) == k else -np.inf
            start, size = start + size, 2 * size
        yield row, best, scores


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The k rows of `vectors` with the largest integer inner product for each row of `queries`.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. A query's own vec_id is no candidate.
    Components are scaled and rounded down first. Vectors are compared only with
    queries of as many components. Rows without a vec_id, and vectors that are
    empty or hold a NULL or non-finite component, take no part. Repeated query
    rows count once; a vec_id that `vectors` repeats may appear repeatedly.
    Scores that a long cannot hold are returned as the nearest long.
    """
    vectors, queries = (
        df.where(all_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        for df in (vectors, queries)
    )
    queries = queries.distinct()
    n_vectors, n_queries = vectors.count(), queries.count()
    shards, blocks = -(-n_vectors // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1

    def dealt(df: DataFrame, own: int, own_name: str, others: int, other_name: str, role: int) -> DataFrame:
        """Rows of df in a part of their own, repeated for every part of the other side."""
        return df.select(
            "vec_id",
            "embedding",
            F.pmod(F.xxhash64("vec_id", F.lit(role)), F.lit(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_name),
            F.size("embedding").alias("dimensions"),
            F.lit(role).alias("role"),
        )

    sides = dealt(vectors, shards, "shard", blocks, "block", 0).unionByName(dealt(queries, blocks, "block", shards, "shard", 1))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        role, ids, raw = table["role"].to_numpy(), table["vec_id"].to_numpy(), rows_of(table["embedding"])
        weights, long = scaled(raw, scale)
        asked, kept = role == 1, role == 0
        found = []
        if (asked & ~long).any() and (kept & ~long).any():
            own, others = ids[asked & ~long], ids[kept & ~long]
            for row, at, scores in best_of_shard(weights[asked & ~long], own, weights[kept & ~long], others, k):
                found.append((np.full(len(at), own[row]), others[at], scores.astype(np.int64)))
        # Very long vectors are rare; their products are summed as whole numbers of any size.
        for query in np.flatnonzero(asked & (long | (kept & long).any())):
            at = np.flatnonzero(kept & (long | long[query]) & (ids != ids[query]))
            scores = exact_products(raw[at], raw[query], scale)
            best = sorted(range(len(at)), key=lambda i: (-scores[i], i))[:k]
            found.append((np.full(len(best), ids[query]), ids[at[best]], np.array([as_long(scores[i]) for i in best], np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = sides.groupBy("shard", "block", "dimensions").applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
