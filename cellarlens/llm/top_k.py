"""Exact top-k inner products by no-random-access aggregation of sorted lists.

For one query, each component orders the candidates by what it adds to their
score. Reading these lists from the top, in step, gives every candidate a lower
bound (what was read, plus the least that the unread lists can add) and an upper
bound (what was read, plus the last value read of each unread list). As soon as
no more than a few candidates have an upper bound that reaches the k-th lower
bound, nobody else can qualify, and only their scores are resolved.

Candidates are dealt into blocks of bounded size, whose lists are sorted once
and serve a block of queries; each pair of blocks is a task of its own, and the
winners of the blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .vectors import best, matrix, repeats, spread, top_rows, usable

#: Rows of a block of candidates and of queries.
CANDIDATES, QUERIES = 8192, 2048
#: Queries whose bounds a task holds at once, and the parts of the lists that are read in turn: an eighth, half, all.
AT_ONCE, DEPTHS = 128, (8, 2, 1)
_FOUND = "query_id long, vec_id long, score long"


def within_reach(queries: np.ndarray, values: np.ndarray, ranked: np.ndarray, k: int) -> np.ndarray:
    """Which rows of ``values`` can be among the ``k`` highest inner products with each query, ties included.

    ``ranked`` has each component's list in ascending order; it is read from the end that adds most to a query's score.
    All lists are read to the same depth, so what is read of them is what lies beyond the last values read. The bounds of
    all rows and queries are therefore sums of products with values that are cut off there. Queries that still have too
    many open rows go on to the next depth.
    """
    n = len(values)
    found = np.ones((n, len(queries)), dtype=bool)
    if k >= n:
        return found
    least, most = ranked[0], ranked[-1]
    rounding = np.abs(queries) @ np.maximum(np.abs(least), np.abs(most)) * 2.0 ** -48
    left = np.arange(len(queries))
    for depth in (max(k, n // part) for part in DEPTHS):
        high, low = ranked[n - depth], ranked[depth - 1]
        up, down = np.maximum(queries[left], 0).T, np.minimum(queries[left], 0).T
        from_top, from_bottom = values >= high, values <= low
        lower = np.where(from_top, values, least) @ up + np.where(from_bottom, values, most) @ down
        bar = np.partition(lower, n - k, axis=0)[n - k] - rounding[left]
        reach = np.where(from_top, values, high) @ up + np.where(from_bottom, values, low) @ down >= bar
        done = (reach.sum(axis=0) <= max(4 * k, n // 16)) | (depth == n)
        found[:, left[done]] = reach[:, done]
        left = left[~done]
        if not len(left):
            break
    return found


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            values, ids = matrix(candidates["vector"]), candidates["vec_id"].to_numpy()
            exact, ranked = values.astype(float), np.sort(values, axis=0).astype(float)
            vectors, query_ids = matrix(queries["vector"]), queries["vec_id"].to_numpy()
            _, times = np.unique(ids, return_counts=True)
            more = k + repeats(ids) + int(times.max())  # so many rows have k different ids besides the query's own
            for i in range(0, len(vectors), AT_ONCE):
                reach = within_reach(vectors[i:i + AT_ONCE].astype(float), exact, ranked, more)
                for query_id, query, open_rows in zip(query_ids[i:i + AT_ONCE], vectors[i:i + AT_ONCE], reach.T):
                    at = np.flatnonzero(open_rows & (ids != query_id))
                    score = values[at] @ query
                    top = top_rows(ids[at], score, k)
                    rows.append((np.full(len(top), query_id), ids[at][top], score[top]))
        columns = [np.concatenate(x) for x in zip(*rows)] if rows else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def top_inner_products(vectors: DataFrame, is_query, k: int = 10, *, scale: int = 1024, block_rows: int = CANDIDATES,
                       query_rows: int = QUERIES) -> DataFrame:
    """The ``k`` other vectors with the highest inner product, for each vector where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and the integer ``score``; ties go to the smaller ``vec_id``. A query meets all rows but those with its own id, so it
    has fewer than ``k`` results only where there are fewer such ids. Rows with the same ``vec_id`` count as one vector: equal
    rows change nothing, and of different ones the highest product of each pair of ids counts. Vectors that are null, empty or hold a null or
    non-finite component take no part, and vectors of different length never meet. An empty table gives no rows.
    """
    whole = stored(vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.size("embedding").alias("width")))
    queries = whole.filter(is_query).distinct()
    blocks, query_blocks = max(1, -(-whole.count() // block_rows)), max(1, -(-queries.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", every(blocks).alias("block"), spread(F.col("vec_id"), query_blocks, 5).alias("query_block"))
    right = whole.select("*", spread(F.col("vec_id"), blocks).alias("block"), every(query_blocks).alias("query_block"))
    keys = ("width", "block", "query_block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), _FOUND)
    return best(found, k)
