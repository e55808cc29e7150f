"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns the unit vectors; the bucket of a vector is the signed axis it then lies
nearest to. Near vectors tend to share a bucket. Each table has a rotation of
its own, and a query also looks into the buckets of the axes it lies next
nearest to. Everything found is ranked by its exact cosine.

Buckets are dealt in blocks of bounded size, so a bucket that holds many rows is
searched by many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .vectors import best, matrix, repeats, spread, top_rows, usable

#: Tables, and buckets looked into in each of them.
TABLES, PROBES = 8, 16
#: Rows of a block of a bucket.
BLOCK_ROWS = 4096
_FOUND = "query_id long, vec_id long, score double"


def rotate(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotate rows of unit vectors; the width is padded to a power of two."""
    width = 1 << max(0, (unit.shape[1] - 1).bit_length())
    x = np.zeros((len(unit), width))
    x[:, :unit.shape[1]] = unit
    signs = np.random.default_rng([table, width]).choice((-1.0, 1.0), size=(3, width))
    for row in signs:
        x *= row
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), width)
            step *= 2
        x /= np.sqrt(width)
    return x


def nearest_axes(unit: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row, nearest first: i for +axis i, width + i for -axis i."""
    turned = rotate(unit, table)
    both = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes].astype(np.int32)


def _hashed(tables: int, probes: int):
    """Adds a row for each table and probed bucket."""
    def add(batches):
        for batch in batches:
            t = pa.Table.from_batches([batch])
            # Vectors of one batch can have different lengths.
            widths = t["width"].to_numpy()
            for width in np.unique(widths):
                part = t.filter(pa.array(widths == width))
                x = matrix(part["vector"]).astype(np.float64)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                for number in range(tables):
                    axes = nearest_axes(x, number, probes)
                    rows = np.repeat(np.arange(len(x)), axes.shape[1])
                    out = part.take(pa.array(rows)).append_column("table", pa.array(np.full(len(rows), number, np.int32)))
                    yield from out.append_column("bucket", pa.array(axes.ravel())).to_batches(max_chunksize=8192)
    return add


def cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of ``query`` with each row, the same for equal rows wherever they stand."""
    query = query / np.abs(query).max()
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    dots, squares = (rows * query).sum(axis=1), (rows * rows).sum(axis=1)
    return dots / (np.sqrt(squares) * np.sqrt((query * query).sum()))


def _ranked(k: int):
    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and candidates.num_rows:
            ids = candidates["vec_id"].to_numpy()
            rows, asked = (matrix(t["vector"]).astype(np.float64) for t in (candidates, queries))
            unit = rows / np.abs(rows).max(axis=1, keepdims=True)
            unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            more = k + repeats(ids)  # so many rows have k different ids
            for query_id, query in zip(queries["vec_id"].to_numpy(), asked):
                near = unit @ (query / np.abs(query).max())
                near[ids == query_id] = -np.inf
                n = min(more, int(np.count_nonzero(ids != query_id)))
                if not n:
                    continue
                # Rows that differ from the n-th by rounding alone are ranked exactly.
                bar = np.partition(near, len(near) - n)[len(near) - n]
                at = np.flatnonzero(near >= bar - 1e-9 * max(1.0, abs(bar)))
                score = cosines(query, rows[at])
                top = top_rows(ids[at], score, k)
                out.append((np.full(len(top), query_id), ids[at][top], score[top]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return rank


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, *, tables: int = TABLES, probes: int = PROBES,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors found by cosine, for each vector where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    exact cosine in double precision; ties go to the smaller ``vec_id``. More ``tables`` and ``probes`` find more of the
    true neighbours. A query whose buckets hold fewer than ``k`` other ids is compared with all vectors. Rows with the same
    ``vec_id`` count as one vector: equal rows change nothing, and of different ones the highest cosine of each pair of ids counts. Vectors that are
    null, empty, zero or hold a null or non-finite component take no part, and vectors of different length never meet.
    An empty table gives no rows.
    """
    whole = (vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
             .select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width"))
             .filter(F.exists("vector", lambda x: x != 0)))
    schema = f"vec_id long, vector {whole.schema['vector'].dataType.simpleString()}, width int, table int, bucket int"
    place = ["width", "table", "bucket"]
    indexed = stored(whole.mapInArrow(_hashed(tables, 1), schema))
    asked = whole.filter(is_query).mapInArrow(_hashed(tables, probes), schema)
    # As many rows as tables and buckets.
    sizes = stored(indexed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")))
    left = asked.join(sizes.toDF(*sizes.columns), place).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = indexed.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    keys = [*place, "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_ranked(k), _FOUND)
    result = stored(best(found, k))

    served = result.groupBy(F.col("query_id").alias("vec_id")).count().filter(F.col("count") >= k)
    alone = stored(whole.filter(is_query).join(served, "vec_id", "left_anti"))
    if alone.isEmpty():
        return result
    blocks = max(1, -(-whole.count() // block_rows))
    left = alone.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = whole.withColumn("block", spread(F.col("vec_id"), blocks))
    found = left.groupBy("width", "block").cogroup(right.groupBy("width", "block")).applyInArrow(_ranked(k), _FOUND)
    return result.join(alone, result["query_id"] == alone["vec_id"], "left_anti").unionByName(best(found, k))
