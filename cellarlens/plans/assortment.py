"""SKUs that a store doesn't carry but would likely sell, judged by the stores that sell a similar mix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dbl
from ..session import materialize


def _matrices(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares by SKU and store, and where a store carries a SKU."""
    cells = batch["cells"]
    row = np.repeat(np.arange(batch.num_rows), cells.value_lengths().to_numpy())
    store, share = (cells.flatten().field(i).to_numpy() for i in range(2))
    shares, carried = np.zeros((batch.num_rows, n)), np.zeros((batch.num_rows, n), bool)
    shares[row, store], carried[row, store] = share, True
    return shares, carried


def _common(n: int):
    """Add up, over the SKUs of a task, the products of the shares of each two stores."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            shares, _ = _matrices(batch, n)
            total += shares.T @ shares
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "product": total[a, b]})
    return add


def _best(weights: np.ndarray, revenue: np.ndarray, top: int):
    """The SKUs of a batch with the highest expected revenue for each store that lacks them."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, carried = _matrices(batch, len(weights))
            expected = np.where(carried, 0, shares @ weights.T * revenue)
            skus = batch["ProductId"].to_numpy()
            first = np.lexsort((np.broadcast_to(skus[:, None], expected.shape), -expected), axis=0)[:top]
            store = np.broadcast_to(np.arange(len(weights)), first.shape)
            found = expected[first, store] > 0
            yield pa.RecordBatch.from_pydict({
                "_store": store[found], "ProductId": skus[first[found]], "ExpectedRevenue": expected[first, store][found]})
    return choose


def store_assortment_gaps(closing: DataFrame, sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` SKUs per store that it neither sold nor stocks, by the revenue to expect of them.

    A store's mix is the share of each SKU in its revenue; stores are alike by the cosine of their mixes. The expected
    revenue is the store's total times the mean share in other stores, weighted by likeness. Tasks work on blocks of SKUs;
    the likeness of all pairs of stores, 8 bytes each, is the only thing that each of them holds as a whole.
    """
    spark, pair = sales.sparkSession, ["Store", "ProductId"]
    sold = sales.filter("SalesPrice > 0").groupBy(*pair).agg(F.greatest(F.sum("SalesDollars"), F.lit(0)).alias("_revenue")).filter("_revenue > 0")
    stocked = closing.select(*pair, F.lit(0).cast("decimal(20,2)").alias("_revenue"))
    cells = materialize(sold.unionByName(stocked).groupBy(*pair).agg(F.max("_revenue").alias("_revenue")))
    stores = cells.groupBy("Store").agg(dbl(F.sum("_revenue")).alias("_total")).filter("_total > 0").orderBy("Store").toArrow()
    n, totals = stores.num_rows, stores["_total"].to_numpy()  # the stores of the chain
    if not n:
        return spark.createDataFrame([], "Store long, GapRank int, ProductId long, ExpectedRevenue double")
    places = spark.createDataFrame(list(zip(stores["Store"].to_pylist(), range(n), totals.tolist())), "Store long, _store long, _total double")
    skus = cells.join(F.broadcast(places), "Store").groupBy("ProductId").agg(
        F.collect_list(F.struct("_store", (dbl("_revenue") / F.col("_total")).alias("share"))).alias("cells"))
    skus = materialize(skus)
    found = skus.mapInArrow(_common(n), "a long, b long, product double").groupBy("a", "b").agg(F.sum("product").alias("product")).toArrow()
    likeness = np.zeros((n, n))
    likeness[found["a"].to_numpy(), found["b"].to_numpy()] = found["product"].to_numpy()
    norms = np.sqrt(np.diag(likeness))
    likeness /= norms[:, None] * norms
    np.fill_diagonal(likeness, 0)
    weights = likeness / np.maximum(likeness.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    ranked = Window.partitionBy("_store").orderBy(F.desc("ExpectedRevenue"), "ProductId")
    best = skus.mapInArrow(_best(weights, totals, top), "_store long, ProductId long, ExpectedRevenue double")
    return (best.withColumn("GapRank", F.row_number().over(ranked)).filter(F.col("GapRank") <= top)
            .join(F.broadcast(places), "_store").select("Store", "GapRank", "ProductId", "ExpectedRevenue"))
