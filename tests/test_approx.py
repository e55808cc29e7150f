"""Price quantiles and assortment counts against exact ranks and counts."""

import math
from collections import defaultdict

from cellarlens import jobs


def test_price_quantiles_are_ranks(spark, data_dir):
    folder = str(data_dir / "odd")
    prices = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/store_sales.parquet").filter("SalesPrice is not null").collect():
        prices[r.ProductId].append(r.SalesPrice)
    rows = {r.ProductId: r for r in jobs.approx_sku_price_quantiles(spark, folder).collect()}
    assert rows.keys() == prices.keys()
    for sku, values in prices.items():
        values.sort()
        expected = [values[max(math.ceil(len(values) * p / 100), 1) - 1] for p in (5, 50, 95)]
        assert [rows[sku].n, rows[sku].P05, rows[sku].P50, rows[sku].P95] == [len(values), *expected]


def test_assortment_is_near_the_distinct_count(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    sold = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/store_sales.parquet").filter("year(SalesDate) = 2024").select("Store", "SalesDate", "ProductId").collect():
        sold[r.Store, r.SalesDate.month].add(r.ProductId)
    rows = {(r.Store, r.month_startdate.month): r.DistinctSkus for r in jobs.approx_store_assortment(spark, folder).collect()}
    assert rows.keys() == sold.keys()
    assert all(abs(rows[k] - len(v)) <= max(0.05 * len(v), 1) for k, v in sold.items())
