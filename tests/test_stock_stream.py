"""The live stock table: both streams count once, in any order, also after a restart."""

import datetime as dt

from helpers import d, write_table

from cellarlens.streaming.stock_stream import current_stock, line_stream, stream_stock


def test_late_lines_and_restarts(spark, scratch):
    source, out = scratch / "stock_lines", scratch / "stock_out"
    source.mkdir()

    def deliver(name, table, rows):
        # A part file of its own, as deliveries arrive one after the other.
        write_table(spark, source / "new", table, rows)
        (source / "new" / f"{table}.parquet").rename(source / f"{table}_{name}.parquet")

    def caught_up():
        lines = (line_stream(spark, str(source), table, max_files_per_trigger=1) for table in ("purchases", "store_sales"))
        stream_stock(*lines, str(out / "table"), str(out / "progress")).awaitTermination()
        return {(r.Store, r.ProductId): tuple(r)[2:] for r in current_stock(spark, str(out / "table"), opening).collect()}

    write_table(spark, scratch / "stock_opening", "begin_inventory", [dict(Store=1, ProductId=1, onHand=10), dict(Store=3, ProductId=3, onHand=None)])
    opening = spark.read.parquet(str(scratch / "stock_opening" / "begin_inventory.parquet"))
    deliver("a", "store_sales", [dict(Store=1, ProductId=1, SalesQuantity=4, SalesDate=d("2024-05-01"))] * 2)
    deliver("a", "purchases", [dict(Store=1, ProductId=2, Quantity=7, ReceivingDate=d("2024-02-01")), dict(Store=1, ProductId=2, Quantity=5)])
    first = {(1, 1): (0, 8, 2, None, dt.date(2024, 5, 1)), (1, 2): (7, 0, 7, dt.date(2024, 2, 1), None), (3, 3): (0, 0, 0, None, None)}
    assert caught_up() == first
    assert caught_up() == first  # nothing new
    deliver("b", "store_sales", [dict(Store=1, ProductId=2, SalesQuantity=9, SalesDate=d("2024-01-02")),
                                 dict(Store=1, ProductId=2, SalesQuantity=1, SalesDate=d("2023-12-31"))])
    assert caught_up() == first | {(1, 2): (7, 9, -2, dt.date(2024, 2, 1), dt.date(2024, 1, 2))}
