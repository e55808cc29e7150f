"""Streaming sales aggregates: equal to the batch result, restart-safe, late lines update their month."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cellarlens.plans.marts import sales_totals
from cellarlens.sources.schemas import raw_schema
from cellarlens.streaming import sales_stream


def _arrow_type(dtype):
    from pyspark.sql import types as T
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
            T.DateType: pa.date32()}[type(dtype)]


def write_lines(spark, folder, name, rows):
    """One Parquet file of sales lines, typed like the sales table."""
    fields = raw_schema("store_sales").fields
    schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields])
    table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in fields} for r in rows], schema=schema)
    pq.write_table(table, str(folder / name))


def line(pid, day, qty, price):
    p = Decimal(str(price)).quantize(Decimal("0.01"))
    return dict(InventoryId="s", Store=1, ProductId=pid, SalesQuantity=qty, SalesPrice=p,
                SalesDollars=p * qty, SalesDate=dt.date.fromisoformat(day), VendorNo=1)


def run_both(spark, src, out):
    lines = sales_stream.sales_line_stream(spark, str(src), max_files_per_trigger=1)
    sales_stream.stream_sales_totals(lines, str(out / "totals"), str(out / "cp_totals")).awaitTermination()
    lines = sales_stream.sales_line_stream(spark, str(src), max_files_per_trigger=1)
    sales_stream.stream_monthly_movements(lines, str(out / "log"), str(out / "cp_moves")).awaitTermination()
    totals = {r.ProductId: r for r in spark.read.parquet(str(out / "totals")).collect()}
    moves = {(r.ProductId, r.month_startdate.month): r
             for r in sales_stream.current_monthly_movements(spark, str(out / "log")).collect()}
    return totals, moves


def test_stream_batches_restart_and_late_lines(spark, scratch):
    src = scratch / "stream_src"
    src.mkdir()
    out = scratch / "stream_out"
    write_lines(spark, src, "store_sales_1.parquet", [line(1, "2024-01-05", 2, 3.5), line(2, "2024-01-09", 1, 0)])
    write_lines(spark, src, "store_sales_2.parquet", [line(1, "2024-03-02", 4, 3.0), line(1, "2024-03-02", 4, 3.0)])
    write_lines(spark, src, "store_sales_3.parquet", [line(2, "2024-04-01", 5, 2.0), line(3, "2025-01-02", 1, 9.0)])
    totals, moves = run_both(spark, src, out)
    assert (totals[1].LineCount, totals[1].TotalQuantitySold, totals[1].SalesPrice) == (3, 10, Decimal("3.10"))
    assert 2 in totals and totals[2].LineCount == 1  # the free line is not a priced line
    assert moves[(1, 3)].SalesQuantity == 8 and moves[(1, 3)].LineCount == 2
    assert (3, 1) not in moves  # dated outside the period

    # A restart with nothing new neither loses nor double-counts lines.
    again_totals, again_moves = run_both(spark, src, out)
    assert {k: tuple(v) for k, v in again_totals.items()} == {k: tuple(v) for k, v in totals.items()}
    assert {k: tuple(v) for k, v in again_moves.items()} == {k: tuple(v) for k, v in moves.items()}

    # A line dated in January arrives after April lines: January is updated.
    write_lines(spark, src, "store_sales_4.parquet", [line(1, "2024-01-31", 3, 4.0)])
    late_totals, late_moves = run_both(spark, src, out)
    assert late_moves[(1, 1)].SalesQuantity == 5 and late_moves[(1, 1)].LineCount == 2
    assert late_totals[1].TotalQuantitySold == 13

    batch = {r.ProductId: r for r in sales_totals(spark.read.parquet(str(src))).collect()}
    for pid, r in late_totals.items():
        b = batch[pid]
        assert (r.LineCount, r.TotalQuantitySold, r.TotalSalesDollars, r.SalesPrice) == (
            b.LineCount, b.TotalQuantitySold, b.TotalSalesDollars, b.SalesPrice)


def test_jobs_count_late_lines_and_go_on_in_a_new_session(spark, scratch):
    from cellarlens import jobs
    src = scratch / "job_stream"
    (src / "store_sales.parquet").mkdir(parents=True)  # a folder of part files
    units = []
    for n, (day, quantity) in enumerate([("2024-08-05", 2), ("2024-01-09", 3), ("2024-02-01", 10)]):
        write_lines(spark, src / "store_sales.parquet", f"part-{n}.parquet", [line(1, day, quantity, 2.0)])
        # Each session has a checkpoint folder of its own.
        spark.sparkContext.setCheckpointDir(str(scratch / f"session-{n}"))
        units.append(sum(r.SalesQuantity for r in jobs.streaming_monthly_movements(spark, str(src)).collect()))
    assert units == [2, 5, 15]
