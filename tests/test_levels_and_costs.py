"""Level shifts against all possible cuts, and first in, first out costs worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from helpers import d, money, write_table

from cellarlens.plans.fifo import fifo_inventory_cost
from cellarlens.plans.levels import cheapest_breaks, sales_level_shifts
from cellarlens.sources.tables import RetailTables


def cheapest_of_all(units, shortest):
    """Try every cut into segments of ``shortest`` places or more."""
    n, price = len(units), math.log(len(units)) * np.mean(np.diff(units).astype(float) ** 2)

    def cuts(begin, so_far):
        yield so_far
        for end in range(begin + shortest, n - shortest + 1):
            yield from cuts(end, [*so_far, end])

    costs = [(sum(((part - part.mean()) ** 2).sum() for part in np.split(units, c)) + len(c) * price, c) for c in cuts(0, [])]
    least = min(cost for cost, _ in costs)
    return min((len(c), c) for cost, c in costs if cost <= least * (1 + 1e-9))[1]


def test_breaks_match_search_of_all_cuts():
    rng = np.random.default_rng(4)
    place = np.arange(20)
    rows = [rng.integers(0, 6, 20) + (place >= rng.integers(4, 17)) * rng.integers(0, 12) + (place >= 14) * rng.integers(0, 9) for _ in range(60)]
    rows += [np.zeros(20, int), np.full(20, 7), place % 2, (place >= 8) * 5, rows[0] * 1000]
    found = cheapest_breaks(np.array(rows, np.int64))
    assert found == [cheapest_of_all(r, 4) for r in rows]
    assert found[-1] == found[0]  # larger quantities move no break


def test_planted_shift_is_found(spark):
    days = [(sku, d("2024-01-01") + dt.timedelta(weeks=w), 10 + (w % 3) + (30 if sku == 1 and w >= 20 else 0)) for sku in (1, 2) for w in range(52)]
    sales = spark.createDataFrame([(s, day, q) for s, day, q in days] + [(3, d("2025-06-01"), 9)], "ProductId long, SalesDate date, SalesQuantity int")
    found = sales_level_shifts(sales).collect()
    assert [(r.ProductId, r.WeekStart) for r in found] == [(1, d("2024-05-20"))]
    assert abs(found[0].UnitsAfter - found[0].UnitsBefore - 30) < 0.2


def test_three_purchase_prices(spark, scratch):
    folder = scratch / "fifo"
    folder.mkdir()
    write_table(spark, folder, "purchase_prices", [dict(ProductId=1, PurchasePrice=money(2)), dict(ProductId=1, PurchasePrice=None), dict(ProductId=2)])
    write_table(spark, folder, "begin_inventory", [dict(Store=1, ProductId=1, onHand=6), dict(Store=2, ProductId=1, onHand=4)])
    bought = [("2024-02-10", 5, 4), ("2024-02-10", 5, 3), ("2024-03-01", 10, 5), ("2023-12-30", 99, 1), ("2024-01-01", -3, 1)]
    write_table(spark, folder, "purchases", [dict(ProductId=1, ReceivingDate=d(day), Quantity=q, PurchasePrice=money(p)) for day, q, p in bought])
    sold = [("2024-01-31", 4), ("2024-02-29", 9), ("2024-04-01", 20), ("2025-01-01", 50)]
    write_table(spark, folder, "store_sales", [dict(ProductId=1, SalesDate=d(day), SalesQuantity=q) for day, q in sold])
    t = RetailTables(spark, str(folder))
    found = {(r.ProductId, r.month_startdate.month): tuple(r)[2:] for r in
             fifo_inventory_cost(t.purchase_prices, t.begin_inventory, t.purchases, t.store_sales).collect()}
    # 10 units at 2, then 5 at 3, 5 at 4 and 10 at 5.
    assert found[1, 1] == (4, Decimal("8.00"), 0, Decimal("12.00"))
    assert found[1, 2] == (9, Decimal("21.00"), 0, Decimal("26.00"))
    assert found[1, 3] == (0, Decimal("0.00"), 0, Decimal("76.00"))
    assert found[1, 4] == (20, Decimal("76.00"), 3, Decimal("0.00"))
    assert found[2, 12] == (0, Decimal("0.00"), 0, Decimal("0.00")) and len(found) == 24
