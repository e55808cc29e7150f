"""Lazily built intermediates shared by the analyses of one retail year."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ..session import materialize
from ..sources.tables import RetailTables
from . import marts


class RetailModel:
    """The SKU summary, opening stock, ledger and valuation of one set of raw tables.

    The SKU-grain and vendor/pack-grain tables are checkpointed the first time
    they are used: they are small next to the fact tables, several statistics
    are computed over each of them, and starting those plans from stored rows
    keeps them short and runs each fact aggregation once.
    """

    def __init__(self, tables: RetailTables, start: dt.date = marts.DEFAULT_PERIOD_START,
                 months: int = marts.DEFAULT_PERIOD_MONTHS):
        self.tables = tables
        self.spark = tables.spark
        self.start = start
        self.months = months

    def summary_plan(self) -> DataFrame:
        """The SKU summary as a lazy plan over the raw tables."""
        t = self.tables
        return marts.product_summary(t.purchase_prices, t.purchases, t.store_sales)

    def ledger_plan(self) -> DataFrame:
        """The monthly ledger as a lazy plan over the raw tables."""
        t = self.tables
        return marts.monthly_inventory_ledger(t.purchase_prices, t.begin_inventory, t.purchases,
                                              t.store_sales, self.start, self.months)

    @cached_property
    def movements(self) -> DataFrame:
        t = self.tables
        return materialize(marts.sku_movements(t.purchases, t.store_sales, self.start, self.months))

    @cached_property
    def summary(self) -> DataFrame:
        if "movements" in vars(self):  # the ledger has already read the facts
            return materialize(marts.summary_rows(self.tables.purchase_prices, marts.traded(self.movements)))
        return materialize(self.summary_plan())

    @cached_property
    def opening(self) -> DataFrame:
        return marts.opening_stock(self.tables.begin_inventory)

    @cached_property
    def ledger(self) -> DataFrame:
        t = self.tables
        return materialize(marts.ledger_rows(t.purchase_prices, t.begin_inventory, self.movements, self.start, self.months))

    @cached_property
    def valuation(self) -> DataFrame:
        return marts.monthly_valuation(self.ledger, self.summary)

    @cached_property
    def vendors(self) -> DataFrame:
        from . import vendors
        return materialize(vendors.vendor_summary(self.summary, self.opening))

    @cached_property
    def packs(self) -> DataFrame:
        from . import products
        return materialize(products.pack_summary(self.summary, self.opening))

