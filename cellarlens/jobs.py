"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw Parquet tables under ``tables_dir`` and returns a
lazy DataFrame (refresh jobs first write their tables and return what they
stored). Names match the analyses they compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import stats
from .plans import (approx, assortment, coverage, deliveries, demand, fifo, inventory, invoices, levels, marts, names, overview,
                    pricing, products, reports, stores, vendors)
from .plans.sales_cube import sales_cube as all_subtotals
from .plans.model import RetailModel
from .session import output_root, path_tag
from .sources import landing
from .sources.tables import RetailTables
from .streaming import sales_stream, stock_stream


def model(spark: SparkSession, tables_dir: str) -> RetailModel:
    return RetailModel(RetailTables(spark, tables_dir))


def refresh_dir(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> str:
    """Where refresh jobs store derived tables: ``target_dir`` or a folder under the warehouse."""
    if target_dir:
        return target_dir.rstrip("/")
    return f"{output_root(spark)}/cellarlens/retail_{path_tag(tables_dir)}"


# Derived tables -----------------------------------------------------------------

def product_summary_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the per-SKU yearly summary and replace the stored ``product_summary`` table."""
    m = model(spark, tables_dir)
    return marts.refresh_table(m.summary_plan(), f"{refresh_dir(spark, tables_dir, target_dir)}/product_summary",
                               "product_summary")


def monthly_inventory_ledger(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the SKU-by-month ledger and replace the stored ``product_monthly_inventory`` table."""
    m = model(spark, tables_dir)
    return marts.refresh_table(m.ledger_plan(),
                               f"{refresh_dir(spark, tables_dir, target_dir)}/product_monthly_inventory",
                               "product_monthly_inventory")


def derived_tables_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rebuild and store both derived tables; one row per table with the rows written."""
    m = model(spark, tables_dir)
    ledger = m.ledger  # before the summary, which then needs no scan of its own
    return marts.refresh_derived_tables(m.summary, ledger, refresh_dir(spark, tables_dir, target_dir))


# Inventory health ---------------------------------------------------------------

def _sku_stats(m: RetailModel) -> DataFrame:
    return inventory.sku_year_stats(m.valuation, m.start, m.months)


def monthly_inventory_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).valuation


def inventory_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return inventory.inventory_kpis(_sku_stats(m), m.summary, m.months)


def inventory_kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_kpi_labels(inventory_kpis(spark, tables_dir))


def monthly_inventory_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.monthly_inventory_trend(model(spark, tables_dir).valuation)


def monthly_trend_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.monthly_trend_long(monthly_inventory_trend(spark, tables_dir))


def unsold_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.unsold_streak(_sku_stats(model(spark, tables_dir)))


def dead_stock_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.dead_stock_skus(_sku_stats(model(spark, tables_dir)))


def product_gmroi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.product_gmroi(_sku_stats(model(spark, tables_dir)))


def gmroi_capital_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.gmroi_capital_allocation(product_gmroi(spark, tables_dir))


def product_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return inventory.product_velocity(_sku_stats(m), m.months)


def velocity_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.velocity_class_shares(product_velocity(spark, tables_dir))


def inventory_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_volatility(monthly_inventory_trend(spark, tables_dir))


def inventory_lorenz_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_lorenz_curve(model(spark, tables_dir).valuation)


def inventory_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_gini(inventory_lorenz_curve(spark, tables_dir))


def inventory_top_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_top_share(inventory_lorenz_curve(spark, tables_dir))


def sku_health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return inventory.sku_health_scorecard(_sku_stats(m), m.months)


# Vendors ------------------------------------------------------------------------

def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).vendors


def top_bottom_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.top_bottom_vendors(vendor_summary(spark, tables_dir))


def vendor_sales_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return vendors.vendor_sales_concentration(m.vendors, m.summary)


def vendor_profit_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return vendors.vendor_profit_pareto(m.vendors, m.summary)


def procurement_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.procurement_dependency(vendor_summary(spark, tables_dir))


def vendor_expansion_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_expansion_targets(vendor_summary(spark, tables_dir))


def vendor_sales_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_sales_cohorts(vendor_summary(spark, tables_dir))


def margin_welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.margin_welch_test(vendor_summary(spark, tables_dir))


def vendor_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_priority(vendor_summary(spark, tables_dir))


def vendor_segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = vendor_summary(spark, tables_dir)
    return vendors.vendor_segment_shares(v, vendors.vendor_priority(v))


def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    v = m.vendors
    negotiation = pricing.negotiation_frame(_weighted_gaps(m))
    return vendors.vendor_scorecard(v, vendors.vendor_priority(v), negotiation,
                                    vendors.vendor_expansion_targets(v))


# Products -----------------------------------------------------------------------

def pack_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).packs


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products(pack_summary(spark, tables_dir))


def pack_size_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pack_size_performance(pack_summary(spark, tables_dir))


def name_volume_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.name_volume_rank(pack_summary(spark, tables_dir))


def volume_bucket_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.volume_bucket_shares(name_volume_rank(spark, tables_dir))


def product_scaling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_scaling_targets(pack_summary(spark, tables_dir))


def procurement_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.procurement_allocation(products.allocation_frame(pack_summary(spark, tables_dir)))


def allocation_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.allocation_class_shares(products.allocation_frame(pack_summary(spark, tables_dir)))


def top_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_allocation(products.allocation_frame(pack_summary(spark, tables_dir)))


# Pricing ------------------------------------------------------------------------

def pack_unit_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.pack_unit_prices(pack_summary(spark, tables_dir))


def pack_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.pack_price_bands(pricing.pack_band_frame(pack_summary(spark, tables_dir)))


def price_band_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_band_performance(pricing.pack_band_frame(pack_summary(spark, tables_dir)))


def regular_price_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return pricing.regular_price_packs(m.packs, m.summary)


def markup_by_pack_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.markup_by_pack_size(pack_summary(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.order_totals(RetailTables(spark, tables_dir).purchases)


def order_size_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.order_size_unit_cost(order_totals(spark, tables_dir))


def pricing_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.pricing_actions(pricing.pricing_actions_frame(pack_summary(spark, tables_dir)))


def pricing_action_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.pricing_action_summary(pricing.pricing_actions_frame(pack_summary(spark, tables_dir)))


def _sku_gaps(m: RetailModel) -> DataFrame:
    bands = pricing.sku_band_frame(m.summary)
    return pricing.sku_gap_frame(bands, pricing.price_band_benchmarks(bands))


def _weighted_gaps(m: RetailModel) -> DataFrame:
    return pricing.vendor_weighted_gaps(_sku_gaps(m))


def price_band_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_band_benchmarks(pricing.sku_band_frame(model(spark, tables_dir).summary))


def sku_benchmark_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.sku_benchmark_gaps(_sku_gaps(model(spark, tables_dir)))


def vendor_weighted_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weighted_gaps(model(spark, tables_dir))


def negotiation_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.negotiation_actions(pricing.negotiation_frame(_weighted_gaps(model(spark, tables_dir))))


def negotiation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.negotiation_summary(pricing.negotiation_frame(_weighted_gaps(model(spark, tables_dir))))


# Exploration and statistics -----------------------------------------------------

def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return overview.portfolio_kpis(m.summary, m.opening)


def kpi_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.kpi_report_labels(portfolio_kpis(spark, tables_dir))


def price_by_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.price_by_size_class(model(spark, tables_dir).summary)


def premium_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.premium_product(model(spark, tables_dir).summary)


def vendor_assortment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.vendor_assortment_share(model(spark, tables_dir).summary)


def description_sku_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.description_sku_frequency(model(spark, tables_dir).summary)


def _measure_frame(m: RetailModel) -> DataFrame:
    return overview.sell_through_frame(m.summary, m.opening)


def sku_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.sku_sell_through(_measure_frame(model(spark, tables_dir)))


def measure_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.measure_summary_stats(_measure_frame(model(spark, tables_dir)))


def measure_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.measure_histograms(_measure_frame(model(spark, tables_dir)))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.correlation_matrix(_measure_frame(model(spark, tables_dir)))


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return overview.correlation_pairs(m.summary, m.vendors)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.column_profile(RetailTables(spark, tables_dir).raw())


def text_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value occurs in every text column of the raw tables."""
    return stats.text_value_counts(RetailTables(spark, tables_dir).raw())


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by vendor, bottle size class and month, with every subtotal."""
    return all_subtotals(RetailTables(spark, tables_dir).store_sales)


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the SKU summary counts of the purchase and sales lines, and why it leaves out the rest."""
    t = RetailTables(spark, tables_dir)
    return coverage.summary_coverage(t.purchase_prices, t.purchases, t.store_sales)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.duplicate_rows(RetailTables(spark, tables_dir).raw())


def box_plot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures: SKU volume, profit and margin; pack markup by price band; order unit cost by size."""
    m = model(spark, tables_dir)
    sku = stats.long_measures(m.summary, ["Volume_ml", "GrossProfit", "GrossProfitMargin"]).withColumn(
        "group_name", F.lit("all"))
    bands = pricing.pack_band_frame(m.packs).select(
        F.lit("Markup_perc").alias("measure"), F.col("PriceSegment").alias("group_name"),
        F.col("Markup_perc").alias("value"))
    orders = pricing.order_size(order_totals(spark, tables_dir)).select(
        F.lit("UnitCost").alias("measure"), F.col("OrderSize").alias("group_name"),
        F.col("UnitCost").alias("value"))
    series = sku.select("measure", "group_name", "value").unionByName(bands).unionByName(orders)
    return stats.box_stats(series.filter(F.col("group_name").isNotNull()))


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density curves: regular-pack purchase and selling price; vendor margin per sales cohort."""
    m = model(spark, tables_dir)
    regular = pricing.regular_price_packs(m.packs, m.summary)
    prices = stats.long_measures(regular, ["AvgPurchasePrice", "AvgSalesPrice"]).withColumn(
        "group_name", F.lit("all"))
    margins = vendors.vendor_cohort_members(m.vendors).select(
        F.lit("GrossProfitMargin").alias("measure"), F.col("Cohort").alias("group_name"),
        F.col("GrossProfitMargin").cast("double").alias("value"))
    return stats.kernel_density(prices.select("measure", "group_name", "value").unionByName(margins))


# Invoices, stores and demand ----------------------------------------------------

def end_inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU, the ledger's closing stock against the year-end count, with the gap in units and value."""
    m = model(spark, tables_dir)
    return inventory.count_reconciliation(m.ledger_plan(), m.tables.end_inventory, m.tables.purchase_prices)


def invoice_receipt_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase order, billed against received units and dollars."""
    t = RetailTables(spark, tables_dir)
    return invoices.receipt_variance(t.vendor_invoice, t.purchases)


def vendor_payment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, days from invoice to payment and the share of unpaid invoices."""
    return invoices.payment_terms(RetailTables(spark, tables_dir).vendor_invoice)


def landed_cost_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross profit per SKU less its freight and excise tax."""
    m = model(spark, tables_dir)
    t = m.tables
    return invoices.landed_cost_margin(m.summary_plan(), t.purchases, t.vendor_invoice, t.store_sales)


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, margin, stock value and turnover per store."""
    t = RetailTables(spark, tables_dir)
    return stores.store_performance(t.purchase_prices, t.begin_inventory, t.end_inventory, t.store_sales)


def store_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and spells without stock per store and SKU."""
    t = RetailTables(spark, tables_dir)
    return stores.store_stockouts(t.begin_inventory, t.purchases, t.store_sales)


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder point and units to order per store and SKU."""
    t = RetailTables(spark, tables_dir)
    return stores.replenishment_plan(t.end_inventory, t.purchases, t.store_sales)


def stock_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which store sends how many units of a SKU to which store that lacks them."""
    return stores.stock_transfer_plan(replenishment_plan(spark, tables_dir))


def fifo_inventory_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of the units sold, first in, first out, and value of the stock left, per SKU and month."""
    t = RetailTables(spark, tables_dir)
    return fifo.fifo_inventory_cost(t.purchase_prices, t.begin_inventory, t.purchases, t.store_sales)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly unit sales per SKU: forecast for the next four weeks, and for the last four beside what was sold."""
    return demand.demand_forecast(RetailTables(spark, tables_dir).store_sales)


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a SKU's sales moved to a lasting higher or lower level."""
    return levels.sales_level_shifts(RetailTables(spark, tables_dir).store_sales)


def store_assortment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the ten SKUs it doesn't carry that would likely earn most there."""
    t = RetailTables(spark, tables_dir)
    return assortment.store_assortment_gaps(t.end_inventory, t.store_sales)


def product_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product names that differ only slightly."""
    return names.product_name_matches(RetailTables(spark, tables_dir).purchase_prices)


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each SKU's weekly unit sales respond to its price."""
    return demand.price_elasticity(RetailTables(spark, tables_dir).store_sales)


# CSV landing --------------------------------------------------------------------

def landing_sales_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales rows from every data line of every delivered sales.csv."""
    return landing.parse_file(RetailTables(spark, tables_dir).csv_landing, "sales.csv")


def landing_purchases_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase rows from every data line of every delivered purchases.csv."""
    return landing.parse_file(RetailTables(spark, tables_dir).csv_landing, "purchases.csv")


def landing_csv_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load each delivery batch's six files into typed tables; one report row per batch and file."""
    target = f"{refresh_dir(spark, tables_dir, target_dir)}/landing"
    return landing.load_landing(RetailTables(spark, tables_dir).csv_landing, target)


def landing_quarantine(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """List delivered fields that load with loss, and set their lines aside in a table."""
    target = f"{refresh_dir(spark, tables_dir, target_dir)}/landing_quarantine"
    return landing.quarantine_lines(RetailTables(spark, tables_dir).csv_landing, target)


def delivery_summary_merge(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the SKU summary, merge the delivered lines into it, and list the SKUs that they touch."""
    t, root = RetailTables(spark, tables_dir), f"{refresh_dir(spark, tables_dir, target_dir)}/deliveries"
    deliveries.store_summary(t.purchase_prices, t.purchases, t.store_sales, root)
    return deliveries.merge_delivery(t.purchase_prices, landing_purchases_parse(spark, tables_dir), landing_sales_parse(spark, tables_dir), root)


# Streaming ----------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The output table and, beside it, the progress that later sessions go on from."""
    root = refresh_dir(spark, tables_dir)
    return f"{root}/{name}", f"{root}/_progress/{name}"


def streaming_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales-totals stream over the stored sales lines until caught up; return the totals."""
    table_dir, checkpoint = _stream_dirs(spark, tables_dir, "stream_sales_totals")
    lines = sales_stream.sales_line_stream(spark, tables_dir)
    sales_stream.stream_sales_totals(lines, table_dir, checkpoint).awaitTermination()
    return spark.read.parquet(table_dir)


def streaming_monthly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly-movements stream until caught up; return the current SKU-by-month table."""
    log_dir, checkpoint = _stream_dirs(spark, tables_dir, "stream_monthly_movements")
    lines = sales_stream.sales_line_stream(spark, tables_dir)
    sales_stream.stream_monthly_movements(lines, log_dir, checkpoint).awaitTermination()
    return sales_stream.current_monthly_movements(spark, log_dir)


def live_store_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stock stream over both tables until caught up; return the stock of every store and SKU."""
    table_dir, checkpoint = _stream_dirs(spark, tables_dir, "stream_store_stock")
    lines = (stock_stream.line_stream(spark, tables_dir, table) for table in ("purchases", "store_sales"))
    stock_stream.stream_stock(*lines, table_dir, checkpoint).awaitTermination()
    return stock_stream.current_stock(spark, table_dir, RetailTables(spark, tables_dir).begin_inventory)


# Approximate aggregates ---------------------------------------------------------

def approx_sku_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th selling-price percentiles per SKU over all sales lines."""
    return approx.sku_price_quantiles(RetailTables(spark, tables_dir).store_sales)


def approx_store_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs sold per store and month of 2024."""
    return approx.store_assortment(RetailTables(spark, tables_dir).store_sales)


# Whole analyses -----------------------------------------------------------------

def _report(spark: SparkSession, tables_dir: str, name: str, build, target_dir: str | None = None) -> DataFrame:
    m = model(spark, tables_dir)
    target = f"{refresh_dir(spark, tables_dir, target_dir)}/reports/{name}"
    return reports.write_sections(build(m), target)


def exploration_report(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Portfolio figures, profiles, duplicates, distributions, size classes, correlations, assortment."""
    return _report(spark, tables_dir, "exploration", reports.exploration_sections, target_dir)


def inventory_health_report(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Valuation, KPIs, trend, dead stock, GMROI and velocity classes, Lorenz curve, Gini, volatility."""
    return _report(spark, tables_dir, "inventory_health", reports.inventory_sections, target_dir)


def vendor_performance_report(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Vendor summary, rankings, concentration, Pareto, dependency, targets, cohorts and test, priority."""
    return _report(spark, tables_dir, "vendor_performance",
                   lambda m: reports.vendor_sections(m, reports.negotiation_frame(m)), target_dir)


def product_performance_report(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Pack summary, top names, size classes, volume buckets, scaling targets, procurement allocation."""
    return _report(spark, tables_dir, "product_performance", reports.product_sections, target_dir)


def pricing_strategy_report(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Price bands, markup, order-size unit cost, pricing actions, benchmarks, gaps, negotiation."""
    return _report(spark, tables_dir, "pricing_strategy", reports.pricing_sections, target_dir)
