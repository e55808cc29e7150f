"""The five analyses as jobs: each writes its section tables and reports their sizes.

A report builds all its sections from one ``RetailModel``, so the fact
aggregations run once and the small grain tables are checkpointed once and
then shared by every section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import stats
from ..session import materialize
from . import inventory, overview, pricing, products, vendors
from .model import RetailModel


def write_sections(sections: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Overwrite one Parquet table per section under ``target_dir``; one row per section."""
    spark = next(iter(sections.values())).sparkSession
    rows = []
    for name, df in sections.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows_written bigint, path string")


def exploration_sections(m: RetailModel) -> dict[str, DataFrame]:
    frame = materialize(overview.sell_through_frame(m.summary, m.opening))
    kpis = overview.portfolio_kpis(m.summary, m.opening)
    raw = m.tables.raw()
    return {
        "portfolio_kpis": kpis,
        "kpi_report_labels": overview.kpi_report_labels(kpis),
        "column_profile": stats.column_profile(raw),
        "duplicate_rows": stats.duplicate_rows(raw),
        "measure_summary_stats": overview.measure_summary_stats(frame),
        "measure_histograms": overview.measure_histograms(frame),
        "price_by_size_class": overview.price_by_size_class(m.summary),
        "premium_product": overview.premium_product(m.summary),
        "correlation_matrix": overview.correlation_matrix(frame),
        "correlation_pairs": overview.correlation_pairs(m.summary, m.vendors),
        "vendor_assortment_share": overview.vendor_assortment_share(m.summary),
        "description_sku_frequency": overview.description_sku_frequency(m.summary),
        "sku_sell_through": overview.sku_sell_through(frame),
    }


def inventory_sections(m: RetailModel) -> dict[str, DataFrame]:
    valuation = materialize(m.valuation)
    sku = materialize(inventory.sku_year_stats(valuation, m.start, m.months))
    trend = materialize(inventory.monthly_inventory_trend(valuation))
    gmroi = inventory.product_gmroi(sku)
    velocity = inventory.product_velocity(sku, m.months)
    lorenz = materialize(inventory.inventory_lorenz_curve(valuation))
    return {
        "monthly_inventory_valuation": valuation,
        "inventory_kpis": inventory.inventory_kpis(sku, m.summary, m.months),
        "monthly_inventory_trend": trend,
        "monthly_trend_long": inventory.monthly_trend_long(trend),
        "unsold_streak": inventory.unsold_streak(sku),
        "dead_stock_skus": inventory.dead_stock_skus(sku),
        "product_gmroi": gmroi,
        "gmroi_capital_allocation": inventory.gmroi_capital_allocation(gmroi),
        "product_velocity": velocity,
        "velocity_class_shares": inventory.velocity_class_shares(velocity),
        "inventory_lorenz_curve": lorenz,
        "inventory_gini": inventory.inventory_gini(lorenz),
        "inventory_top_share": inventory.inventory_top_share(lorenz),
        "inventory_volatility": inventory.inventory_volatility(trend),
        "sku_health_scorecard": inventory.sku_health_scorecard(sku, m.months),
    }


def vendor_sections(m: RetailModel, negotiation: DataFrame) -> dict[str, DataFrame]:
    v = m.vendors
    priority = materialize(vendors.vendor_priority(v))
    expansion = vendors.vendor_expansion_targets(v)
    return {
        "vendor_summary": v,
        "top_bottom_vendors": vendors.top_bottom_vendors(v),
        "vendor_sales_concentration": vendors.vendor_sales_concentration(v, m.summary),
        "vendor_profit_pareto": vendors.vendor_profit_pareto(v, m.summary),
        "procurement_dependency": vendors.procurement_dependency(v),
        "vendor_expansion_targets": expansion,
        "vendor_sales_cohorts": vendors.vendor_sales_cohorts(v),
        "margin_welch_test": vendors.margin_welch_test(v),
        "vendor_priority": priority,
        "vendor_segment_shares": vendors.vendor_segment_shares(v, priority),
        "vendor_scorecard": vendors.vendor_scorecard(v, priority, negotiation, expansion),
    }


def product_sections(m: RetailModel) -> dict[str, DataFrame]:
    packs = m.packs
    ranked = materialize(products.name_volume_rank(packs))
    allocation = materialize(products.allocation_frame(packs))
    return {
        "pack_summary": packs,
        "top_products": products.top_products(packs),
        "pack_size_performance": products.pack_size_performance(packs),
        "name_volume_rank": ranked,
        "volume_bucket_shares": products.volume_bucket_shares(ranked),
        "product_scaling_targets": products.product_scaling_targets(packs),
        "procurement_allocation": products.procurement_allocation(allocation),
        "allocation_class_shares": products.allocation_class_shares(allocation),
        "top_allocation": products.top_allocation(allocation),
    }


def negotiation_frame(m: RetailModel) -> DataFrame:
    bands = materialize(pricing.sku_band_frame(m.summary))
    gaps = pricing.sku_gap_frame(bands, pricing.price_band_benchmarks(bands))
    return materialize(pricing.negotiation_frame(pricing.vendor_weighted_gaps(gaps)))


def pricing_sections(m: RetailModel) -> dict[str, DataFrame]:
    packs = m.packs
    band_frame = materialize(pricing.pack_band_frame(packs))
    actions = pricing.pricing_actions_frame(packs)
    orders = materialize(pricing.order_totals(m.tables.purchases))
    sku_bands = materialize(pricing.sku_band_frame(m.summary))
    benchmarks = pricing.price_band_benchmarks(sku_bands)
    gaps = pricing.sku_gap_frame(sku_bands, benchmarks)
    negotiation = materialize(pricing.negotiation_frame(pricing.vendor_weighted_gaps(gaps)))
    return {
        "pack_unit_prices": pricing.pack_unit_prices(packs),
        "pack_price_bands": pricing.pack_price_bands(band_frame),
        "price_band_performance": pricing.price_band_performance(band_frame),
        "regular_price_packs": pricing.regular_price_packs(packs, m.summary),
        "markup_by_pack_size": pricing.markup_by_pack_size(packs),
        "order_totals": orders,
        "order_size_unit_cost": pricing.order_size_unit_cost(orders),
        "pricing_actions": pricing.pricing_actions(actions),
        "pricing_action_summary": pricing.pricing_action_summary(actions),
        "price_band_benchmarks": benchmarks,
        "sku_benchmark_gaps": pricing.sku_benchmark_gaps(gaps),
        "vendor_weighted_gaps": negotiation.drop("NegotiationAction"),
        "negotiation_actions": pricing.negotiation_actions(negotiation),
        "negotiation_summary": pricing.negotiation_summary(negotiation),
    }
