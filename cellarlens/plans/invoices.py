"""Vendor invoices against received goods and payment dates, and what freight and tax leave of the profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import dbl
from ..operators.ranking import interpolated_quantiles
from .pricing import order_totals


def receipt_variance(invoices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Billed less received units and dollars per purchase order; NULL where a side is missing.

    Repeated invoice rows count once, repeated purchase lines each time. Freight is shown, but is no part of the
    variance.
    """
    text = F.lower(F.regexp_replace("Approval", r"^\s+|\s+$", ""))
    billed = invoices.dropDuplicates(["PONumber"]).select(
        "PONumber", F.col("VendorNumber").alias("_vendor"), F.col("Quantity").cast("bigint").alias("BilledQuantity"),
        F.col("Dollars").cast("decimal(20,2)").alias("BilledDollars"), "Freight", F.nullif(text, F.lit("")).alias("Approval"))
    vendors = purchases.groupBy("PONumber").agg(F.min("VendorNumber").alias("_first"))
    received = order_totals(purchases).join(vendors, "PONumber").select(
        "PONumber", "_first", F.col("PurchaseQuantity").alias("ReceivedQuantity"),
        F.col("PurchaseDollars").alias("ReceivedDollars"))
    return billed.join(received, "PONumber", "full").select(
        "PONumber", F.coalesce("_vendor", "_first").alias("VendorNumber"), "BilledQuantity", "ReceivedQuantity",
        (F.col("BilledQuantity") - F.col("ReceivedQuantity")).alias("QuantityVariance"), "BilledDollars", "ReceivedDollars",
        (F.col("BilledDollars") - F.col("ReceivedDollars")).cast("decimal(20,2)").alias("DollarVariance"), "Freight", "Approval")


def payment_terms(invoices: DataFrame) -> DataFrame:
    """Unpaid share, and mean and median days from invoice to payment, per vendor; repeated rows are one invoice."""
    dated = invoices.dropDuplicates(["PONumber"]).select(
        "VendorNumber", F.col("PayDate").isNull().alias("_unpaid"), F.date_diff("PayDate", "InvoiceDate").alias("_days"))
    terms = dated.groupBy("VendorNumber").agg(
        F.count(F.lit(1)).alias("InvoiceCount"), F.count_if("_unpaid").alias("UnpaidCount"), F.avg("_days").alias("MeanDaysToPay"))
    medians = interpolated_quantiles(dated, "_days", [0.5], ["MedianDaysToPay"], partition_by=["VendorNumber"])
    return terms.join(medians, "VendorNumber", "left").select(
        "VendorNumber", "InvoiceCount", "UnpaidCount", (F.col("UnpaidCount") * 100.0 / F.col("InvoiceCount")).cast("double").alias("UnpaidPct"),
        "MeanDaysToPay", "MedianDaysToPay")


def landed_cost_margin(summary: DataFrame, purchases: DataFrame, invoices: DataFrame, sales: DataFrame) -> DataFrame:
    """Gross profit per summary row less the SKU's share of invoice freight and the excise tax on its sales.

    An order's freight is spread over its lines by their dollars; a unit of a SKU carries the mean over all units bought.
    Repeated invoice rows count once, repeated purchase and sales lines each time.
    """
    lines = purchases.groupBy("PONumber", "ProductId").agg(
        F.coalesce(F.sum("Dollars"), F.lit(0)).alias("_dollars"), F.sum("Quantity").alias("_units"))
    freight = invoices.dropDuplicates(["PONumber"]).select("PONumber", "Freight")
    orders = lines.groupBy("PONumber").agg(F.sum("_dollars").alias("_order")).join(freight, "PONumber")
    share = F.try_divide(dbl("Freight") * dbl("_dollars"), dbl("_order"))
    per_unit = lines.join(orders, "PONumber", "left").groupBy("ProductId").agg(
        F.coalesce(F.try_divide(F.sum(share), dbl(F.sum("_units"))), F.lit(0.0)).alias("FreightPerUnit"))
    tax = sales.filter("SalesPrice > 0").groupBy("ProductId").agg(F.sum("ExciseTax").alias("_tax"))
    costs = summary.join(per_unit, "ProductId", "left").join(tax, "ProductId", "left").select(
        "ProductId", "TotalSalesDollars", "GrossProfit", "FreightPerUnit",
        (F.col("FreightPerUnit") * F.col("TotalQuantitySold")).alias("FreightCost"),
        F.coalesce("_tax", F.lit(0)).cast("decimal(20,2)").alias("ExciseTax"))
    net = dbl(F.col("GrossProfit") - F.col("ExciseTax")) - F.col("FreightCost")
    return costs.withColumn("NetProfit", net).withColumn(
        "NetMarginPct", F.try_divide(F.col("NetProfit") * 100, dbl("TotalSalesDollars")))
