"""Retail stock, sales, vendor and pricing analytics on Apache Spark.

The package turns a liquor and wine chain's raw tables (product master, store
stock snapshots, purchase lines, vendor invoices and sales lines) into a
per-SKU yearly summary and a SKU-by-month stock ledger, and builds inventory,
vendor, product and pricing analyses on top of them. Every job is a lazy
DataFrame plan: facts are aggregated before they are joined, global
statistics are scalar subqueries, and global ranks are computed in parallel
value ranges rather than in a single partition.
"""

__version__ = "0.1.0"
