"""Invoices against receipts and payment dates, and the year-end count against the ledger."""

from decimal import Decimal

from cellarlens import jobs

from helpers import d, golden_tables, money, write_table


def test_variance_and_payment_terms(spark, scratch):
    folder = golden_tables(spark, scratch / "invoices")
    paid = dict(VendorNumber=10, PONumber=100, InvoiceDate=d("2024-01-11"), PayDate=d("2024-02-10"), Quantity=55,
                Dollars=money(550), Freight=money(9), Approval=" Approved\t")
    open_one = dict(VendorNumber=10, PONumber=900, Quantity=3, Dollars=money(30), Approval=" ")
    write_table(spark, folder, "vendor_invoice", [paid, paid, open_one])
    rows = {r.PONumber: r for r in jobs.invoice_receipt_variance(spark, str(folder)).collect()}
    assert (rows[100].QuantityVariance, rows[100].DollarVariance, rows[100].Approval) == (5, Decimal("50.00"), "approved")
    assert (rows[900].ReceivedQuantity, rows[900].QuantityVariance, rows[900].Approval) == (None, None, None)
    assert (rows[102].VendorNumber, rows[102].BilledQuantity) == (20, None)
    terms = jobs.vendor_payment_terms(spark, str(folder)).collect()
    assert [tuple(r) for r in terms] == [(10, 2, 1, 50.0, 30.0, 30.0)]


def test_count_against_ledger(spark, scratch):
    folder = golden_tables(spark, scratch / "count")
    shelf = [dict(InventoryId="1_A_3", Store=1, ProductId=3, onHand=10, endDate=d("2024-12-31")),
             dict(InventoryId="2_A_3", Store=2, ProductId=3, onHand=5, endDate=d("2024-12-31")),
             dict(InventoryId="1_A_9", Store=1, ProductId=9, onHand=None, endDate=d("2024-12-31"))]
    write_table(spark, folder, "end_inventory", shelf)
    rows = {r.ProductId: r for r in jobs.end_inventory_reconciliation(spark, str(folder)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 9]
    # Opening 20, bought 10, sold 8; 15 counted.
    assert (rows[3].BookStock, rows[3].CountedStock, rows[3].UnitGap, rows[3].ValueGap) == (22, 15, -7, Decimal("-35.00"))
    assert (rows[9].BookStock, rows[9].CountedStock, rows[9].UnitGap) == (None, None, None)
