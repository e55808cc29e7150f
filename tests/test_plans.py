"""Physical plan properties: built-in expressions only, pushdown and pruning at the scan, partial aggregation."""

import contextlib
import io
import re

import pytest

from cellarlens import jobs
from cellarlens.plans import reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PLANNED = ["monthly_inventory_ledger", "vendor_summary", "inventory_lorenz_curve", "name_volume_rank",
           "pack_price_bands", "correlation_matrix", "kernel_density", "landing_sales_parse",
           "approx_sku_price_quantiles", "order_size_unit_cost", "vendor_priority", "sku_health_scorecard"]


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, small, name):
    df = getattr(jobs, name)(spark, small) if name != "monthly_inventory_ledger" else \
        jobs.model(spark, small).ledger_plan()
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, name


def test_ledger_scans_are_pruned_and_filtered(spark, small):
    text = plan_text(jobs.model(spark, small).ledger_plan())
    assert "PushedFilters: [IsNotNull(SalesDate), GreaterThanOrEqual(SalesDate,2024-01-01)" in text
    assert "ReadSchema: struct<ProductId:bigint,SalesQuantity:int,SalesDate:date>" in text
    assert "ReadSchema: struct<ProductId:bigint,ReceivingDate:date,Quantity:int>" in text


def test_fact_aggregation_is_partial_before_the_shuffle(spark, small):
    text = plan_text(jobs.model(spark, small).summary_plan())
    assert "partial_sum(SalesQuantity" in text and "partial_sum(Quantity" in text
    assert "GreaterThan(SalesPrice,0.00)" in text and "GreaterThan(PurchasePrice,0.00)" in text


def test_summary_after_the_ledger_reads_no_facts(spark, small):
    m = jobs.model(spark, small)
    assert m.ledger.columns and "store_sales" not in plan_text(m.summary)
    assert sorted(m.summary.collect(), key=str) == sorted(m.summary_plan().collect(), key=str)
    assert sorted(m.ledger.collect(), key=str) == sorted(m.ledger_plan().collect(), key=str)
    assert (m.summary.schema, m.ledger.schema) == (m.summary_plan().schema, m.ledger_plan().schema)


def moved_columns(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def test_duplicate_rows_moves_no_whole_rows(spark, small):
    moved = moved_columns(jobs.duplicate_rows(spark, small))
    assert moved and not [columns for columns in moved if "ProductId" in columns or "VendorName" in columns]


def test_exploration_report_moves_no_whole_lines(spark, small):
    for name, section in reports.exploration_sections(jobs.model(spark, small)).items():
        assert not [columns for columns in moved_columns(section) if "InventoryId" in columns], name
