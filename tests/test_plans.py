"""Plan shape: no Python evaluation, no shuffle where none is needed, top-k without a full sort."""

from __future__ import annotations

import contextlib
import io

from apflow.operators import averages, keyed, lateness, quality, turnover
from apflow.plans import reports
from apflow.sources.extracts import read_table, typed_invoices


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_in_operator_plans(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    for df in (
        averages.above_vendor_average(typed),
        lateness.late_invoices(typed),
        turnover.vendor_report(typed),
        keyed.keyed_invoices(typed),
        quality.invoice_quality_report(read_table(spark, small_dir, "ap_invoices")),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_late_filter_needs_no_shuffle_and_prunes_columns(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    p = plan(lateness.late_invoices(typed))
    assert "Exchange" not in p
    count_plan = plan(lateness.late_invoice_count(typed))
    scan = [line for line in count_plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and "InvoiceVendorName" not in scan[0]


def test_rankings_use_top_k(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    assert "TakeOrderedAndProject" in plan(turnover.top_vendors(typed))
    assert "TakeOrderedAndProject" in plan(turnover.vendor_report(typed))


def test_vendor_average_is_partially_aggregated(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    assert "partial_avg" in plan(averages.vendor_average(typed))


def test_small_averages_join_without_moving_invoices(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    p = plan(averages.above_vendor_average(typed))
    assert "BroadcastHashJoin" in p
    assert "hashpartitioning" not in p


def test_sql_average_join_can_split_a_large_vendor(spark, small_dir):
    """Spark splits a large group only where nothing but a sort lies between the shuffles and the join."""
    p = plan(reports.above_vendor_average_sql(spark, small_dir))
    assert "Join" in p and "Aggregate" not in p


def test_each_date_text_is_matched_once(spark, small_dir):
    typed = typed_invoices(read_table(spark, small_dir, "ap_invoices"))
    physical = lateness.late_invoices(typed)._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in physical.splitlines() if "Filter" in line and "FileScan" not in line]
    assert len(filters) == 1 and filters[0].count("regexp_extract") == 2
