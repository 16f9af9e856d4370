"""Every table-level query against its reference SQL, on two sets of stored tables.

The reference SQL restates each query's rules in DuckDB's dialect; Spark and
DuckDB must return the same rows (order ignored, doubles to 6 places).
"""

from __future__ import annotations

import contextlib
import io

import pytest

from apflow.operators import averages, keyed, landing, lateness, payables, quality, turnover
from apflow.plans import reports
from apflow.sql_reference import TYPED_SQL
from apflow.streaming import deliveries
from apflow.streaming import jobs as streams
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import duck_for

CHECKED = {
    "typed_invoices": (reports.typed_invoices, TYPED_SQL),
    "ingest_invoices": (reports.ingest_invoices, TYPED_SQL),
    "vendor_average": (reports.vendor_average, averages.VENDOR_AVERAGE_SQL),
    "above_vendor_average": (reports.above_vendor_average, averages.ABOVE_VENDOR_AVERAGE_SQL),
    "above_vendor_average_sql": (reports.above_vendor_average_sql, averages.ABOVE_VENDOR_AVERAGE_SQL),
    "above_average_publish": (reports.above_average_publish, averages.ABOVE_VENDOR_AVERAGE_SQL),
    "above_vendor_average_all_extracts": (
        reports.above_vendor_average_all_extracts,
        averages.ABOVE_VENDOR_AVERAGE_ALL_EXTRACTS_SQL,
    ),
    "above_average_share_by_vendor": (reports.above_average_share_by_vendor, averages.ABOVE_AVERAGE_SHARE_BY_VENDOR_SQL),
    "normalized_dates": (reports.normalized_dates, lateness.NORMALIZED_DATES_SQL),
    "receipt_lag": (reports.receipt_lag, lateness.RECEIPT_LAG_SQL),
    "late_invoices": (reports.late_invoices, lateness.LATE_INVOICES_SQL),
    "late_invoices_publish": (reports.late_invoices_publish, lateness.LATE_INVOICES_SQL),
    "late_invoice_count": (reports.late_invoice_count, lateness.LATE_INVOICE_COUNT_SQL),
    "late_invoices_all_extracts": (reports.late_invoices_all_extracts, lateness.LATE_INVOICES_ALL_EXTRACTS_SQL),
    "late_invoices_by_vendor": (reports.late_invoices_by_vendor, lateness.LATE_INVOICES_BY_VENDOR_SQL),
    "late_invoices_by_year": (reports.late_invoices_by_year, lateness.LATE_INVOICES_BY_YEAR_SQL),
    "receipt_lag_histogram": (reports.receipt_lag_histogram, lateness.RECEIPT_LAG_HISTOGRAM_SQL),
    "vendor_status_totals": (reports.vendor_status_totals, turnover.VENDOR_STATUS_TOTALS_SQL),
    "vendor_net_turnover": (reports.vendor_net_turnover, turnover.VENDOR_NET_TURNOVER_SQL),
    "top_vendors": (reports.top_vendors, turnover.TOP_VENDORS_SQL),
    "vendor_report": (reports.vendor_report, turnover.VENDOR_REPORT_SQL),
    "vendor_turnover_report": (reports.vendor_turnover_report, turnover.VENDOR_REPORT_SQL),
    "vendor_turnover_readings": (reports.vendor_turnover_readings, turnover.VENDOR_TURNOVER_READINGS_SQL),
    "monthly_vendor_turnover": (reports.monthly_vendor_turnover, turnover.MONTHLY_VENDOR_TURNOVER_SQL),
    "vendor_status_pivot": (reports.vendor_status_pivot, turnover.VENDOR_STATUS_PIVOT_SQL),
    "turnover_by_paying_org": (reports.turnover_by_paying_org, turnover.TURNOVER_BY_PAYING_ORG_SQL),
    "keyed_invoices": (reports.keyed_invoices, keyed.KEYED_INVOICES_SQL),
    "payables_aging": (reports.payables_aging, payables.PAYABLES_AGING_SQL),
    "keyed_store_merge": (reports.keyed_store_merge, keyed.KEYED_STORE_MERGE_SQL),
    "keyed_store_repair": (reports.keyed_store_repair, keyed.KEYED_STORE_REPAIR_SQL),
    "turnover_subtotals": (reports.turnover_subtotals, turnover.TURNOVER_SUBTOTALS_SQL),
    "stale_store_keys": (reports.stale_store_keys, keyed.STALE_STORE_KEYS_SQL),
    "dedup_invoices_by_key": (reports.dedup_invoices_by_key, keyed.DEDUP_INVOICES_BY_KEY_SQL),
    "exact_duplicate_rows": (reports.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    "duplicate_invoice_keys": (reports.duplicate_invoice_keys, quality.DUPLICATE_INVOICE_KEYS_SQL),
    "vendor_name_variants": (reports.vendor_name_variants, quality.VENDOR_NAME_VARIANTS_SQL),
    "status_variants": (reports.status_variants, quality.STATUS_VARIANTS_SQL),
    "amount_parse_failures": (reports.amount_parse_failures, quality.AMOUNT_PARSE_FAILURES_SQL),
    "date_parse_failures": (reports.date_parse_failures, quality.DATE_PARSE_FAILURES_SQL),
    "invoice_quality_report": (reports.invoice_quality_report, quality.INVOICE_QUALITY_REPORT_SQL),
    "quarantine_invalid_invoices": (reports.quarantine_invalid_invoices, quality.QUARANTINE_INVALID_INVOICES_SQL),
    "cross_extract_key_conflicts": (reports.cross_extract_key_conflicts, quality.CROSS_EXTRACT_KEY_CONFLICTS_SQL),
    "late_landed_files": (reports.late_landed_files, landing.LATE_LANDED_FILES_SQL),
    "stream_ingest_deliveries": (streams.stream_ingest_deliveries, deliveries.TAKEN_LINES_SQL),
    "stream_upsert_store": (streams.stream_upsert_store, deliveries.STREAM_UPSERT_STORE_SQL),
    "stream_vendor_average": (streams.stream_vendor_average, deliveries.STREAM_VENDOR_AVERAGE_SQL),
    "stream_vendor_net_turnover": (streams.stream_vendor_net_turnover, deliveries.STREAM_VENDOR_NET_TURNOVER_SQL),
    "stream_late_invoice_alerts": (streams.stream_late_invoice_alerts, deliveries.STREAM_LATE_INVOICE_ALERTS_SQL),
    "stream_above_vendor_average": (streams.stream_above_vendor_average, deliveries.STREAM_ABOVE_VENDOR_AVERAGE_SQL),
    "stream_delivery_counts_by_day": (
        streams.stream_delivery_counts_by_day,
        deliveries.STREAM_DELIVERY_COUNTS_BY_DAY_SQL,
    ),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    base = small_dir if request.param == "small" else odd_dir
    return base, duck_for(base)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, tables, name):
    base, con = tables
    fn, sql = CHECKED[name]
    with contextlib.redirect_stdout(io.StringIO()):
        got = rows_of(fn(spark, base))
    assert_same(got, duck_rows(con, sql), name)
