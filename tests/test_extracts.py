"""Queries over whole extracts: scans, bindings, estimates and messages, against plain Python and SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from apflow.operators import averages, lateness
from apflow.plans import reports
from apflow.schema import EXTRACT_HEADERS, INVOICE_FIELDS
from apflow.sources.extracts import read_table
from apflow.sql_reference import ALL_TYPED_CTE
from tests.compare import assert_same, duck_rows, rows_of
from tests.conftest import duck_for


def test_csv_scan_hands_over_texts(spark, small_dir):
    texts = read_table(spark, small_dir, "ap_invoices").select(*EXTRACT_HEADERS)
    found = reports.csv_scan(spark, small_dir)
    assert found.dtypes == [(h, "string") for h in EXTRACT_HEADERS]
    assert_same(rows_of(found), rows_of(texts), "csv_scan")


def test_all_extracts_are_stored_as_one(spark, odd_dir):
    want = duck_rows(duck_for(odd_dir), ALL_TYPED_CTE + "SELECT * FROM all_typed")
    assert_same(rows_of(reports.ingest_all_extracts(spark, odd_dir)), want, "ingest_all_extracts")


def test_schema_report(spark, small_dir):
    want = {("ap_invoices", f, h) for f, h in zip(INVOICE_FIELDS, EXTRACT_HEADERS, strict=True)}
    want |= {("legacy_invoice_extract", f, f.upper()) for f in INVOICE_FIELDS}
    want |= {("legacy_invoice_extract", None, c) for c in ("SOURCE_SYSTEM", "EXTRACTED_AT")}
    assert rows_of(reports.extract_schema_report(spark, small_dir)) == Counter(want)


def test_estimates_lie_near_exact_values(spark, odd_dir):
    con = duck_for(odd_dir)
    (vendors,) = con.execute("SELECT count(DISTINCT InvoiceVendorName) FROM ap_invoices").fetchone()
    assert reports.approx_vendor_count(spark, odd_dir).first()[0] == pytest.approx(vendors, rel=0.05)
    shares = (
        "SELECT InvoiceVendorName, n / total FROM (SELECT InvoiceVendorName, count(*) AS n, (SELECT count(*) FROM ap_invoices) AS total "
        "FROM ap_invoices WHERE InvoiceVendorName IS NOT NULL GROUP BY 1) WHERE n / total >= 0.01"
    )
    assert_same(rows_of(reports.approx_frequent_vendors(spark, odd_dir)), duck_rows(con, shares), "frequent vendors")
    dates = con.execute(lateness.NORMALIZED_DATES_SQL).df().dropna(subset=["invoice_date", "received_date"])
    lags = sorted((r - i).days for i, r in zip(dates.invoice_date, dates.received_date, strict=True))
    for q, lag in reports.approx_receipt_lag_quantiles(spark, odd_dir).collect():
        ranks = [i for i, x in enumerate(lags, 1) if x == lag]
        assert ranks[0] - 1 - 0.001 * len(lags) <= q * len(lags) <= ranks[-1] + 0.001 * len(lags)


def test_messages_hold_every_published_row(spark, odd_dir):
    con = duck_for(odd_dir)
    published = {batch: con.execute(f"SELECT invoiceno FROM ({sql})").fetchall() for batch, sql in
                 ((1, averages.ABOVE_VENDOR_AVERAGE_SQL), (2, lateness.LATE_INVOICES_SQL))}
    want = Counter((batch, str(n).replace("None", "null")) for batch, rows in published.items() for (n,) in rows)
    messages = reports.invoice_messages(spark, odd_dir).collect()
    assert Counter((m.batch, m.value.removeprefix("Invoice(invoiceno=").split(", pono=")[0]) for m in messages) == want
    assert all(m.key_is_uuid and m.value.count("fullapliabilityglacct=") == 1 for m in messages)
