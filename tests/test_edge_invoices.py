"""The analyses over the hand-made edge-case extract, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from apflow.operators import averages, keyed, lateness, turnover
from apflow.sources.extracts import typed_invoices
from tests.edge_invoices import edge_extract


def typed(spark):
    return typed_invoices(edge_extract(spark))


def test_vendor_average(spark):
    got = {r.invoicevendorname: r.avg_total for r in averages.vendor_average(typed(spark)).collect()}
    assert got == {"Acme": 200.0, "Bolt": 275.0, "Core": 75.0, "Dyne": 480.0, "Echo": 20.0, "Flux": None}


def test_above_vendor_average(spark):
    got = sorted((r.invoiceno, r.invoicevendorname) for r in averages.above_vendor_average(typed(spark)).collect())
    assert got == [("I02", "Acme"), ("I05", "Bolt"), ("I10", "Dyne")]


def test_late_invoices(spark):
    got = sorted((r.invoiceno, r.invoicevendorname) for r in lateness.late_invoices(typed(spark)).collect())
    assert got == [("I02", "Acme"), ("I04", "Acme"), ("I05", "Echo"), ("I07", "Core"), ("I08", None), ("I11", "Dyne")]
    assert lateness.late_invoice_count(typed(spark)).first().late_count == 6


def test_net_turnover_and_top_vendors(spark):
    top = [(r["rank"], r.invoicevendorname, r.net_turnover) for r in turnover.top_vendors(typed(spark)).collect()]
    assert top == [(1, "Acme", 200.0), (2, "Core", 75.0), (3, "Echo", 20.0), (4, "Bolt", -450.0)]


def test_vendor_report(spark):
    got = [
        (r.position, r.invoicevendorname, r.invoicestatusdesc, r.status_total)
        for r in turnover.vendor_report(typed(spark)).orderBy("position").collect()
    ]
    assert got == [
        (1, "Dyne", "Pending", 1000.0),
        (2, "Bolt", "Exception", 500.0),
        (3, "Acme", "Paid-in-Full", 400.0),
        (4, "Core", "Paid-in-Full", 75.0),
        (5, "Echo", "Paid-in-Full", 20.0),
        (6, "Flux", "Paid-in-Full", None),
    ]


def test_vendor_report_limit(spark):
    rows = [(f"V{i:04d}", "Paid-in-Full", float(i)) for i in range(1001)]
    df = spark.createDataFrame(rows, "invoicevendorname string, invoicestatusdesc string, invoicetotal double")
    report = turnover.vendor_report(df)
    assert report.count() == 1000
    assert report.where(F.col("position") == 1).first().invoicevendorname == "V1000"


def test_messages_and_keyed_table(spark):
    published = keyed.published_rows(typed(spark))
    assert published.count() == 9
    got = sorted((r.invoiceno, r.invoicevendorname) for r in keyed.keyed_invoices(typed(spark)).collect())
    assert got == [("I02", "Acme"), ("I04", "Acme"), ("I05", "Echo"), ("I07", "Core"), ("I08", None),
                   ("I10", "Dyne"), ("I11", "Dyne")]


def test_merge_replaces_and_keeps_stale(spark):
    from apflow.schema import INVOICE_SCHEMA

    def row(key, vendor, total):
        d = {f.name: None for f in INVOICE_SCHEMA.fields}
        d.update(invoiceno=key, invoicevendorname=vendor, invoicetotal=total)
        return d

    store = spark.createDataFrame([row("A", "old", 1.0), row("B", "stale", 2.0)], INVOICE_SCHEMA)
    updates = spark.createDataFrame([row("A", "new", 3.0), row("C", "added", 4.0)], INVOICE_SCHEMA)
    once = keyed.merge_keyed(store, updates)
    twice = keyed.merge_keyed(once, updates)
    for result in (once, twice):
        got = sorted((r.invoiceno, r.invoicevendorname) for r in result.collect())
        assert got == [("A", "new"), ("B", "stale"), ("C", "added")]
