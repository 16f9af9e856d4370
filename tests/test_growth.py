"""Histories, later runs, branch files, CSV folders and payables control, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apflow.operators.history import invoice_history
from apflow.operators.payables import double_billed_invoices, vendor_payment_control
from apflow.plans import jobs, reports
from apflow.schema import EXTRACT_HEADERS, INVOICE_FIELDS, INVOICE_SCHEMA, RAW_INVOICE_SCHEMA, SchemaBindingError
from apflow.sources.csv_files import read_invoice_folder, write_invoice_csv
from apflow.sources.extracts import read_table
from apflow.streaming.branches import BranchIntake
from apflow.streaming.deliveries import TAKEN_SCHEMA, read_landed_table
from apflow.streaming.jobs import stream_upsert_store
from tests.compare import assert_same, rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def invoices(spark, *rows, schema=INVOICE_SCHEMA):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def at(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 7, day)


def test_history_keeps_changes_only(spark):
    store = invoices(spark, {"invoiceno": "A", "invoicetotal": 1.0}, {"invoiceno": "B", "invoicetotal": float("nan")})
    lines = [("f", 2, 1, "A", 1.0), ("f", 3, 2, "A", 5.0), ("g", 2, 2, "A", 2.0), ("h", 2, 3, "A", 1.0), ("h", 3, 3, "B", float("nan"))]
    taken = invoices(
        spark,
        *[{"file_name": f, "line_no": n, "delivered_at": at(d), "invoiceno": k, "invoicetotal": t} for f, n, d, k, t in lines],
        schema=TAKEN_SCHEMA,
    )
    got = invoice_history(store, taken).where("invoiceno = 'A'").orderBy(F.col("valid_from").asc_nulls_first())
    found = [(r.invoicetotal, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in got.collect()]
    assert found == [(1.0, None, 2), (2.0, 2, 3), (1.0, 3, None)]
    assert invoice_history(store, taken).where("invoiceno = 'B'").count() == 1


def test_current_versions_equal_the_keyed_table(spark, odd_dir):
    current = reports.invoice_history(spark, odd_dir).where("valid_to IS NULL").select(*INVOICE_FIELDS)
    assert_same(rows_of(current), rows_of(stream_upsert_store(spark, odd_dir)))


def test_incremental_run_publishes_only_what_is_new(spark):
    old = invoices(spark, *[{"invoiceno": n, "invoicevendorname": "V", "invoicetotal": t} for n, t in (("a", 10.0), ("b", 20.0), ("c", 15.0))])
    new = invoices(spark, {"invoiceno": "d", "invoicevendorname": "V", "invoicetotal": 1.0})
    outputs = jobs.RunOutputs(scratch())
    outputs.invoices.write(old)
    found = jobs.incremental_run(spark, outputs.invoices.read(spark), new, outputs, "one")
    assert [(r.batch, r.invoiceno) for r in found.collect()] == [(1, "c")]
    assert outputs.topic.read(spark).count() == outputs.keyed.read(spark).count() == 1
    assert outputs.invoices.read(spark).count() == 4
    again = jobs.incremental_run(spark, outputs.invoices.read(spark), new.limit(0), outputs, "two")
    assert again.count() == 0


@pytest.mark.parametrize("files", [None, 1])
def test_branch_lines_are_taken_once_and_compared(spark, files):
    def line(name, day, number, total):
        return {"file_name": name, "delivered_at": at(day), "line_no": number, "InvoiceNo": "x", "InvoiceTotal": total}

    schema = StructType([*TAKEN_SCHEMA.fields[:3], *RAW_INVOICE_SCHEMA.fields])
    path = f"{scratch()}/branch.parquet"
    for rows in ([line("f", 1, 2, "1"), line("f", 1, 2, "1"), line("f", 1, 3, "2")], [line("f", 2, 2, "1"), line("f", 2, 3, "2.0"), line("f", 2, 4, "9")]):
        invoices(spark, *rows, schema=schema).coalesce(1).write.mode("append").parquet(path)
    intake = BranchIntake(scratch())
    intake.start(read_landed_table(spark, path, max_files_per_trigger=files)).awaitTermination()
    got = sorted((r.delivered_at.day, r.line_no, r.outcome) for r in intake.lines(spark).collect())
    assert got == [(1, 2, "taken"), (1, 3, "taken"), (2, 2, "same"), (2, 3, "changed"), (2, 4, "added")]
    assert intake.review.read(spark).count() == 2


def test_csv_folder_binds_each_file_by_its_own_header(spark, odd_dir):
    got = reports.ingest_csv_folder(spark, odd_dir)
    want = reports.typed_invoices(spark, odd_dir).withColumn("source", F.lit("ap"))
    want = want.unionByName(reports.conform_legacy_extract(spark, odd_dir).withColumn("source", F.lit("legacy")))
    texts = [F.when(F.col(f) != "", F.col(f)).alias(f) if t == "string" else F.col(f) for f, t in want.dtypes]
    assert_same(rows_of(got), rows_of(want.select(texts)))


def test_csv_folder_with_a_missing_field_fails(spark, odd_dir):
    folder = scratch()
    raw = read_table(spark, odd_dir, "ap_invoices").select(*EXTRACT_HEADERS)
    write_invoice_csv(raw, f"{folder}/whole")
    write_invoice_csv(raw.drop("PONo"), f"{folder}/short")
    with pytest.raises(SchemaBindingError):
        read_invoice_folder(spark, folder)


def test_merging_twice_keeps_the_last_published_row(spark, odd_dir):
    merged = reports.keyed_store_merge_twice(spark, odd_dir)
    assert merged.count() == merged.select("invoiceno").distinct().count()
    landed = reports._taken(spark, odd_dir).select(*INVOICE_FIELDS)
    last = reports.keyed.keyed_invoices(landed)
    first = reports.keyed_store_merge(spark, odd_dir).join(last, "invoiceno", "left_anti").select(*INVOICE_FIELDS)
    assert_same(rows_of(merged), rows_of(last.unionByName(first)))


def test_payment_control(spark):
    paid = {"invoicestatusdesc": "Paid-in-Full", "paidamt": 2.005}
    names = ["Acme, Limited", "ACME Ltd", "Held Inc", "Held GmbH", "--"]
    typed = invoices(spark, *[{"invoicevendorname": n, **paid} for n in names])
    register = spark.createDataFrame(
        [("Acme Ltd.", None), ("acme ltd", False), ("Held, Inc.", False), ("held inc", True), ("--", True), (None, None)],
        "vendor_name string, on_hold boolean",
    )
    got = {r.invoicevendorname: (r.finding, r.paid_invoices) for r in vendor_payment_control(typed, register).collect()}
    assert got == {"Held Inc": ("on_hold", 1), "Held GmbH": ("unregistered", 1), "--": ("unregistered", 1)}


def test_double_billing(spark):
    base = {"invoicedate": "01/02/2024", "invoicetotal": 5.0, "invoicevendorname": "Acme Ltd"}
    rows = [
        {**base, "invoiceno": "b"},
        {**base, "invoiceno": "b"},
        {**base, "invoiceno": "a", "invoicevendorname": "ACME, Limited", "invoicedate": "1-2-2024"},
        {**base, "invoiceno": "c", "invoicestatusdesc": "Rejected"},
        {**base, "invoiceno": "d", "invoicetotal": 6.0},
    ]
    got = double_billed_invoices(invoices(spark, *rows).withColumn("source_system", F.lit("ap"))).collect()
    assert sorted((r.invoiceno, r.first_invoiceno, r.invoice_numbers) for r in got) == [("a", "a", 2), ("b", "a", 2)]
