"""Ingest, publishing, the full run and the CSV round trip, on folders made for each test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from apflow.operators import averages, keyed, lateness
from apflow.plans import jobs
from apflow.schema import EXTRACT_HEADERS, INVOICE_FIELDS, SchemaBindingError
from apflow.sources.csv_files import read_round_trip_csv, write_invoice_csv
from apflow.sources.extracts import read_invoice_csv, read_table, typed_invoices
from apflow.sources.sinks import MessageTopic, SnapshotTable, header_value
from tests.compare import rows_of
from tests.edge_invoices import edge_extract


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_from_csv_registers_view_and_replaces(spark):
    root = scratch()
    csv_path = os.path.join(root, "in")
    write_invoice_csv(edge_extract(spark), csv_path)
    outputs = jobs.RunOutputs(os.path.join(root, "out"))
    for _ in range(2):
        stored = jobs.ingest_invoices(spark, read_invoice_csv(spark, csv_path), outputs.invoices)
    assert stored.count() == 13
    assert spark.table(jobs.INVOICES_VIEW).count() == 13
    assert dict(stored.dtypes)["invoicetotal"] == "double"


def test_header_only_extract_stores_empty_dataset(spark):
    root = scratch()
    path = os.path.join(root, "header_only.csv")
    with open(path, "w") as f:
        f.write(",".join(EXTRACT_HEADERS) + "\n")
    outputs = jobs.RunOutputs(os.path.join(root, "out"))
    stored = jobs.ingest_invoices(spark, read_invoice_csv(spark, path), outputs.invoices)
    assert stored.count() == 0
    assert len(stored.columns) == 17


def test_missing_field_fails_before_writing(spark):
    root = scratch()
    raw = edge_extract(spark).drop("PaidAmt")
    outputs = jobs.RunOutputs(os.path.join(root, "out"))
    with pytest.raises(SchemaBindingError, match="paidamt"):
        jobs.ingest_invoices(spark, raw, outputs.invoices)
    assert not os.path.exists(outputs.invoices.path)


def test_shuffled_upper_case_and_extra_columns_bind(spark):
    raw = edge_extract(spark)
    cols = list(reversed(raw.columns))
    moved = raw.select(*[F.col(c).alias(c.upper()) for c in cols], F.lit("x").alias("EXTRA"))
    a = sorted(map(tuple, typed_invoices(moved).collect()), key=repr)
    b = sorted(map(tuple, typed_invoices(raw).collect()), key=repr)
    assert a == b
    with pytest.raises(SchemaBindingError, match="ambiguous"):
        typed_invoices(raw.select("*", F.lit("dup").alias("INVOICENO")))


def test_csv_round_trip_keeps_every_text(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ap_invoices").select(*EXTRACT_HEADERS)
    path = os.path.join(scratch(), "csv")
    write_invoice_csv(raw, path)
    back = read_round_trip_csv(spark, path)
    assert back.columns == list(EXTRACT_HEADERS)
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in EXTRACT_HEADERS])
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_publish_sends_once_per_row_and_upserts(spark):
    root = scratch()
    outputs = jobs.RunOutputs(root)
    invoices = typed_invoices(edge_extract(spark))
    jobs.above_average_publish(spark, invoices, outputs.above_average, outputs.topic, outputs.keyed, "r1")
    outputs.invoices.write(invoices)
    jobs.late_invoices_publish(spark, outputs.invoices, outputs.late, outputs.topic, outputs.keyed, "r1")
    messages = outputs.topic.read(spark)
    assert messages.count() == 9
    assert messages.where(header_value("batch") == "2").count() == 6
    got = sorted(r.invoiceno for r in outputs.keyed.read(spark).collect())
    assert got == ["I02", "I04", "I05", "I07", "I08", "I10", "I11"]
    echo = outputs.keyed.read(spark).where(F.col("invoiceno") == "I05").first()
    assert echo.invoicevendorname == "Echo"


def test_failing_sink_fails_the_job(spark):
    outputs = jobs.RunOutputs(scratch())
    invoices = typed_invoices(edge_extract(spark))
    broken = MessageTopic("invoices", format="no.such.format", path=os.path.join(outputs.root, "t"))
    with pytest.raises(Exception):
        jobs.above_average_publish(spark, invoices, outputs.above_average, broken, outputs.keyed, "r1")
    assert outputs.keyed.current_version(spark) == 0


def test_full_run_counts_and_rerun_ends_in_same_state(spark, small_dir):
    outputs = jobs.RunOutputs(scratch())
    raw = read_table(spark, small_dir, "ap_invoices")
    typed = typed_invoices(raw)
    broken = MessageTopic("invoices", format="no.such.format", path=os.path.join(outputs.root, "t"))
    with pytest.raises(Exception):
        jobs.full_run(spark, raw, outputs, topic=broken, out=lambda line: None)
    lines: list[str] = []
    counts = {r.output: r.rows for r in jobs.full_run(spark, raw, outputs, out=lines.append).collect()}
    above = averages.above_vendor_average(typed).count()
    late = lateness.late_invoices(typed).count()
    assert counts == {
        "invoices": raw.count(),
        "above_average": above,
        "late": late,
        "messages": above + late,
        "keyed_table": keyed.keyed_invoices(typed).count(),
        "vendor_report": len(lines),
        "top_vendors": 5,
    }
    assert all(line.startswith("[") and line.endswith("]") for line in lines)


def test_keyed_table_upserts_deltas_and_compacts(spark):
    from apflow.schema import INVOICE_SCHEMA
    from apflow.sources.sinks import SnapshotTable

    def rows(*pairs):
        out = []
        for key, vendor in pairs:
            d = {f.name: None for f in INVOICE_SCHEMA.fields}
            d.update(invoiceno=key, invoicevendorname=vendor)
            out.append(d)
        return spark.createDataFrame(out, INVOICE_SCHEMA)

    table = SnapshotTable(os.path.join(scratch(), "keyed"))
    assert table.read(spark).count() == 0
    table.replace(spark, rows(("A", "a0"), ("B", "b0")))
    table.upsert(spark, rows(("A", "a1"), ("C", "c1")))
    table.upsert(spark, rows(("C", "c2"), (None, "dropped")))
    table.upsert(spark, rows(("C", "c2")))
    want = [("A", "a1"), ("B", "b0"), ("C", "c2")]
    assert sorted((r.invoiceno, r.invoicevendorname) for r in table.read(spark).collect()) == want
    table.compact(spark)
    assert sorted((r.invoiceno, r.invoicevendorname) for r in table.read(spark).collect()) == want
    table.replace(spark, rows(("Z", "z")))
    assert [(r.invoiceno, r.invoicevendorname) for r in table.read(spark).collect()] == [("Z", "z")]


def test_repair_writes_only_differences_and_then_finds_none(spark, odd_dir):
    table = SnapshotTable(f"{scratch()}/keyed_invoices")
    store = read_table(spark, odd_dir, "invoice_store").select(*INVOICE_FIELDS)
    target = keyed.keyed_invoices(typed_invoices(read_table(spark, odd_dir, "ap_invoices")))
    odd = target.limit(1).withColumns({"invoiceno": F.lit("both"), "invoicetotal": F.lit(float("nan")), "pono": F.lit(None).cast("string")})
    target = jobs.store_rows(target.unionByName(odd), "target")
    table.replace(spark, store.unionByName(odd))
    found = jobs.repair_keyed_table(spark, table, target)
    assert {r.action for r in found.collect()} == {"add", "delete", "replace"}
    assert found.where("invoiceno = 'both'").isEmpty()
    assert rows_of(table.read(spark)) == rows_of(target)
    assert jobs.repair_keyed_table(spark, table, target).isEmpty()

    gone = target.where("invoiceno = 'both'")
    table.upsert(spark, target.limit(0), gone)
    assert table.read(spark).where("invoiceno = 'both'").isEmpty()
    table.upsert(spark, gone)
    table.compact(spark)
    assert rows_of(table.read(spark)) == rows_of(target)
