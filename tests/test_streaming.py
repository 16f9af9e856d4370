"""Streaming ingestion of landed files: first delivery wins, and stops and restarts lose nothing."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from apflow.schema import INVOICE_FIELDS
from apflow.sources.extracts import read_table
from apflow.streaming.billing import CrossFolderBilling
from apflow.streaming.deliveries import (
    DELIVERED_AT,
    DELIVERY_FIELDS,
    FILE_NAME,
    LINE_NO,
    TAKEN_SCHEMA,
    DeliveryStream,
    latest_per_key,
    read_landed_lines,
    read_landed_table,
    take_first_deliveries,
)
from tests.compare import rows_of

OUTPUTS = ("vendor_totals", "vendor_turnover", "day_counts", "store_updates", "alerts")


def land_files(spark, odd_dir) -> str:
    """Lay the deliveries out as one landed file per delivery day, oldest first."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliveries = read_table(spark, odd_dir, "invoice_deliveries")
    days = sorted({r.d for r in deliveries.select(F.to_date("delivered_at").alias("d")).distinct().collect()})
    for i, day in enumerate(days[:12]):
        part = deliveries.where(F.to_date("delivered_at") == F.lit(day))
        part.coalesce(1).write.parquet(os.path.join(landing, f"drop_{i:03d}"))
        for f in os.listdir(os.path.join(landing, f"drop_{i:03d}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(landing, f"drop_{i:03d}", f), os.path.join(landing, f"day_{i:03d}.parquet"))
                os.utime(os.path.join(landing, f"day_{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return landing


class StopAfter(DeliveryStream):
    """A stream that fails partway through one batch, after writing some of its outputs."""

    fail_at: int = -1

    def write_outputs(self, taken, batch_id):
        if batch_id == self.fail_at:
            raise RuntimeError("stopped for the test")
        super().write_outputs(taken, batch_id)


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    return land_files(spark, odd_dir)


def results(stream, spark):
    return {
        "lines": rows_of(stream.taken_lines(spark)),
        "avg": rows_of(stream.vendor_average(spark)),
        "net": rows_of(stream.vendor_net_turnover(spark)),
        "days": rows_of(stream.delivery_counts_by_day(spark)),
        "alerts": rows_of(stream.late_alerts(spark)),
        "store": rows_of(stream.keyed_table(spark)),
        "messages": rows_of(stream.topic.read(spark).select("key", "value")),
    }


def test_restart_after_stop_equals_one_run(spark, landing, odd_dir):
    source = read_table(spark, landing, "*")
    one = DeliveryStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), OUTPUTS)
    one.start(read_landed_lines(spark, landing, "day_*.parquet", max_files_per_trigger=2)).awaitTermination()

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = StopAfter(root, OUTPUTS)
    first.fail_at = 3
    with pytest.raises(Exception):
        first.start(read_landed_lines(spark, landing, "day_*.parquet", max_files_per_trigger=2)).awaitTermination()
    again = DeliveryStream(root, OUTPUTS)
    again.start(read_landed_lines(spark, landing, "day_*.parquet", max_files_per_trigger=2)).awaitTermination()

    a, b = results(one, spark), results(again, spark)
    assert a == b
    assert sum(a["messages"].values()) == len(a["messages"]) == sum(a["alerts"].values())
    latest = latest_per_key(one.taken_lines(spark)).drop("file_name", "line_no", "delivered_at")
    assert a["store"] == rows_of(latest)
    batch = rows_of(take_first_deliveries(source))
    assert a["lines"] == batch
    assert sum(batch.values()) == source.select("file_name", "line_no").distinct().count()


def test_later_delivery_of_a_taken_file_is_ignored(spark, landing):
    source = read_table(spark, landing, "*")
    first_file = source.select("file_name").first().file_name
    redelivered = source.where(F.col("file_name") == first_file).withColumn(
        "delivered_at", F.col("delivered_at") + F.expr("INTERVAL 3 DAYS")
    ).withColumn("InvoiceTotal", F.lit("1.00"))
    taken = take_first_deliveries(redelivered, taken_before=source.select("file_name", "delivered_at").distinct())
    assert taken.count() == 0
    both = take_first_deliveries(source.unionByName(redelivered))
    assert both.where(F.col("file_name") == first_file).where(F.col("invoicetotal") == 1.0).count() == 0


def test_first_delivery_replaces_a_later_one_read_before_it(spark, odd_dir):
    """Every file lands again with other vendors and totals, and the two deliveries are read in either order."""
    lines = read_table(spark, odd_dir, "invoice_deliveries").limit(300)
    changed = {"delivered_at": F.col("delivered_at") + F.expr("INTERVAL 3 DAYS"), "InvoiceTotal": F.lit("7"), "InvoiceVendorName": F.lit("late")}
    parts = [lines, lines.withColumns(changed)]
    found = []
    for order in (parts, parts[::-1]):
        stream = DeliveryStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), OUTPUTS)
        for batch_id, part in enumerate(order):
            stream.process_batch(part, batch_id)
        found.append(results(stream, spark))
        del found[-1]["messages"]
    assert found[0] == found[1]
    assert found[0]["lines"] == rows_of(take_first_deliveries(lines))
    assert "late" not in {vendor for vendor, _ in found[1]["avg"]}


@pytest.mark.parametrize("stop_at", [None, 2])
def test_one_delivery_over_several_batches_is_taken_whole(spark, odd_dir, stop_at):
    deliveries = read_table(spark, odd_dir, "invoice_deliveries").limit(300)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landed.parquet")
    lines = deliveries.select(
        F.lit("one.csv").alias("file_name"),
        F.row_number().over(Window.orderBy("file_name", "line_no")).alias("line_no"),
        F.lit("2024-07-01 00:00:00").cast("timestamp").alias("delivered_at"),
        *deliveries.columns[3:],
    )
    lines.unionByName(lines.limit(20)).repartition(4).write.parquet(folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if stop_at is not None:
        first = StopAfter(root, OUTPUTS)
        first.fail_at = stop_at
        with pytest.raises(Exception):
            first.start(read_landed_table(spark, folder, max_files_per_trigger=1)).awaitTermination()
    stream = DeliveryStream(root, OUTPUTS)
    stream.start(read_landed_table(spark, folder, max_files_per_trigger=1)).awaitTermination()
    taken = stream.taken_lines(spark)
    assert taken.count() == taken.select("file_name", "line_no").distinct().count() == lines.count()


def test_pairs_across_folders_are_found_once_over_several_runs(spark):
    """Made-up lines land in steps; a partner may come first, last, or too late, and the last run finds nothing new."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields = [*DELIVERY_FIELDS, *INVOICE_FIELDS]
    schema = StructType([TAKEN_SCHEMA[c] if c in DELIVERY_FIELDS else StructField(c, StringType()) for c in fields])

    def land(folder, name, day, *invoices):
        at = datetime.datetime(2024, 7, 1) + datetime.timedelta(days=day)
        own = {"invoicevendorname": "Škoda Ltd" if folder == "central" else "skoda limited", "invoicetotal": "5"}
        rows = [tuple({FILE_NAME: name, LINE_NO: i, DELIVERED_AT: at, "invoiceno": n, **own}.get(c) for c in fields) for i, n in enumerate(invoices, 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{landing}/{folder}")

    billing = CrossFolderBilling(f"{landing}/state")
    steps = [
        [("central", "c0", 0, "Q"), ("branch", "b0", 0, "R")],
        [("central", "c1", 0, "A", "B", None, "D"), ("branch", "b1", 2, "A", "a", None)],
        [("central", "c2", 20, "X", "A"), ("branch", "b2", 30, "B", "D", "B"), ("central", "c1", 21, "B")],
        [("branch", "b3", 31, "D"), ("central", "c3", 33, "D")],
        [],
    ]
    found = []
    for step in steps:
        for file in step:
            land(*file)
        billing.run(*[read_landed_lines(spark, f"{landing}/{folder}") for folder in ("central", "branch")])
        pairs = billing.warnings(spark)
        found.append(sorted((r.invoiceno, r.central_file_name, r.branch_file_name, r.branch_line_no) for r in pairs.collect()))
        assert pairs.where("same_vendor and central_total = 5").count() == len(found[-1])
    first = [("A", "c1", "b1", 2)]
    second = sorted([*first, ("A", "c2", "b1", 2), ("B", "c1", "b2", 2), ("B", "c1", "b2", 4), ("D", "c1", "b2", 3)])
    third = sorted([*second, ("D", "c3", "b2", 3), ("D", "c3", "b3", 2)])
    assert found == [[], first, second, third, third]
