"""Streaming queries over a folder of landed-line files, run until every landed file is taken.

Each function starts one continuous ingestion of the ``invoice_deliveries``
files in ``base_dir`` with an available-now trigger, waits for it to drain,
and returns the result it keeps current.  State and outputs live in a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from apflow.schema import INVOICE_FIELDS
from apflow.session import new_run_dir
from apflow.sources.extracts import read_table
from apflow.sources.sinks import KeyedTable, SnapshotTable
from apflow.streaming.billing import CrossFolderBilling
from apflow.streaming.branches import BranchIntake
from apflow.streaming.deliveries import DeliveryStream, read_landed_table

DELIVERIES_FILE = "invoice_deliveries.parquet"


def drain(
    spark: SparkSession, base_dir: str, outputs: Iterable[str] = (), table: KeyedTable | None = None
) -> DeliveryStream:
    """Run the ingestion over the landed files until all are taken."""
    stream = DeliveryStream(new_run_dir(spark, "deliveries"), outputs, table)
    query = stream.start(read_landed_table(spark, f"{base_dir}/{DELIVERIES_FILE}"))
    query.awaitTermination()
    return stream


def stream_ingest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir).taken_lines(spark)


def stream_vendor_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir, ["vendor_totals"]).vendor_average(spark)


def stream_vendor_net_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir, ["vendor_turnover"]).vendor_net_turnover(spark)


def stream_delivery_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir, ["day_counts"]).delivery_counts_by_day(spark)


def stream_above_vendor_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir).above_vendor_average(spark)


def stream_late_invoice_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return drain(spark, base_dir, ["alerts"]).late_alerts(spark)


def stream_upsert_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored keyed table, upserted with every batch of landed lines."""
    table = SnapshotTable(f"{new_run_dir(spark, 'store')}/keyed_invoices")
    table.replace(spark, read_table(spark, base_dir, "invoice_store").select(*INVOICE_FIELDS))
    return drain(spark, base_dir, ["store_updates"], table).keyed_table(spark)


def stream_branch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed branch line, and whether it was taken or how it differs from the line taken."""
    intake = BranchIntake(new_run_dir(spark, "branches"))
    intake.start(read_landed_table(spark, f"{base_dir}/branch_deliveries.parquet")).awaitTermination()
    return intake.lines(spark)


def stream_cross_folder_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices that the central and the branch folder both bill within 30 days of each other."""
    billing = CrossFolderBilling(new_run_dir(spark, "cross-folder"))
    billing.run(*[read_landed_table(spark, f"{base_dir}/{name}") for name in (DELIVERIES_FILE, "branch_deliveries.parquet")])
    return billing.warnings(spark)
