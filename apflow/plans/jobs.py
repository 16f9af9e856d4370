"""The batch jobs: ingest, the two publishing jobs, the vendor report and the full run.

Each publishing job computes its result once, stores it as a dataset, and
feeds the message topic and the keyed table from the stored copy.  Reading
the stored copy cuts the lineage, so the other sinks neither recompute the
analysis nor depend on cached blocks that a lost executor would take with
it.  Every sink raises on failure, which fails the job; the full run stops
at the first failing step.  All outputs are replaced rather than appended
(the keyed table is reset, then upserted), so rerunning after a stop at any
point ends in the same state as one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.operators.averages import above_vendor_average
from apflow.operators.keyed import BATCH, TARGET, published_rows, table_corrections, upsert_winners
from apflow.operators.lateness import late_invoices
from apflow.operators.turnover import DEFAULT_REPORT_LIMIT, DEFAULT_TOP_K, report_lines, top_vendors, vendor_report
from apflow.schema import INVOICE_FIELDS
from apflow.session import stored as store_rows
from apflow.sources.extracts import typed_invoices
from apflow.sources.sinks import (
    DatasetSink,
    KeyedTable,
    MessageTopic,
    SnapshotTable,
    header_value,
    invoice_messages,
)

INVOICES_VIEW = "invoices"
ABOVE_AVERAGE_BATCH = 1
LATE_BATCH = 2
TOPIC = "invoices"


@dataclass(frozen=True)
class RunOutputs:
    """Where one deployment of the full run keeps its outputs, under ``root``."""

    root: str

    @property
    def invoices(self) -> DatasetSink:
        return DatasetSink(f"{self.root}/invoices.parquet")

    @property
    def above_average(self) -> DatasetSink:
        return DatasetSink(f"{self.root}/invoices_above_vendor_average.parquet")

    @property
    def late(self) -> DatasetSink:
        return DatasetSink(f"{self.root}/invoices_received_late.parquet")

    @property
    def vendor_report(self) -> DatasetSink:
        return DatasetSink(f"{self.root}/vendor_report.parquet")

    @property
    def top_vendors(self) -> DatasetSink:
        return DatasetSink(f"{self.root}/top_vendors.parquet")

    @property
    def topic(self) -> MessageTopic:
        """A file-backed stand-in for the message topic."""
        return MessageTopic(TOPIC, format="parquet", path=f"{self.root}/topic")

    @property
    def keyed(self) -> SnapshotTable:
        """A file-backed stand-in for the keyed invoice table."""
        return SnapshotTable(f"{self.root}/keyed_invoices")


def ingest_invoices(spark: SparkSession, raw: DataFrame, sink: DatasetSink, view: str = INVOICES_VIEW) -> DataFrame:
    """Type the extract, store it (replacing the previous dataset) and register a view.

    A missing or ambiguous field raises while the plan is built, before
    anything is written.  Returns the stored rows.
    """
    typed = typed_invoices(raw)
    sink.write(typed)
    stored = sink.read(spark)
    stored.createOrReplaceTempView(view)
    return stored


def publish(
    spark: SparkSession,
    result: DataFrame,
    dataset: DatasetSink,
    topic: MessageTopic,
    table: KeyedTable,
    batch: int,
    run_id: str,
) -> DataFrame:
    """Send one result to its three sinks, computing it once; raises if any sink fails.

    Within this write, rows sharing an invoice number are settled by the
    keyed tie-break before the upsert, and NULL invoice numbers are not stored.
    """
    dataset.write(result)
    stored = dataset.read(spark)
    topic.send(invoice_messages(stored, batch, run_id))
    table.upsert(spark, upsert_winners(stored.withColumn(BATCH, F.lit(batch))))
    return stored


def above_average_publish(
    spark: SparkSession, invoices: DataFrame, dataset: DatasetSink, topic: MessageTopic, table: KeyedTable, run_id: str
) -> DataFrame:
    """Publish the invoices above their vendor's average total."""
    return publish(spark, above_vendor_average(invoices), dataset, topic, table, ABOVE_AVERAGE_BATCH, run_id)


def late_invoices_publish(
    spark: SparkSession,
    invoices: DatasetSink,
    dataset: DatasetSink,
    topic: MessageTopic,
    table: KeyedTable,
    run_id: str,
) -> DataFrame:
    """Publish the invoices received more than a year late, read from the stored typed dataset."""
    return publish(spark, late_invoices(invoices.read(spark)), dataset, topic, table, LATE_BATCH, run_id)


def incremental_run(
    spark: SparkSession,
    previous: DataFrame,
    landed: DataFrame,
    outputs: RunOutputs,
    run_id: str,
    topic: MessageTopic | None = None,
    table: KeyedTable | None = None,
) -> DataFrame:
    """Add landed rows to the previous invoices and publish what only the grown dataset finds.

    Both publishing analyses run over the previous and the grown invoices; the
    difference, counting copies, is published with its ``batch``.  New rows shift
    the averages, so an old invoice may be among them.  The grown dataset
    replaces the previous one last: a run stopped before that is repeated whole.
    """
    topic = topic or outputs.topic
    table = table or outputs.keyed
    grown = store_rows(previous.unionByName(landed), "grown-invoices")
    columns = [BATCH, *INVOICE_FIELDS]
    new = store_rows(
        published_rows(grown).select(columns).exceptAll(published_rows(previous).select(columns)), "newly-found"
    )
    for batch in (ABOVE_AVERAGE_BATCH, LATE_BATCH):
        topic.send(invoice_messages(new.where(F.col(BATCH) == batch), batch, run_id))
    table.upsert(spark, upsert_winners(new))
    outputs.invoices.write(grown)
    return new


def repair_keyed_table(spark: SparkSession, table: SnapshotTable, target: DataFrame) -> DataFrame:
    """Bring ``table`` to the rows of ``target`` (one per key) by writing only the differences.

    Returns the corrections, which are stored before they are applied: a stopped
    repair is run again and finds what is still to do.
    """
    corrections = store_rows(table_corrections(table.read(spark), target, table.key), "table-corrections")
    written = corrections.where(F.col("action") != "delete").select(f"{TARGET}.*")
    table.upsert(spark, written, corrections.where(F.col("action") == "delete"))
    return corrections.drop(TARGET)


def vendor_turnover_report(
    spark: SparkSession,
    invoices: DataFrame,
    report_sink: DatasetSink | None = None,
    top_sink: DatasetSink | None = None,
    limit: int = DEFAULT_REPORT_LIMIT,
    k: int = DEFAULT_TOP_K,
    out: Callable[[str], None] = print,
) -> tuple[DataFrame, DataFrame]:
    """The vendor report (printed line by line in position order) and the top vendors.

    The report holds at most ``limit`` rows, so printing it brings a bounded
    number of lines to the driver.  NULL vendors, statuses or totals do not
    fail the job.
    """
    report = vendor_report(invoices, limit)
    top = top_vendors(invoices, k)
    if report_sink is not None:
        report_sink.write(report)
        report = report_sink.read(spark)
    if top_sink is not None:
        top_sink.write(top)
        top = top_sink.read(spark)
    for row in report_lines(report).orderBy("position").collect():
        out(row["line"])
    return report, top


FULL_RUN_OUTPUTS: tuple[str, ...] = (
    "invoices",
    "above_average",
    "late",
    "messages",
    "keyed_table",
    "vendor_report",
    "top_vendors",
)


def full_run(
    spark: SparkSession,
    raw: DataFrame,
    outputs: RunOutputs,
    topic: MessageTopic | None = None,
    table: KeyedTable | None = None,
    run_id: str | None = None,
    out: Callable[[str], None] = print,
    clear_table: bool = True,
) -> DataFrame:
    """Ingest, publish above-average, publish late, report vendors; then count each output.

    ``clear_table`` deletes every row of the keyed table first, so that it ends
    with this run's rows alone; without it, rows of earlier runs stay.  Each output is read back to count it;
    ``messages`` counts this run's messages on the topic.
    """
    run_id = run_id or uuid.uuid4().hex
    topic = topic or outputs.topic
    table = table or outputs.keyed
    if clear_table:
        table.clear(spark)
    stored = ingest_invoices(spark, raw, outputs.invoices)
    above_average_publish(spark, stored, outputs.above_average, topic, table, run_id)
    late_invoices_publish(spark, outputs.invoices, outputs.late, topic, table, run_id)
    vendor_turnover_report(spark, outputs.invoices.read(spark), outputs.vendor_report, outputs.top_vendors, out=out)
    return output_counts(spark, outputs, topic, table, run_id)


def output_counts(
    spark: SparkSession, outputs: RunOutputs, topic: MessageTopic, table: KeyedTable, run_id: str
) -> DataFrame:
    """Row counts of each full-run output, read back from where it is stored."""
    messages = topic.read(spark).where(header_value("run") == run_id)
    counts = {
        "invoices": outputs.invoices.read(spark).count(),
        "above_average": outputs.above_average.read(spark).count(),
        "late": outputs.late.read(spark).count(),
        "messages": messages.count(),
        "keyed_table": table.read(spark).count(),
        "vendor_report": outputs.vendor_report.read(spark).count(),
        "top_vendors": outputs.top_vendors.read(spark).count(),
    }
    return spark.createDataFrame([(k, counts[k]) for k in FULL_RUN_OUTPUTS], "output string, rows long")
