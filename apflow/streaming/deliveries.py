"""Continuous ingestion of landed invoice files and the results kept current from it.

Landed files arrive in a folder; each row is one data line with its file's
``file_name``, ``line_no`` and ``delivered_at`` before the 17 invoice fields.
A file is taken once, under its name, from its first delivery: a later
delivery of a name already taken is ignored, and a line repeated outright
counts once.  The lines of one delivery may arrive over several batches, and
an earlier delivery may be read after a later one, whose lines it then replaces.

One ``foreachBatch`` function does the work of each micro-batch with batch
DataFrames.  It finds each file's first delivery in the batch, drops lines
of later deliveries (a join with the per-file register, one row per file and
batch), types the lines, and writes every output of the batch to that
batch's own partition (see ``BatchLedger``).  The outputs are

* ``lines``: the taken, typed lines;
* ``files``: the register of taken files and their first delivery;
* ``vendor_totals`` and ``vendor_turnover``: partial sums per batch and
  delivery, the running state of the vendor average and net turnover;
* ``day_counts``: line counts per batch and delivery;
* ``store_updates``: latest row per invoice number, batch and delivery; the batch's
  invoices are upserted into the keyed table with their latest version so far;
* ``alerts``: late invoices, each also sent to the message topic.

Results are read by folding the partitions: those of each file's first delivery
are kept, and partial aggregates are summed.  What was sent or upserted from a
delivery that proves not to be the first can't be taken back: its messages stay,
and so do its rows for invoices that no first delivery holds.  Nothing is collected to the
driver, and a stop at any point followed by a restart from the checkpoint
yields the same final result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from apflow.functions.dates import is_late, parse_date
from apflow.functions.records import record_text
from apflow.functions.status import net_contribution
from apflow.operators.averages import above_vendor_average
from apflow.operators.landing import utc_day
from apflow.operators.turnover import money
from apflow.schema import INVOICE_FIELDS, INVOICE_SCHEMA, KEY_FIELD
from apflow.sources.extracts import typed_invoices
from apflow.sources.sinks import KeyedTable, MessageTopic, SnapshotTable
from apflow.sql_reference import date_sql, typed_select_sql
from apflow.streaming.ledger import BatchLedger

FILE_NAME = "file_name"
LINE_NO = "line_no"
DELIVERED_AT = "delivered_at"
DELIVERY: tuple[str, ...] = (FILE_NAME, DELIVERED_AT)
DELIVERY_FIELDS: tuple[str, ...] = (FILE_NAME, LINE_NO, DELIVERED_AT)

TAKEN_SCHEMA = StructType(
    [
        StructField(FILE_NAME, StringType(), True),
        StructField(LINE_NO, IntegerType(), True),
        StructField(DELIVERED_AT, TimestampType(), True),
        *INVOICE_SCHEMA.fields,
    ]
)
FILES_SCHEMA = StructType([StructField(FILE_NAME, StringType(), True), StructField(DELIVERED_AT, TimestampType(), True)])
VENDOR_TOTALS_SCHEMA = StructType(
    [
        *FILES_SCHEMA.fields,
        StructField("invoicevendorname", StringType(), True),
        StructField("total_sum", DoubleType(), True),
        StructField("total_count", LongType(), True),
    ]
)
VENDOR_TURNOVER_SCHEMA = StructType(
    [*FILES_SCHEMA.fields, StructField("invoicevendorname", StringType(), True), StructField("net_sum", DoubleType(), True)]
)
DAY_COUNTS_SCHEMA = StructType(
    [
        *FILES_SCHEMA.fields,
        StructField("delivery_day", DateType(), True),
        StructField("lines", LongType(), True),
    ]
)

OUTPUTS: tuple[str, ...] = (
    "vendor_totals",
    "vendor_turnover",
    "day_counts",
    "store_updates",
    "alerts",
)


def read_landed_lines(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream the landed-line files in ``folder`` whose names match ``file_pattern``.

    Without an explicit schema it is taken from the files already there.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landed_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table that is one Parquet file or a folder to which part files are added.

    A file source takes only folders and patterns, so the path is given as a pattern that matches just itself.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def take_first_deliveries(
    batch: DataFrame, taken_before: DataFrame | None = None, lines_before: DataFrame | None = None
) -> DataFrame:
    """The lines of each file's first delivery, one per (file, line), typed.

    ``taken_before`` lists the files taken by earlier batches with the time of
    the delivery taken.  One delivery may be spread over several batches: its
    further lines are taken too, unless ``lines_before`` holds them already.
    Lines of a later delivery are ignored, those of an earlier one taken.  The per-file minimum is an
    aggregate joined back, so a large file is never gathered into one task.
    """
    first = batch.groupBy(FILE_NAME).agg(F.min(DELIVERED_AT).alias("_first_at"))
    if taken_before is not None:
        known = taken_before.groupBy(FILE_NAME).agg(F.min(DELIVERED_AT).alias("_known_at"))
        first = first.join(known, FILE_NAME, "left").select(
            FILE_NAME, F.least("_known_at", "_first_at").alias("_first_at")
        )
    lines = batch.join(first, FILE_NAME).where(F.col(DELIVERED_AT) == F.col("_first_at")).drop("_first_at")
    lines = lines.dropDuplicates([FILE_NAME, LINE_NO])
    if lines_before is not None:
        lines = lines.join(lines_before.select(*DELIVERY_FIELDS), list(DELIVERY_FIELDS), "left_anti")
    typed = typed_invoices(lines, keep=DELIVERY_FIELDS)
    return typed.select(*DELIVERY_FIELDS, *INVOICE_FIELDS)


def latest_per_key(rows: DataFrame, key: str = KEY_FIELD, within: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL key (and ``within``) the row with the latest delivery, then larger file name, then line."""
    best = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key, *within)
        .agg(F.max(F.struct(DELIVERED_AT, FILE_NAME, LINE_NO, F.struct(*INVOICE_FIELDS).alias("row"))).alias("_m"))
    )
    return best.select(*[F.col(f"_m.{c}").alias(c) for c in DELIVERY_FIELDS], "_m.row.*")


@dataclass
class DeliveryStream:
    """The state of one continuous ingestion of landed files, kept under ``root``.

    ``outputs`` names the derived results to maintain besides the taken
    lines and the file register.  ``table`` and ``topic`` receive the latest
    invoices and the late-invoice messages; by default both are files under ``root``.
    """

    root: str
    outputs: Iterable[str] = field(default_factory=tuple)
    table: KeyedTable | None = None
    topic: MessageTopic | None = None

    def __post_init__(self) -> None:
        self.outputs = tuple(self.outputs)
        unknown = set(self.outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.lines = BatchLedger(f"{self.root}/lines", TAKEN_SCHEMA)
        self.files = BatchLedger(f"{self.root}/files", FILES_SCHEMA)
        self.vendor_totals = BatchLedger(f"{self.root}/vendor_totals", VENDOR_TOTALS_SCHEMA)
        self.vendor_turnover = BatchLedger(f"{self.root}/vendor_turnover", VENDOR_TURNOVER_SCHEMA)
        self.day_counts = BatchLedger(f"{self.root}/day_counts", DAY_COUNTS_SCHEMA)
        self.store_updates = BatchLedger(f"{self.root}/store_updates", TAKEN_SCHEMA)
        self.alerts = BatchLedger(f"{self.root}/alerts", TAKEN_SCHEMA)
        self.table = self.table or SnapshotTable(f"{self.root}/keyed_invoices")
        self.topic = self.topic or MessageTopic("late-invoices", format="parquet", path=f"{self.root}/alert_messages")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take the batch's new lines and write every output for ``batch_id``."""
        spark = batch.sparkSession
        files = self.files.read(spark, before=batch_id)
        continued = files.join(batch.select(FILE_NAME, DELIVERED_AT), [FILE_NAME, DELIVERED_AT], "left_semi")
        lines = None if continued.isEmpty() else self.lines.read(spark, before=batch_id)
        taken = take_first_deliveries(batch, files, lines)
        self.lines.write(taken, batch_id)
        this_batch = self.lines.read_batch(spark, batch_id)
        self.files.write(this_batch.groupBy(FILE_NAME).agg(F.min(DELIVERED_AT).alias(DELIVERED_AT)), batch_id)
        self.write_outputs(this_batch, batch_id)

    def of_first_deliveries(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """The ``rows`` that stem from the first delivery of their file, as far as the batches before ``before`` tell."""
        files = self.files.read(rows.sparkSession, before)
        return rows.join(files.groupBy(FILE_NAME).agg(F.min(DELIVERED_AT).alias(DELIVERED_AT)), list(DELIVERY), "left_semi")

    def write_outputs(self, taken: DataFrame, batch_id: int) -> None:
        vendor = F.col("invoicevendorname")
        if "vendor_totals" in self.outputs:
            self.vendor_totals.write(
                taken.where(vendor.isNotNull())
                .groupBy(*DELIVERY, vendor)
                .agg(F.sum("invoicetotal").alias("total_sum"), F.count("invoicetotal").alias("total_count")),
                batch_id,
            )
        if "vendor_turnover" in self.outputs:
            self.vendor_turnover.write(
                taken.where(vendor.isNotNull())
                .groupBy(*DELIVERY, vendor)
                .agg(F.sum(net_contribution(F.col("invoicestatusdesc"), F.col("invoicetotal"))).alias("net_sum"))
                .where(F.col("net_sum").isNotNull()),
                batch_id,
            )
        if "day_counts" in self.outputs:
            self.day_counts.write(
                taken.groupBy(*DELIVERY, utc_day(F.col(DELIVERED_AT)).alias("delivery_day")).agg(
                    F.count(F.lit(1)).alias("lines")
                ),
                batch_id,
            )
        if "store_updates" in self.outputs:
            self.store_updates.write(latest_per_key(taken, within=DELIVERY), batch_id)
            so_far = self.store_updates.read(taken.sparkSession, before=batch_id + 1)
            keys = so_far.join(taken.select(FILE_NAME).distinct(), FILE_NAME, "left_semi").select(KEY_FIELD).distinct()
            valid = self.of_first_deliveries(so_far, before=batch_id + 1).join(keys, KEY_FIELD, "left_semi")
            self.table.upsert(taken.sparkSession, latest_per_key(valid).select(*INVOICE_FIELDS))
        if "alerts" in self.outputs:
            late = taken.where(is_late(parse_date(F.col("invoicerecvddate")), parse_date(F.col("invoicedate"))))
            self.alerts.write(late, batch_id)
            key = F.concat_ws(":", F.col(FILE_NAME), F.col(LINE_NO).cast("string"))
            messages = self.alerts.read_batch(taken.sparkSession, batch_id)
            self.topic.send(messages.select(key.alias("key"), record_text().alias("value")), batch_id)

    def start(
        self,
        stream: DataFrame,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query; with ``available_now`` it stops once all landed files are taken."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        return writer.start()

    # Results, read by folding the per-batch partitions

    def taken_lines(self, spark: SparkSession) -> DataFrame:
        return self.of_first_deliveries(self.lines.read(spark)).select(*TAKEN_SCHEMA.fieldNames())

    def vendor_average(self, spark: SparkSession) -> DataFrame:
        return (
            self.of_first_deliveries(self.vendor_totals.read(spark))
            .groupBy("invoicevendorname")
            .agg(F.try_divide(F.sum("total_sum"), F.sum("total_count")).alias("avg_total"))
        )

    def vendor_net_turnover(self, spark: SparkSession) -> DataFrame:
        return (
            self.of_first_deliveries(self.vendor_turnover.read(spark))
            .groupBy("invoicevendorname")
            .agg(money(F.sum("net_sum")).alias("net_turnover"))
        )

    def delivery_counts_by_day(self, spark: SparkSession) -> DataFrame:
        return (
            self.of_first_deliveries(self.day_counts.read(spark))
            .groupBy("delivery_day")
            .agg(F.countDistinct(FILE_NAME).alias("files"), F.sum("lines").cast("long").alias("lines"))
        )

    def above_vendor_average(self, spark: SparkSession) -> DataFrame:
        lines = self.taken_lines(spark)
        return above_vendor_average(lines, carry=DELIVERY_FIELDS).select(*DELIVERY_FIELDS, *INVOICE_FIELDS)

    def late_alerts(self, spark: SparkSession) -> DataFrame:
        return self.of_first_deliveries(self.alerts.read(spark)).select(*TAKEN_SCHEMA.fieldNames())

    def keyed_table(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


_DELIVERY_LIST = ", ".join(DELIVERY_FIELDS)
_TAKEN_CTE = (
    "WITH first_delivery AS (SELECT file_name, min(delivered_at) AS first_at FROM invoice_deliveries GROUP BY 1), "
    "taken_raw AS (SELECT DISTINCT d.* FROM invoice_deliveries d JOIN first_delivery f "
    "ON d.file_name = f.file_name AND d.delivered_at = f.first_at), "
    f"taken AS (SELECT {_DELIVERY_LIST}, * EXCLUDE ({_DELIVERY_LIST}) FROM "
    f"({typed_select_sql('taken_raw', extra=_DELIVERY_LIST)}))\n"
)

TAKEN_LINES_SQL = _TAKEN_CTE + "SELECT * FROM taken"

STREAM_VENDOR_AVERAGE_SQL = _TAKEN_CTE + (
    "SELECT invoicevendorname, avg(invoicetotal) AS avg_total FROM taken WHERE invoicevendorname IS NOT NULL GROUP BY 1"
)

_SIGNED = (
    "CASE WHEN invoicestatusdesc = 'Paid-in-Full' THEN invoicetotal "
    "WHEN invoicestatusdesc IN ('Rejected', 'Exception') THEN -invoicetotal END"
)

STREAM_VENDOR_NET_TURNOVER_SQL = _TAKEN_CTE + (
    f"SELECT invoicevendorname, round(sum({_SIGNED}), 2) AS net_turnover FROM taken "
    f"WHERE invoicevendorname IS NOT NULL GROUP BY 1 HAVING sum({_SIGNED}) IS NOT NULL"
)

STREAM_DELIVERY_COUNTS_BY_DAY_SQL = _TAKEN_CTE + (
    "SELECT CAST(timezone('UTC', delivered_at) AS DATE) AS delivery_day, count(DISTINCT file_name) AS files, "
    "count(*) AS lines FROM taken GROUP BY 1"
)

STREAM_ABOVE_VENDOR_AVERAGE_SQL = _TAKEN_CTE + (
    "SELECT t.* FROM taken t JOIN (SELECT invoicevendorname, avg(invoicetotal) AS a FROM taken "
    "WHERE invoicevendorname IS NOT NULL GROUP BY 1) v USING (invoicevendorname) WHERE t.invoicetotal > v.a"
)

STREAM_LATE_INVOICE_ALERTS_SQL = _TAKEN_CTE + (
    f"SELECT * EXCLUDE (i, r, m) FROM (SELECT *, 12 * (year(r) - year(i)) + month(r) - month(i) AS m FROM "
    f"(SELECT *, {date_sql('invoicedate')} AS i, {date_sql('invoicerecvddate')} AS r FROM taken)) "
    "WHERE m > 12 OR (m = 12 AND day(r) > day(i) AND NOT (r = last_day(r) AND i = last_day(i)))"
)

STREAM_UPSERT_STORE_SQL = _TAKEN_CTE + (
    ", latest AS (SELECT * EXCLUDE (" + _DELIVERY_LIST + ") FROM taken WHERE invoiceno IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY invoiceno ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1) "
    "SELECT * FROM latest UNION ALL SELECT * FROM invoice_store WHERE invoiceno NOT IN (SELECT invoiceno FROM latest)"
).replace("\n, latest", ", latest")
