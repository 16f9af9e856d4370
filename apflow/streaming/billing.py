"""Warns, as files land, of invoices that the central and the branch folder both bill within some days.

Each folder's files are first ingested by their own rules, so that later
deliveries of a file and repeated lines don't count.  The lines taken are then read as
two streams and joined.  Each side keeps a row only as long as a partner may still
land, so the state holds one span of days, not the whole history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apflow.operators.names import cluster_key
from apflow.schema import KEY_FIELD
from apflow.streaming.branches import BranchIntake
from apflow.streaming.deliveries import DELIVERED_AT, FILE_NAME, LINE_NO, DeliveryStream
from apflow.streaming.ledger import BatchLedger

VENDOR, TOTAL = "invoicevendorname", "invoicetotal"
_SIDE = "{0}_file_name string, {0}_line_no int, {0}_delivered_at timestamp, {0}_total double"
PAIRS_SCHEMA = f"{KEY_FIELD} string, {_SIDE.format('central')}, {_SIDE.format('branch')}, same_vendor boolean"


class CrossFolderBilling:
    """The state of one continuous comparison of both folders, kept under ``root``.

    Two rows with the same invoice number are a pair if they landed at most
    ``within`` apart.  Rows may land up to ``late`` after newer ones of the same folder and still find their partners.
    """

    def __init__(self, root: str, within: timedelta = timedelta(days=30), late: timedelta = timedelta(days=30)) -> None:
        self.central, self.branch = DeliveryStream(f"{root}/central"), BranchIntake(f"{root}/branch")
        self.pairs, self.checkpoint = f"{root}/pairs", f"{root}/checkpoint"
        self.within, self.late = within, late

    def _side(self, spark: SparkSession, taken: BatchLedger, name: str) -> DataFrame:
        """The taken lines of one folder as a stream, with columns named after it."""
        lines = spark.readStream.schema(taken.schema).parquet(f"{taken.root}/*")
        return (
            lines.where(F.col(KEY_FIELD).isNotNull())
            .select(
                F.col(KEY_FIELD).alias(f"{name}_key"),
                F.col(FILE_NAME).alias(f"{name}_file_name"),
                F.col(LINE_NO).alias(f"{name}_line_no"),
                F.col(DELIVERED_AT).alias(f"{name}_delivered_at"),
                F.col(TOTAL).alias(f"{name}_total"),
                cluster_key(F.col(VENDOR)).alias(f"{name}_vendor"),
            )
            .withWatermark(f"{name}_delivered_at", f"{int(self.late.total_seconds())} seconds")
        )

    def _start_join(self, spark: SparkSession) -> StreamingQuery:
        central, branch = self._side(spark, self.central.lines, "central"), self._side(spark, self.branch.taken, "branch")
        span = F.expr(f"INTERVAL {int(self.within.total_seconds())} SECONDS")
        landed = F.col("branch_delivered_at").between(F.col("central_delivered_at") - span, F.col("central_delivered_at") + span)
        found = central.join(branch, (F.col("central_key") == F.col("branch_key")) & landed).select(
            F.col("central_key").alias(KEY_FIELD),
            *[f"{side}_{c}" for side in ("central", "branch") for c in (FILE_NAME, LINE_NO, DELIVERED_AT, "total")],
            F.coalesce(F.col("central_vendor") == F.col("branch_vendor"), F.lit(False)).alias("same_vendor"),
        )
        writer = found.writeStream.format("parquet").option("path", self.pairs).option("checkpointLocation", self.checkpoint)
        return writer.outputMode("append").trigger(availableNow=True).start()

    def run(self, central: DataFrame, branch: DataFrame) -> None:
        """Take all files that have landed in both folders, append the pairs they complete, and stop.

        Run again after more files have landed, or after a stop, to go on from there.
        The join starts once both ingestions have ended, so it never reads a batch that may be written again.
        """
        for query in (self.central.start(central), self.branch.start(branch)):
            query.awaitTermination()
        self._start_join(central.sparkSession).awaitTermination()

    def warnings(self, spark: SparkSession) -> DataFrame:
        """Every pair found so far, once."""
        return spark.read.schema(PAIRS_SCHEMA).parquet(self.pairs)
