"""Ingestion of branch invoice files, with a review of what later deliveries changed.

A file is taken once, from its earliest delivery.  Lines of a later delivery
never enter the typed dataset; each is compared with the taken line of the same
file and number.  Equal lines are only noted, changed and added ones go to a
review dataset.  Files arrive in delivery order; the lines of one delivery may
be spread over several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from apflow.schema import INVOICE_FIELDS, bind_raw
from apflow.sources.extracts import typed_invoices
from apflow.streaming.deliveries import DELIVERED_AT, DELIVERY_FIELDS, FILE_NAME, LINE_NO, TAKEN_SCHEMA
from apflow.streaming.ledger import BatchLedger

OUTCOME = "outcome"
LINE_KEY = (FILE_NAME, DELIVERED_AT, LINE_NO)

LANDED_SCHEMA = StructType(
    [
        *[TAKEN_SCHEMA[c] for c in DELIVERY_FIELDS],
        *[StructField(f, StringType(), True) for f in INVOICE_FIELDS],
        StructField("first", BooleanType(), True),
    ]
)
COMPARED_SCHEMA = StructType([*TAKEN_SCHEMA.fields, StructField(OUTCOME, StringType(), True)])


class BranchIntake:
    """The state of one continuous ingestion of branch files, kept under ``root``.

    ``landed`` holds every distinct line as text, ``taken`` the typed lines of
    first deliveries, ``review`` the changed and added lines of later ones, and
    ``unchanged`` the rest.  Each batch replaces its own partition of each, so
    a batch that runs again after a stop changes nothing.
    """

    def __init__(self, root: str) -> None:
        self.checkpoint = f"{root}/checkpoint"
        self.landed = BatchLedger(f"{root}/landed", LANDED_SCHEMA)
        self.taken = BatchLedger(f"{root}/taken", TAKEN_SCHEMA)
        self.review = BatchLedger(f"{root}/review", COMPARED_SCHEMA)
        self.unchanged = BatchLedger(f"{root}/unchanged", COMPARED_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Sort the batch's new lines into taken, review and unchanged."""
        spark = batch.sparkSession
        before = self.landed.read(spark, before=batch_id)
        lines = bind_raw(batch, INVOICE_FIELDS, DELIVERY_FIELDS).dropDuplicates(list(LINE_KEY))
        new = lines.join(before.select(*LINE_KEY), list(LINE_KEY), "left_anti")
        known = before.where("first").groupBy(FILE_NAME).agg(F.min(DELIVERED_AT).alias("_known_at"))
        first = (
            batch.groupBy(FILE_NAME)
            .agg(F.min(DELIVERED_AT).alias("_first_at"))
            .join(known, FILE_NAME, "left")
            .select(FILE_NAME, F.coalesce("_known_at", "_first_at").alias("_first_at"))
        )
        self.landed.write(new.join(first, FILE_NAME).withColumn("first", F.col(DELIVERED_AT) == F.col("_first_at")), batch_id)

        landed = self.landed.read_batch(spark, batch_id)
        self.taken.write(typed_invoices(landed.where("first"), keep=DELIVERY_FIELDS), batch_id)
        compared = self._compared(landed.where(~F.col("first")), self.landed.read(spark, before=batch_id + 1).where("first"))
        self.review.write(compared.where(F.col(OUTCOME) != "same"), batch_id)
        self.unchanged.write(compared.where(F.col(OUTCOME) == "same"), batch_id)

    @staticmethod
    def _compared(later: DataFrame, taken: DataFrame) -> DataFrame:
        """Lines of later deliveries, typed, with how each differs from the taken line of the same number."""
        text = F.struct(*INVOICE_FIELDS)
        held = taken.select(FILE_NAME, LINE_NO, text.alias("_held"))
        outcome = F.when(F.col("_held").isNull(), "added").when(text == F.col("_held"), "same").otherwise("changed")
        found = later.join(held, [FILE_NAME, LINE_NO], "left").withColumn(OUTCOME, outcome)
        return typed_invoices(found, keep=(*DELIVERY_FIELDS, OUTCOME))

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Take all files that have landed, then stop."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return writer.trigger(availableNow=True).start()

    def lines(self, spark: SparkSession) -> DataFrame:
        """Every distinct landed line, typed, with its outcome."""
        taken = self.taken.read(spark).withColumn(OUTCOME, F.lit("taken"))
        found = taken.unionByName(self.review.read(spark)).unionByName(self.unchanged.read(spark))
        return found.select(FILE_NAME, DELIVERED_AT, LINE_NO, OUTCOME, *INVOICE_FIELDS)
