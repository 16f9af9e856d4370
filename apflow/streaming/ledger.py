"""Per-batch outputs of a streaming query, written so a replayed batch is harmless.

Spark runs a ``foreachBatch`` function at least once per micro-batch: after a
stop, the last batch that did not commit is run again with the same id and
the same input.  Each output of batch ``n`` therefore goes to its own
partition ``batch_id=n`` and replaces it, so a replay overwrites what the
interrupted attempt left, and the union of all partitions holds every batch
exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class BatchLedger:
    """A dataset under ``root`` partitioned by micro-batch id."""

    root: str
    schema: StructType

    def _full_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(BATCH_ID, LongType(), False)])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the partition of ``batch_id`` with ``df``."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/{BATCH_ID}={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All written batches (or those before ``before``), without the batch id."""
        try:
            df = spark.read.schema(self._full_schema()).parquet(self.root)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            return spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.where(F.col(BATCH_ID) < before)
        return df.select(*self.schema.fieldNames())

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows written for one batch."""
        return spark.read.schema(self.schema).parquet(f"{self.root}/{BATCH_ID}={batch_id}")
