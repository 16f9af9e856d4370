"""Result sinks: a replaced dataset, a message topic and a keyed invoice table.

* ``DatasetSink`` stores a result as files, replacing the previous one.
* ``MessageTopic`` sends one message per row, ``key`` and ``value`` strings,
  through any DataFrame writer: Kafka by default, or an append-only file
  dataset where no broker is reachable.  Messages carry ``batch`` and ``run``
  headers so a consumer can tell publishes apart.
* ``CassandraTable`` upserts rows by key through the Cassandra connector;
  ``SnapshotTable`` gives the same upsert semantics on files: a base snapshot
  plus per-upsert deltas, merged by key when read.

Every sink raises if its write fails.  Writes run on the executors; nothing
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from apflow.functions.records import message_key, record_text
from apflow.operators.keyed import merge_keyed
from apflow.schema import INVOICE_SCHEMA, KEY_FIELD


@dataclass(frozen=True)
class DatasetSink:
    """A dataset at ``path``, replaced on every write."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame) -> None:
        df.write.mode("overwrite").format(self.format).options(**self.options).save(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load(self.path)


def invoice_messages(rows: DataFrame, batch: int, run_id: str) -> DataFrame:
    """Message rows for invoices: fresh UUID key, record text value, batch and run headers."""
    headers = F.array(
        F.struct(F.lit("batch").alias("key"), F.lit(str(batch)).cast("binary").alias("value")),
        F.struct(F.lit("run").alias("key"), F.lit(run_id).cast("binary").alias("value")),
    )
    return rows.select(message_key().alias("key"), record_text().alias("value"), headers.alias("headers"))


@dataclass(frozen=True)
class MessageTopic:
    """A message topic written through a DataFrame writer.

    ``format="kafka"`` needs the Spark Kafka connector and
    ``options={"kafka.bootstrap.servers": ...}``; other formats keep the
    messages in files at ``path``.
    """

    topic: str
    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Send the messages; a streaming batch also gives its id.

        A file-backed topic then replaces what an interrupted attempt at the
        same batch left.  Kafka may hold such messages twice, under equal keys.
        """
        writer = messages.write.format(self.format).options(**self.options)
        if self.format == "kafka":
            writer.option("topic", self.topic).save()
        else:
            if not self.path:
                raise ValueError("a file-backed topic needs a path")
            if batch_id is None:
                writer.mode("append").save(self.path)
            else:
                writer.mode("overwrite").save(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages on the topic: ``key``, ``value`` and, where sent, ``headers``."""
        if self.format == "kafka":
            reader = spark.read.format("kafka").options(**self.options).option("includeHeaders", "true")
            found = reader.option("subscribe", self.topic).option("startingOffsets", "earliest").load()
            return found.select(F.col("key").cast("string"), F.col("value").cast("string"), "headers")
        if not self.path:
            raise ValueError("a file-backed topic needs a path")
        return spark.read.format(self.format).options(**self.options).load(self.path)


def header_value(name: str):
    """The text of a message header, NULL when absent."""
    return F.element_at(F.filter(F.col("headers"), lambda h: h["key"] == name), 1)["value"].cast("string")


class KeyedTable(Protocol):
    """A table holding one row per key, where a write replaces rows by key."""

    def upsert(self, spark: SparkSession, rows: DataFrame) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...

    def clear(self, spark: SparkSession) -> None: ...


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table; appending rows upserts them by primary key."""

    keyspace: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "org.apache.spark.sql.cassandra"

    def upsert(self, spark: SparkSession, rows: DataFrame) -> None:
        rows.write.format(self.format).options(keyspace=self.keyspace, table=self.table, **self.options).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(keyspace=self.keyspace, table=self.table, **self.options).load()

    def clear(self, spark: SparkSession) -> None:
        """Delete every row."""
        rows = spark.createDataFrame([], INVOICE_SCHEMA)
        options = {"keyspace": self.keyspace, "table": self.table, "confirm.truncate": "true", **self.options}
        rows.write.format(self.format).options(**options).mode("overwrite").save()


_VERSION_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("kind", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)
BASE = "base"
DELTA = "delta"
VERSION = "version"
DELETED = "_deleted"


@dataclass(frozen=True)
class SnapshotTable:
    """A keyed table on files: a base snapshot plus upsert deltas, merged when read.

    ``replace`` writes a new base version holding the whole table; ``upsert``
    writes only the given rows (one per key) as a new delta version, so its
    cost grows with the rows written, not with the table; keys to delete go
    into the same version, marked as such.  A version counts
    once its number is appended to the version log; a write stopped before
    that is ignored and the retry overwrites it.  Reading reduces the deltas
    since the last base to their latest row per key and merges those into the
    base, which is never grouped.  ``compact`` folds the deltas into a new base.
    """

    root: str
    key: str = KEY_FIELD
    schema: StructType = INVOICE_SCHEMA

    def _log_path(self) -> str:
        return f"{self.root}/versions"

    def _versions_path(self) -> str:
        return f"{self.root}/snapshots"

    def _snapshot_path(self, version: int) -> str:
        return f"{self._versions_path()}/{VERSION}={version}"

    def _log(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Committed (version, kind) pairs; one row per commit, so small."""
        try:
            log = spark.read.schema(_VERSION_LOG_SCHEMA).parquet(self._log_path())
            return sorted((int(r.version), r.kind) for r in log.select(VERSION, "kind").collect())
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise

    def current_version(self, spark: SparkSession) -> int:
        log = self._log(spark)
        return log[-1][0] if log else 0

    def read(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        bases = [v for v, kind in log if kind == BASE]
        base = bases[-1] if bases else 0
        live = [v for v, _ in log if v >= base]
        if not live:
            return spark.createDataFrame([], self.schema)
        marks = [StructField(DELETED, BooleanType(), True), StructField(VERSION, LongType(), False)]
        versions = spark.read.schema(StructType([*self.schema.fields, *marks])).parquet(self._versions_path())
        versions = versions.where(F.col(VERSION).isin(live))
        stored = versions.where(F.col(VERSION) == base).select(*self.schema.fieldNames(), DELETED)
        if live == [base]:
            return stored.drop(DELETED)
        others = [c for c in stored.columns if c != self.key]
        latest = versions.where(F.col(VERSION) > base).groupBy(self.key).agg(
            F.max(F.struct(F.col(VERSION), F.struct(*[F.col(c) for c in others]).alias("row"))).alias("_m")
        )
        updates = latest.select(self.key, *[F.col(f"_m.row.{c}").alias(c) for c in others])
        return merge_keyed(stored, updates, self.key).where(F.col(DELETED).isNull()).drop(DELETED)

    def _commit(self, spark: SparkSession, rows: DataFrame, kind: str) -> None:
        version = self.current_version(spark) + 1
        columns = [c for c in rows.columns if c in (*self.schema.fieldNames(), DELETED)]
        rows.select(*columns).write.mode("overwrite").parquet(self._snapshot_path(version))
        spark.createDataFrame([(version, kind)], "version long, kind string").select(
            VERSION, "kind", F.current_timestamp().alias("committed_at")
        ).write.mode("append").parquet(self._log_path())

    def upsert(self, spark: SparkSession, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Replace rows by key with ``rows``, which must hold one row per non-NULL key.

        The keys in ``deleted``, none of them in ``rows``, leave the table in the same version.
        """
        if deleted is not None:
            marked = deleted.select(self.key, F.lit(True).alias(DELETED))
            rows = rows.select(*self.schema.fieldNames()).unionByName(marked, allowMissingColumns=True)
        self._commit(spark, rows.where(F.col(self.key).isNotNull()), DELTA)

    def replace(self, spark: SparkSession, rows: DataFrame) -> None:
        """Make ``rows`` (one per key) the whole table."""
        self._commit(spark, rows, BASE)

    def compact(self, spark: SparkSession) -> None:
        """Fold the deltas into a new base version."""
        self.replace(spark, self.read(spark))

    def clear(self, spark: SparkSession) -> None:
        """Start over with an empty table."""
        self.replace(spark, spark.createDataFrame([], self.schema))
