"""The options that the message topic and the keyed table hand to their connectors.

No broker or database is reachable here, so a recorder stands in for Spark's writers and readers.
"""

from __future__ import annotations

from apflow.sources.sinks import CassandraTable, MessageTopic


class Recorder:
    """Takes any chain of calls and notes the settings that it makes."""

    def __init__(self) -> None:
        self.noted: dict[str, str] = {}
        self.write = self.read = self

    def format(self, name: str) -> Recorder:
        return self._note(format=name)

    def mode(self, name: str) -> Recorder:
        return self._note(mode=name)

    def option(self, key: str, value: str) -> Recorder:
        return self._note(**{key: value})

    def options(self, **options: str) -> Recorder:
        return self._note(**options)

    def _note(self, **settings: str) -> Recorder:
        self.noted |= settings
        return self

    def save(self) -> None:
        self.noted["done"] = "saved"

    def load(self) -> Recorder:
        return self._note(done="loaded")

    def select(self, *columns) -> Recorder:
        return self

    def createDataFrame(self, rows, schema) -> Recorder:
        assert rows == []
        return self


def test_topic_options(spark):
    topic = MessageTopic("invoices", options={"kafka.bootstrap.servers": "broker:9092"})
    sent, read = Recorder(), Recorder()
    topic.send(sent)
    topic.read(read)
    assert sent.noted == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "invoices", "done": "saved"}
    assert read.noted == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "invoices", "startingOffsets": "earliest",
        "includeHeaders": "true", "done": "loaded",
    }


def test_table_options():
    table = CassandraTable("ap", "invoices", options={"spark.cassandra.connection.host": "db"})
    common = {"format": "org.apache.spark.sql.cassandra", "keyspace": "ap", "table": "invoices", "spark.cassandra.connection.host": "db"}
    upserted, read, cleared = Recorder(), Recorder(), Recorder()
    table.upsert(None, upserted)
    table.read(read)
    table.clear(cleared)
    assert upserted.noted == {**common, "mode": "append", "done": "saved"}
    assert read.noted == {**common, "done": "loaded"}
    assert cleared.noted == {**common, "mode": "overwrite", "confirm.truncate": "true", "done": "saved"}
