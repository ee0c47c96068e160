"""Tests for the options the Kafka adapter passes to the connector, using a stub Python data source."""

import json

from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from fleetledger.sources.brokers import KafkaBroker, topic_records


def recording_connector(output_dir):
    """Return a stub data source class that records its read and write options to JSON files."""

    class NoOpWriter(DataSourceWriter):
        def write(self, iterator):
            list(iterator)
            return WriterCommitMessage()

    class RecordingDataSource(DataSource):
        @classmethod
        def name(cls):
            return "recorder"

        def schema(self):
            (output_dir / "read.json").write_text(json.dumps(dict(self.options)))
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def writer(self, schema, overwrite):
            (output_dir / "write.json").write_text(json.dumps(dict(self.options)))
            return NoOpWriter()

    return RecordingDataSource


def test_reads_from_earliest_offset_and_writes_durably(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetledger.sources.brokers.CONNECTOR", "recorder")
    spark.dataSource.register(recording_connector(tmp_path))
    # The address is a placeholder; no connection is made.
    broker = KafkaBroker(
        spark,
        "broker.invalid:9092",
        {"security.protocol": "SSL"},
        messages_per_batch=100,
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }

    records_df = topic_records(broker.subscribe("requests"))
    assert records_df.isStreaming and records_df.columns == [
        "seq",
        "car_key",
        "payload",
        "logged_at",
        "partition_no",
    ]
    assert json.loads((tmp_path / "read.json").read_text()) == common_options | {
        "kafka.isolation.level": "read_committed",
        "subscribe": "requests",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "100",
    }

    broker.send(
        "rented",
        spark.range(1).selectExpr("binary('car') AS key", "binary('{}') AS value"),
    )
    assert json.loads((tmp_path / "write.json").read_text()) == common_options | {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "topic": "rented",
    }
