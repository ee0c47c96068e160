"""Message brokers, and the mapping between their messages and the service's records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, struct

from fleetledger.functions.times import from_instant
from fleetledger.sources.exports import PARTITION
from fleetledger.sources.outputs import RECORD_BUILDERS, RENTED_CARS, USER_EXCEPTIONS

CONNECTOR = "kafka"
# Schema of a partitioned ledger's outputs when they are written to directories instead of topics.
TOPIC_RECORD_SCHEMA = "cause string, seq long, partition_no int, car_key string, decision long, payload string"


class Broker(Protocol):
    """Interface for a message broker whose messages follow the schema of Spark's Kafka connector."""

    spark: SparkSession

    def subscribe(self, topic: str) -> DataFrame:
        """Stream ``key``, ``value``, ``partition``, ``offset`` and ``timestamp`` from the earliest offset."""

    def send(self, topic: str, messages: DataFrame) -> None:
        """Append rows of ``key``, ``value`` and ``headers``, preserving order within each Spark partition."""

    def create_topics(self, topics: Sequence[str]) -> None:
        """Create the given topics if they do not exist."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by an Apache Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``messages_per_batch`` limits how much backlog a micro-batch reads from each topic. It does not affect
    decisions, because the service keeps the topics synchronized. Missing output topics are created with
    ``new_partitions`` partitions and a replication factor of ``new_replicas``.
    """

    spark: SparkSession
    servers: str
    client_settings: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = 5_000_000
    new_partitions: int = 1
    new_replicas: int = 1

    def subscribe(self, topic: str) -> DataFrame:
        """Stream the topic's committed messages from the earliest offset."""
        options = self._options({"isolation.level": "read_committed"})
        reader = self.spark.readStream.format(CONNECTOR).options(**options)
        return reader.load(
            subscribe=topic,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.messages_per_batch,
        )

    def send(self, topic: str, messages: DataFrame) -> None:
        """Append the messages and wait for all in-sync replicas to acknowledge them."""
        options = self._options({"acks": "all", "enable.idempotence": "true"})
        messages.write.format(CONNECTOR).options(**options).save(
            mode="append", topic=topic
        )

    def create_topics(self, topics: Sequence[str]) -> None:
        """Create the missing topics, assigning their replicas to brokers round-robin."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in {
            "bootstrap.servers": self.servers,
            **self.client_settings,
        }.items():
            properties.setProperty(name, value)
        admin_package = jvm.org.apache.kafka.clients.admin
        admin_client = admin_package.AdminClient.create(properties)
        try:
            missing_topics = set(topics) - set(admin_client.listTopics().names().get())
            node_ids = [
                node.id()
                for node in admin_client.describeCluster().nodes().get().toArray()
            ]
            replica_assignments = {
                partition: [
                    node_ids[(partition + replica) % len(node_ids)]
                    for replica in range(self.new_replicas)
                ]
                for partition in range(self.new_partitions)
            }
            admin_client.createTopics(
                [
                    admin_package.NewTopic(topic, replica_assignments)
                    for topic in missing_topics
                ]
            ).all().get()
        finally:
            admin_client.close()

    def _options(self, settings: Mapping[str, str]) -> dict[str, str]:
        merged = {"bootstrap.servers": self.servers, **settings, **self.client_settings}
        return {f"kafka.{name}": value for name, value in merged.items()}


def topic_records(messages: DataFrame) -> DataFrame:
    """Convert broker messages to log records, mapping the offset to ``seq`` and the partition to ``partition_no``."""
    return messages.select(
        col("offset").alias("seq"),
        col("key").cast("string").alias("car_key"),
        col("value").cast("string").alias("payload"),
        from_instant(col("timestamp")).alias("logged_at"),
        col("partition").alias(PARTITION),
    )


class TopicSink:
    """A sink that publishes both outputs to topics, creating the topics if they do not exist.

    Delivery is at-least-once: Spark cannot write to a broker transactionally, so a crash can cause a batch to be
    resent. The ``decision`` header is unique per decision and stable across retries, so consumers can deduplicate on it.
    """

    def __init__(
        self,
        broker: Broker,
        rented_cars: str,
        user_exceptions: str,
        turns_per_send: int = 250_000,
    ) -> None:
        self._broker = broker
        self._turns_per_send = turns_per_send
        self._topics = {RENTED_CARS: rented_cars, USER_EXCEPTIONS: user_exceptions}
        broker.create_topics(list(self._topics.values()))

    def publish(self, decisions: DataFrame, batch_id: str) -> None:
        """Publish a batch of a partitioned ledger's decisions, preserving per-car order.

        Ordering requires a single producer per car, so a hot key's decisions are sent in successive bounded chunks.
        """
        decision_id = concat_ws(":", "cause", PARTITION, "seq").cast("binary")
        headers = array(
            struct(lit("decision").alias("key"), decision_id.alias("value"))
        ).alias("headers")
        key, value = (col(name).cast("binary") for name in ("car_key", "payload"))
        for chunk_offset in range(
            0, decisions.agg(F.max("turn")).first()[0] or 0, self._turns_per_send
        ):
            chunk = decisions.where(
                col("turn").between(
                    chunk_offset + 1, chunk_offset + self._turns_per_send
                )
            )
            for destination, topic in self._topics.items():
                ordered = (
                    RECORD_BUILDERS[destination](chunk)
                    .repartition(PARTITION, "car_key")
                    .sortWithinPartitions("turn")
                )
                self._broker.send(
                    topic,
                    ordered.select(key.alias("key"), value.alias("value"), headers),
                )
