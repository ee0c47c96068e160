"""Streaming reservation service: consumes requests and catalog records, emits accepted changes and rejections with reasons."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetledger.plans.feeds import Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.plans.waiting import ReorderBuffer
from fleetledger.sources.brokers import Broker, TopicSink, topic_records
from fleetledger.sources.exports import stream_log
from fleetledger.sources.outputs import FileOutputs
from fleetledger.sources.validation import validate_feeds
from fleetledger.streaming.queries import batch_name, for_each_batch, start_query


def start_service(
    ledger: Ledger,
    requests: DataFrame,
    catalog: DataFrame,
    every: timedelta | None = None,
    joint_order: bool = False,
) -> StreamingQuery:
    """Start a query that applies the raw request and catalog streams to the ledger's current state.

    The ledger's :class:`~fleetledger.plans.waiting.ReorderBuffer` keeps the feeds aligned. Set ``joint_order``
    to skip buffering if delivery is guaranteed to be ordered across both feeds. There is no watermark,
    because late requests must still be answered and a car's state never expires.
    """
    if joint_order:
        validated = validate_feeds(requests, catalog, in_bulk=True)
        writer = for_each_batch(
            validated,
            lambda batch, batch_id: ledger.apply(batch, batch_name(batch, batch_id)),
        )
    else:
        writer = for_each_batch(
            Feeds(requests, catalog).records(),
            lambda batch, _: ReorderBuffer(ledger).admit(batch),
        )
    return start_query(writer, ledger.folder, every)


@dataclass(frozen=True)
class FolderService:
    """File-based service that reads log files from two input folders and writes to two output folders.

    ``state`` is the folder for its ledger and checkpoint. Restarting with the same folders
    resumes it after a clean stop or a crash. For ``joint_order``, see :func:`start_service`.
    """

    requests: str
    catalog: str
    rented_cars: str
    user_exceptions: str
    state: str
    clock: datetime | None = None
    strict: bool = True
    file_format: str = "parquet"
    joint_order: bool = False

    def outputs(self, spark: SparkSession) -> FileOutputs:
        """Return the sink through which the two outputs can be read."""
        return FileOutputs(spark, self.rented_cars, self.user_exceptions)

    def ledger(self, spark: SparkSession) -> Ledger:
        """Return the service's ledger, for reading or for a restore or backfill before startup."""
        return Ledger(spark, self.state, self.outputs(spark), self.clock, self.strict)

    def start(
        self, spark: SparkSession, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the service."""
        requests, catalog = (
            stream_log(spark, input_dir, self.file_format)
            for input_dir in (self.requests, self.catalog)
        )
        return start_service(
            self.ledger(spark), requests, catalog, every, self.joint_order
        )

    def finish(self, spark: SparkSession) -> None:
        """Mark the end of input and process the remaining buffered records. The service must be stopped."""
        ReorderBuffer(self.ledger(spark)).finish()


@dataclass(frozen=True)
class BrokerService:
    """Broker-based service with two input and two output topics. The folder ``state`` holds its ledger and checkpoint.

    The input topics are co-partitioned, and each partition pair has its own car state. A pair is merged
    by message timestamp, preserving each partition's offset order, with catalog records first on ties.
    """

    requests: str
    catalog: str
    rented_cars: str
    user_exceptions: str
    state: str
    clock: datetime | None = None
    strict: bool = True

    def ledger(self, broker: Broker) -> Ledger:
        """Return the service's ledger, creating the output topics if they do not exist."""
        sink = TopicSink(broker, self.rented_cars, self.user_exceptions)
        return Ledger(
            broker.spark, self.state, sink, self.clock, self.strict, partitioned=True
        )

    def start(self, broker: Broker, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the service."""
        requests, catalog = (
            topic_records(broker.subscribe(topic))
            for topic in (self.requests, self.catalog)
        )
        return start_service(self.ledger(broker), requests, catalog, every)

    def finish(self, broker: Broker) -> None:
        """Mark the end of input and process the remaining buffered records. The service must be stopped."""
        ReorderBuffer(self.ledger(broker)).finish()
