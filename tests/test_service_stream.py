"""Test the streaming service on file and topic sources: restarts, backfill cutover and bad records."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, length

from fleetledger.functions.times import to_instant
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.plans.service_runs import backfill
from fleetledger.sources.brokers import TopicSink
from fleetledger.sources.exports import stream_log
from fleetledger.sources.validation import parse_once
from fleetledger.specs import spec_sql
from fleetledger.streaming.service import BrokerService, FolderService
from tests import one_by_one
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    CANCEL,
    LISTING,
    Record,
    at,
    change_json,
    write_inbox_file,
    delete_last_commit,
    request_json,
)

FEEDS = ("car_requests", "car_catalog")


def create_folder_service(tmp_path, strict=False, **settings):
    folders = (str(tmp_path / name) for name in (*FEEDS, "rented", "rejected", "state"))
    return FolderService(*folders, clock=REPLAY_CLOCK, strict=strict, **settings)


class InMemoryBroker:
    """Fake broker that reads input topics from directories and stores sent messages in memory."""

    def __init__(self, spark, folder, files_per_batch=None):
        self.spark = spark
        self.folder = folder
        self.files_per_batch = files_per_batch
        self.sent = {}
        self.sends = 0

    def subscribe(self, topic):
        return stream_log(
            self.spark, str(self.folder / topic), files_per_batch=self.files_per_batch
        ).select(
            col("car_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
            length("car_key").alias("partition"),
            col("seq").alias("offset"),
            to_instant(col("logged_at")).alias("timestamp"),
        )

    def send(self, topic, messages):
        self.sends += 1
        self.sent[topic] += [
            (row.key.decode(), row.value.decode()) for row in messages.collect()
        ]

    def create_topics(self, topics):
        self.sent = {topic: self.sent.get(topic, []) for topic in topics}


def test_stream_resumes_from_backfill_and_handles_duplicates_and_batch_retries(
    spark, awkward, awkward_dir, tmp_path
):
    service = create_folder_service(tmp_path)
    cutover_seq = backfill(
        service.ledger(spark), Feeds.read(spark, awkward_dir), live_from=at(20_000)
    )
    assert 0 < cutover_seq < 600
    for start_seq, end_seq in [(cutover_seq, 600), (cutover_seq - 50, 2000)]:
        for feed in FEEDS:
            write_inbox_file(
                tmp_path / feed,
                [
                    record
                    for record in awkward[feed]
                    if start_seq <= record.seq < end_seq
                ],
            )
        service.start(spark).awaitTermination()
        delete_last_commit(tmp_path / "state")
    service.finish(spark)

    expected = one_by_one.decide(*(awkward[feed] for feed in FEEDS))
    assert_same_rows(
        service.outputs(spark).read(), [decision.published() for decision in expected]
    )
    assert_matches_sql(
        service.ledger(spark).quarantine.table.read(),
        spec_sql("quarantine_records"),
        awkward_dir,
    )


def test_retried_batch_is_not_reparsed_unless_checkpoint_is_new(
    spark, tmp_path, monkeypatch
):
    parse_calls = []
    monkeypatch.setattr(
        "fleetledger.plans.ledger.parse_once",
        lambda df: parse_calls.append(df) or parse_once(df),
    )
    service = create_folder_service(tmp_path, joint_order=True)
    write_inbox_file(tmp_path / "car_catalog", [Record(0, "car", LISTING)])
    service.start(spark).awaitTermination()
    delete_last_commit(tmp_path / "state")
    service.start(spark).awaitTermination()
    assert len(parse_calls) == 1

    (tmp_path / "state" / "checkpoint").rename(tmp_path / "earlier-checkpoint")
    write_inbox_file(
        tmp_path / "car_requests",
        [Record(1, "car", request_json("ana", "RESERVE", at(0)))],
    )
    service.start(spark).awaitTermination()
    assert [record.seq for record in service.outputs(spark).read().collect()] == [1]


def test_running_service_fails_on_bad_record_by_default(spark, tmp_path):
    service = create_folder_service(tmp_path, strict=True, joint_order=True)
    write_inbox_file(tmp_path / "car_catalog", [Record(0, "car", LISTING)])
    query = service.start(spark, every=timedelta(seconds=1))
    try:
        query.processAllAvailable()
        write_inbox_file(
            tmp_path / "car_requests",
            [
                Record(1, "car", request_json("ana", "RESERVE", at(0))),
                Record(2, "car", "{}"),
            ],
        )
        with pytest.raises(
            StreamingQueryException, match="feed request at seq 2: missing_time"
        ):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert_same_rows(service.outputs(spark).read().select("seq"), [(1,)])


def test_topics_are_merged_by_timestamp_and_published_in_order(spark, tmp_path):
    broker = InMemoryBroker(spark, tmp_path)
    service = BrokerService(
        "requests",
        "catalog",
        "rented",
        "rejected",
        str(tmp_path / "state"),
        REPLAY_CLOCK,
    )
    # Offsets are only unique within a partition and do not define an order across the two topics.
    write_inbox_file(
        tmp_path / "catalog",
        [Record(50, "a", LISTING, at(0)), Record(50, "bb", LISTING, at(9))],
    )
    for car in ("a", "bb"):
        reserve_payload = request_json("ana", "RESERVE", at(1))
        cancel_payload = request_json("ana", CANCEL, at(2))
        write_inbox_file(
            tmp_path / "requests",
            [
                Record(0, car, reserve_payload, at(1)),
                Record(1, car, cancel_payload, at(-5)),
            ],
        )
    service.start(broker).awaitTermination()
    delete_last_commit(tmp_path / "state")
    write_inbox_file(
        tmp_path / "requests",
        [Record(2, "a", request_json("bo", "RESERVE", at(3)), at(3))],
    )
    service.start(broker).awaitTermination()
    service.finish(broker)

    expected_states = [
        change_json("ana", True, at(1)),
        change_json(None, False, at(2)),
        change_json("bo", True, at(3)),
    ]
    assert broker.sent["rented"] == [("a", state) for state in expected_states]
    assert [
        (key, "not reserved" in value) for key, value in broker.sent["rejected"]
    ] == [("bb", True)]
    assert set(service.ledger(broker).progress()) == {
        "catalog:1",
        "catalog:2",
        "request:1",
        "request:2",
    }


def test_batch_size_limit_does_not_change_published_messages(spark, tmp_path):
    actions = enumerate(["RESERVE", CANCEL] * 10, start=1)
    requests = [
        Record(seq, "a", request_json("ana", action, at(seq)), at(seq))
        for seq, action in actions
    ]
    catalog = [Record(0, "a", LISTING, at(0)), Record(18, "a", None, at(18))]
    for topic, files in {
        "requests": [requests[:3], requests[3:9], requests[9:]],
        "catalog": zip(catalog),
    }.items():
        for records in files:
            write_inbox_file(tmp_path / topic, records)
    broker = InMemoryBroker(spark, tmp_path, files_per_batch=1)
    service = BrokerService(
        "requests",
        "catalog",
        "rented",
        "rejected",
        str(tmp_path / "state"),
        REPLAY_CLOCK,
    )
    service.start(broker).awaitTermination()
    service.finish(broker)
    expected = [
        ("a", decision.published()[-1])
        for decision in one_by_one.decide(requests, catalog)
    ]
    assert len(expected) == 17 and broker.sent == {"rented": expected, "rejected": []}

    republish_broker = InMemoryBroker(spark, tmp_path)
    decisions_df = service.ledger(broker).decisions()
    TopicSink(republish_broker, "rented", "rejected", 10).publish(
        decisions_df.withColumn("turn", col("decision")), "batch"
    )
    assert (republish_broker.sent, republish_broker.sends) == (broker.sent, 4)
