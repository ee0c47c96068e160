"""Test the ingestion, full replay and repair jobs and the outputs they write."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from fleetledger.plans import ingest
from fleetledger.plans.feeds import Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.plans.recovery import rebuild_state_from_outputs
from fleetledger.plans.replay import (
    IncompleteOutputError,
    Replay,
    repair_and_replay,
    replay_reservations,
    sink_rented_cars,
)
from fleetledger.sources.outputs import DailyOutputs
from fleetledger.sources.tables import load_table
from fleetledger.sources.validation import BadRecordError, check_requests
from tests import one_by_one
from tests.comparison import assert_same_rows
from tests.samples import (
    CANCEL,
    LISTING,
    Record,
    at,
    create_log_df,
    request_json,
    write_tables,
)


class LossyOutputs(DailyOutputs):
    def publish(self, decisions, batch_id):
        super().publish(decisions.where("seq > 1"), batch_id)


@pytest.fixture
def clean_dir(tmp_path):
    actions = enumerate(["RESERVE", CANCEL, CANCEL], start=1)
    requests = [
        Record(seq, "car", request_json("ana", action, at(seq)))
        for seq, action in actions
    ]
    return write_tables(
        tmp_path, car_requests=requests, car_catalog=[Record(0, "car", LISTING)]
    )


# These malformed payloads are synthetic, written for this test.
@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        ("{bad", "bad_json"),
        ("null", "missing_time"),
        ("{}", "missing_time"),
        ('{"dateTime":"soon"}', "bad_time"),
    ],
)
def test_ingest_fails_on_malformed_payload_by_default(spark, tmp_path, payload, reason):
    records = [
        Record(1, None, payload),
        Record(2, "car", None),
        Record(3, "car", payload),
    ]
    checked_df = check_requests(create_log_df(spark, records))
    with pytest.raises(PySparkException, match=f"feed request at seq 3: {reason}"):
        ingest.ingest_feed(checked_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path / "records"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_requests, "car_requests"),
        (ingest.ingest_catalog, "car_catalog"),
        (ingest.ingest_rented_archive, "rented_archive"),
    ],
)
def test_each_record_is_either_ingested_or_quarantined(
    spark, awkward, awkward_dir, tmp_path, job, table
):
    ingested_df = job(spark, awkward_dir, str(tmp_path)).select("seq")
    quarantined_df = load_table(spark, str(tmp_path / "quarantine")).select("seq")
    assert_same_rows(
        ingested_df.union(quarantined_df), {(record.seq,) for record in awkward[table]}
    )


def test_strict_replay_writes_nothing_on_bad_record(spark, awkward_dir, tmp_path):
    with pytest.raises(BadRecordError):
        Replay(spark, str(tmp_path)).decide(Feeds.read(spark, awkward_dir))
    assert not list(tmp_path.iterdir())


def test_rerunning_replay_overwrites_previous_output(spark, clean_dir, tmp_path):
    first_df, second_df = (
        replay_reservations(spark, clean_dir, str(tmp_path / "out")) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)
    assert_same_rows(
        second_df.select("destination", "records"),
        [("rented_cars", 2), ("user_exceptions", 1)],
    )
    assert list(tmp_path.glob("out/rented_cars/version=1/day=2024-03-10/*.json"))
    for _ in range(2):
        sink_rented_cars(spark, clean_dir, str(tmp_path / "out" / "sink"))
    for name, expected_count in {
        "rented_cars": 2,
        "user_exceptions": 1,
        "sink": 2,
    }.items():
        assert spark.read.json(str(tmp_path / "out" / name)).count() == expected_count


def test_replay_parses_each_payload_once(spark, clean_dir, tmp_path):
    parsed_count = spark.sparkContext.accumulator(0)

    class CountingFeeds(Feeds):
        def checked(self):
            df = super().checked()
            return df.mapInArrow(
                lambda batches: (
                    parsed_count.add(len(batch)) or batch for batch in batches
                ),
                df.schema,
            )

    Replay(spark, str(tmp_path / "out")).decide(CountingFeeds.read(spark, clean_dir))
    assert parsed_count.value == 4


def test_ledger_restores_state_rebuilt_from_outputs(spark, awkward_dir, tmp_path):
    state_df = rebuild_state_from_outputs(spark, awkward_dir, str(tmp_path)).drop(
        "seq", "evidence"
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.restore(load_table(spark, str(tmp_path / "saved_state")))
    assert_same_rows(ledger.cars.read().select(state_df.columns), state_df)
    assert not load_table(spark, str(tmp_path / "quarantine")).isEmpty()


def test_publish_raises_when_sink_drops_a_decision(spark, clean_dir, tmp_path):
    replay = Replay(spark, str(tmp_path / "out"))
    replay.decide(Feeds.read(spark, clean_dir))
    with pytest.raises(IncompleteOutputError):
        replay.publish(LossyOutputs.under(spark, replay.folder))


def test_repair_reprocesses_affected_cars_idempotently(
    spark, awkward, awkward_dir, tmp_path
):
    requests = awkward["car_requests"]
    catalog = awkward["car_catalog"]
    repairable_records = {
        record
        for record in requests
        if record.car_key is not None
        and one_by_one.request_time(record.payload, tidy=True)
        and not one_by_one.request_time(record.payload)
    }
    decisions_before = {row[:2]: row for row in one_by_one.decide(requests, catalog)}
    decisions_after = one_by_one.decide(requests, catalog, tidy_times=True)
    expected_report = []
    for car, repaired_count in Counter(
        record.car_key for record in repairable_records
    ).items():
        car_decisions = [row for row in decisions_after if row.car_key == car]
        outcome_changed = [
            row.outcome != decisions_before[row[:2]].outcome
            for row in car_decisions
            if row[:2] in decisions_before
        ]
        final_state = (
            (car_decisions[-1].renter_name, car_decisions[-1].is_reserved)
            if car_decisions
            else (None, None)
        )
        count_before = sum(row.car_key == car for row in decisions_before.values())
        expected_report.append(
            (
                car,
                repaired_count,
                count_before,
                len(car_decisions),
                sum(outcome_changed),
                *final_state,
            )
        )
    assert any(row[4] for row in expected_report)

    replay = Replay(spark, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            repair_and_replay(spark, awkward_dir, replay.folder), expected_report
        )
        assert_same_rows(replay.decisions.latest(), decisions_after)
        assert replay.decisions.numbers() == [0, 1]
    released_df = replay.quarantine.read([0]).exceptAll(replay.quarantine.latest())
    assert_same_rows(
        released_df.select("seq", "car_key", "payload", "logged_at"), repairable_records
    )
