"""Test the reservation rule against individual scenarios in batch and streaming modes."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.sources.outputs import rented_car_records, user_exception_records
from fleetledger.streaming.service import FolderService
from tests import one_by_one
from tests.comparison import assert_same_rows
from tests.samples import (
    CANCEL,
    LISTING,
    Record,
    at,
    compact_json,
    write_inbox_file,
    create_log_df,
    request_json,
)

LIST = ("catalog", LISTING)
DELETE = ("catalog", None)


def reserve(user, minute, model="Roadster"):
    return "request", request_json(user, "RESERVE", at(minute), model)


def cancel(user, minute, action=CANCEL):
    return "request", request_json(user, action, at(minute))


# Each scenario pairs one car's input records with the expected (outcome, renter, time) of each decision.
RESERVED_STATE = ("RESERVED", "ana", at(0))
NEVER_RESERVED_STATE = ("NOT_RESERVED", None, REPLAY_CLOCK)
SCENARIOS = {
    "reserve": ([LIST, reserve("ana", 0)], [RESERVED_STATE]),
    "give back": (
        [LIST, reserve("ana", 0), cancel("ana", 5)],
        [RESERVED_STATE, ("CANCELLED", None, at(5))],
    ),
    "reserve twice": (
        [LIST, reserve("ana", 0), reserve("ana", 5)],
        [RESERVED_STATE, ("ALREADY_YOURS", "ana", at(0))],
    ),
    "reserve a held car": (
        [LIST, reserve("ana", 0), reserve("bo", 5)],
        [RESERVED_STATE, ("HELD_BY_OTHER", "ana", at(0))],
    ),
    "cancel for another": (
        [LIST, reserve("ana", 0), cancel("bo", 5)],
        [RESERVED_STATE, ("CANCEL_BY_OTHER", "ana", at(0))],
    ),
    "cancel a free car": ([LIST, cancel("bo", 5)], [NEVER_RESERVED_STATE]),
    "an unknown car is silent": ([reserve("ana", 0)], []),
    "only the merged request waits": (
        [reserve("ana", 0), reserve("bo", 5), LIST],
        [("RESERVED", "bo", at(5))],
    ),
    "a listing decides again": (
        [LIST, reserve("ana", 0), LIST],
        [RESERVED_STATE, ("ALREADY_YOURS", "ana", at(0))],
    ),
    "a late cancel reserves": (
        [LIST, reserve("ana", 0), cancel("ana", -5)],
        [RESERVED_STATE, ("ALREADY_YOURS", "ana", at(0))],
    ),
    "a tie keeps the action": (
        [LIST, reserve("ana", 0), cancel("ana", 0)],
        [RESERVED_STATE, ("ALREADY_YOURS", "ana", at(0))],
    ),
    "a late reserve cancels": (
        [LIST, reserve("ana", 0), cancel("bo", 10), reserve("ana", 5)],
        [
            RESERVED_STATE,
            ("CANCEL_BY_OTHER", "ana", at(0)),
            ("CANCELLED", None, at(10)),
        ],
    ),
    "a rental outlives a delete": (
        [LIST, reserve("ana", 0), DELETE, reserve("bo", 5), LIST],
        [RESERVED_STATE, ("HELD_BY_OTHER", "ana", at(0))],
    ),
    "any other action cancels": (
        [LIST, reserve("ana", 0), cancel("ana", 5, action="reserve")],
        [RESERVED_STATE, ("CANCELLED", None, at(5))],
    ),
    "nameless users are one user": (
        [LIST, reserve(None, 0), cancel("", 1), cancel("?", 2), cancel(None, 5)],
        [
            ("RESERVED", None, at(0)),
            *[("CANCEL_BY_OTHER", None, at(0))] * 2,
            ("CANCELLED", None, at(5)),
        ],
    ),
    "the epoch is never fresh": (
        [LIST, ("request", request_json("ana", "RESERVE", datetime(1970, 1, 1)))],
        [NEVER_RESERVED_STATE],
    ),
    "rejections leave no trace": (
        [LIST, cancel("bo", -2), cancel("bo", -1), reserve("ana", 0)],
        [NEVER_RESERVED_STATE, NEVER_RESERVED_STATE, RESERVED_STATE],
    ),
    "a rejection keeps the accepted time": (
        [LIST, reserve("ana", 0), cancel("ana", 5), cancel("ana", 10)],
        [RESERVED_STATE, ("CANCELLED", None, at(5)), ("NOT_RESERVED", None, at(5))],
    ),
    "catalog claims are ignored": (
        [
            ("catalog", compact_json(isReserved=True, renterName="bo")),
            reserve("ana", 0),
        ],
        [RESERVED_STATE],
    ),
    "the model is not checked": (
        [LIST, reserve("ana", 0, model="Van")],
        [RESERVED_STATE],
    ),
}


def build_scenario_records(feed, steps=range(20), stories=None):
    stories = stories or {name: events for name, (events, _) in SCENARIOS.items()}
    return [
        Record(100 * step + i, name, events[step][1])
        for i, (name, events) in enumerate(stories.items())
        for step in steps
        if step < len(events) and events[step][0] == feed
    ]


@pytest.fixture(scope="module")
def decisions(spark):
    feeds = Feeds(
        create_log_df(spark, build_scenario_records("request")),
        create_log_df(spark, build_scenario_records("catalog")),
    )
    decisions_df = feeds.decisions()
    return spark.createDataFrame(decisions_df.toArrow(), decisions_df.schema)


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_decisions(decisions, name):
    actual_df = (
        decisions.where(decisions.car_key == name)
        .orderBy("seq")
        .select("outcome", "renter_name", "date_time")
    )
    assert actual_df.collect() == SCENARIOS[name][1]


def test_published_payloads(decisions):
    records_df = rented_car_records(decisions).union(user_exception_records(decisions))
    latest_payloads = {
        row.car_key: row.payload for row in records_df.orderBy("seq").collect()
    }
    assert [latest_payloads[name] for name in list(SCENARIOS)[:6]] == [
        '{"carModel":"Roadster","renterName":"ana","isReserved":true,"dateTime":"2024-03-10T01:30:00"}',
        '{"carModel":"Roadster","renterName":null,"isReserved":false,"dateTime":"2024-03-10T01:35:00"}',
        r'{"message":"User \"ana\" already reserved this car \"Roadster\"","dateTime":"2024-03-10T01:30:00"}',
        r'{"message":"User \"bo\" tried to reserve car \"Roadster\" already reserved by another user \"ana\"",'
        '"dateTime":"2024-03-10T01:30:00"}',
        r'{"message":"User \"bo\" tried to cancel car \"Roadster\" reservation already reserved by another user '
        r'\"ana\"","dateTime":"2024-03-10T01:30:00"}',
        r'{"message":"User \"bo\" tried to cancel reservation of not reserved car \"Roadster\"",'
        '"dateTime":"2030-01-01T00:00:00"}',
    ]


def test_streaming_one_record_per_car_per_micro_batch_matches_batch(
    spark, decisions, tmp_path
):
    folders = [
        str(tmp_path / name)
        for name in ("request", "catalog", "rented", "rejected", "state")
    ]
    service = FolderService(*folders, clock=REPLAY_CLOCK)
    for step in range(5):
        for feed in ("request", "catalog"):
            write_inbox_file(tmp_path / feed, build_scenario_records(feed, [step]))
        service.start(spark).awaitTermination()
    service.finish(spark)
    expected = [one_by_one.Decision(*row).published() for row in decisions.collect()]
    assert_same_rows(service.outputs(spark).read(), expected)


def test_edge_case_feeds_match_reference_implementation(spark, awkward, awkward_dir):
    expected = one_by_one.decide(awkward["car_requests"], awkward["car_catalog"])
    assert_same_rows(Feeds.read(spark, awkward_dir).decisions(), expected)


users = st.sampled_from(["ana", "bo", None])
minutes = st.integers(0, 30)
any_record = (
    st.sampled_from([LIST, DELETE])
    | st.builds(reserve, users, minutes)
    | st.builds(cancel, users, minutes)
)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.lists(any_record, max_size=20), min_size=20, max_size=20))
def test_generated_scenarios_match_reference_implementation(spark, histories):
    scenarios = {f"car {i}": events for i, events in enumerate(histories)}
    logs = [
        build_scenario_records(feed, stories=scenarios)[::-1]
        for feed in ("request", "catalog")
    ]
    assert_same_rows(
        Feeds(*(create_log_df(spark, log) for log in logs)).decisions(),
        one_by_one.decide(*logs),
    )
