"""Tests that incremental loads, restarts, strict runs and state restores match a single uninterrupted run."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from fleetledger.functions.times import utc_now
from fleetledger.plans import service_runs
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.plans.service_runs import run_load
from fleetledger.sources.exports import BACKUP_SCHEMA, read_log
from fleetledger.sources.outputs import RENTED_CARS, FileOutputs
from fleetledger.sources.tables import load_table
from fleetledger.sources.validation import BadRecordError
from fleetledger.specs import spec_sql
from tests import one_by_one
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows
from tests.samples import (
    CANCEL,
    LISTING,
    Record,
    at,
    write_inbox_file,
    create_log_df,
    request_json,
    write_tables,
)


class PartiallyFailingOutputs(FileOutputs):
    def write(self, destination, *args):
        if destination != RENTED_CARS:
            raise OSError("the second output is down")
        super().write(destination, *args)


def create_feeds(spark, requests, catalog=()):
    return Feeds(create_log_df(spark, requests), create_log_df(spark, catalog))


@pytest.fixture(scope="module")
def expected(awkward):
    return one_by_one.decide(awkward["car_requests"], awkward["car_catalog"])


def test_incremental_loads_match_single_run(spark, awkward_dir, expected, tmp_path):
    ledger = Ledger(spark, str(tmp_path), clock=REPLAY_CLOCK, strict=False)
    feeds = Feeds.read(spark, awkward_dir)
    for end_seq in (200, 500, 500, None):
        run_load(ledger, feeds, end_seq)

    assert ledger.journal.table.numbers() == [0, 1, 2]
    assert_same_rows(ledger.decisions(), expected)
    assert_matches_sql(
        ledger.quarantine.table.read(), spec_sql("quarantine_records"), awkward_dir
    )
    cars = {row.car_key: row for row in ledger.cars.read().collect()}
    assert +Counter({key: car.decisions for key, car in cars.items()}) == Counter(
        row.car_key for row in expected
    )
    for state in sql_rows(spec_sql("car_state"), awkward_dir):
        assert all(
            cars[state["car_key"]][name] == value
            for name, value in state.items()
            if name != "seq"
        )
    listed_keys = {
        row["car_key"] for row in sql_rows(spec_sql("catalog_table"), awkward_dir)
    }
    assert {
        row.car_key for row in service_runs.known_cars(ledger).where("listed").collect()
    } == listed_keys
    available_keys = {
        row["car_key"] for row in sql_rows(spec_sql("free_cars_now"), awkward_dir)
    }
    assert {
        row.car_key
        for row in service_runs.bookable_cars(ledger).where("bookable").collect()
    } == available_keys


def test_late_exported_record_is_processed(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "state"), clock=REPLAY_CLOCK)
    on_time, late = (
        Record(seq, "car", request_json(user, "RESERVE", at(seq)))
        for seq, user in [(9, "ana"), (5, "bo")]
    )
    write_inbox_file(tmp_path / "catalog", [Record(0, "car", LISTING)])
    for export in ([on_time], [late, on_time]):
        write_inbox_file(tmp_path / "requests", export)
        # Backdate the files, since a file moved into place keeps its original modification time.
        for file in (tmp_path / "requests").iterdir():
            os.utime(file, (1e9, 1e9))
        run_load(
            ledger,
            Feeds(
                *(
                    read_log(spark, str(tmp_path / name))
                    for name in ("requests", "catalog")
                )
            ),
        )
    assert_same_rows(
        ledger.decisions().select("seq", "outcome"),
        [(9, "RESERVED"), (5, "HELD_BY_OTHER")],
    )


def test_crash_between_sink_writes_causes_no_loss_or_duplicates(
    spark, awkward_dir, expected, tmp_path
):
    base_dir = str(tmp_path)
    feeds = Feeds.read(spark, awkward_dir)
    sink = FileOutputs.under(spark, base_dir)
    ledger = Ledger(spark, base_dir, sink, REPLAY_CLOCK, strict=False)
    run_load(ledger, feeds, below=200)
    cars_before = ledger.cars.read().collect()
    published_before = sink.read().collect()

    with pytest.raises(OSError, match="down"):
        run_load(
            Ledger(
                spark,
                base_dir,
                PartiallyFailingOutputs.under(spark, base_dir),
                REPLAY_CLOCK,
                strict=False,
            ),
            feeds,
            500,
        )
    assert_same_rows(ledger.cars.read(), cars_before)
    assert_same_rows(sink.read(), published_before)
    with pytest.raises(ValueError, match="interrupted"):
        ledger.backup()

    ledger.apply(feeds.checked())
    assert_same_rows(sink.read(), [decision.published() for decision in expected])
    assert_matches_sql(
        ledger.quarantine.table.read(), spec_sql("quarantine_records"), awkward_dir
    )


def test_strict_run_fails_on_same_record_until_quarantined(spark, tmp_path):
    # The truncated payload is synthetic.
    requests = [
        Record(1, None, "{"),
        Record(2, "car", None),
        Record(3, "car", request_json("ana", "RESERVE", at(0))),
        Record(4, "car", '{"userName":'),
        Record(5, "car", request_json("ana", CANCEL, at(5))),
    ]
    feeds = create_feeds(
        spark, requests, [Record(0, "car", LISTING), Record(4, "car", LISTING)]
    )
    sink = FileOutputs.under(spark, str(tmp_path))
    rows_before_failure = [("request", 3), ("catalog", 4)]
    for _ in range(2):
        with pytest.raises(BadRecordError, match="feed request at seq 4: bad_json"):
            Ledger(spark, str(tmp_path), sink).apply(feeds.checked())
        assert_same_rows(sink.read().select("cause", "seq"), rows_before_failure)

    for strict in (False, True):
        Ledger(spark, str(tmp_path), sink, strict=strict).apply(feeds.checked())
        assert_same_rows(
            sink.read().select("cause", "seq"), [*rows_before_failure, ("request", 5)]
        )


def test_car_keeps_initial_timestamp_and_late_record_is_processed(spark, tmp_path):
    started_at = utc_now()
    initial_feeds = create_feeds(
        spark,
        [Record(9, "car", request_json("bo", CANCEL, at(0)))],
        [Record(0, "car", LISTING)],
    )
    Ledger(spark, str(tmp_path)).apply(initial_feeds.checked())
    ledger = Ledger(spark, str(tmp_path), clock=datetime(1999, 1, 1))
    ledger.apply(
        create_feeds(
            spark, [Record(5, "car", request_json("bo", CANCEL, at(1)))]
        ).checked()
    )

    timestamps = [row.date_time for row in ledger.decisions().collect()]
    assert (
        len(timestamps) == 2
        and started_at <= timestamps[0] == timestamps[1] <= utc_now()
    )
    assert ledger.progress() == {"catalog": 0, "request": 9}
    with pytest.raises(ValueError, match="already decided"):
        ledger.restore(ledger.backup())


@pytest.mark.parametrize("slicing", [[], ["small_slices"]], ids=["whole", "sliced"])
def test_restored_ledgers_resume_from_saved_state(
    spark, awkward, awkward_dir, tmp_path, request, slicing
):
    for fixture in slicing:
        request.getfixturevalue(fixture)
    restored_rows = sql_rows(spec_sql("restore_saved_state"), awkward_dir)
    expected = one_by_one.decide(
        awkward["car_requests"], awkward["car_catalog"], restored_rows
    )
    early_tables = {
        name: [record for record in awkward[name] if record.seq < 400]
        for name in ("car_requests", "car_catalog")
    }
    early_dir = write_tables(
        tmp_path, **early_tables, saved_state=awkward["saved_state"]
    )
    first_decisions_df = service_runs.resume_from_saved_state(
        spark, early_dir, str(tmp_path / "first")
    )

    second_ledger = Ledger(
        spark, str(tmp_path / "second"), clock=REPLAY_CLOCK, strict=False
    )
    second_ledger.restore(load_table(spark, str(tmp_path / "first" / "saved_state")))
    run_load(second_ledger, Feeds.read(spark, awkward_dir).where(col("seq") >= 400))
    assert_same_rows(first_decisions_df.union(second_ledger.decisions()), expected)


def test_new_ledger_appends_to_existing_outputs(spark, tmp_path):
    sink = FileOutputs.under(spark, str(tmp_path))
    for seq, name in enumerate(["old", "new"], start=1):
        feeds = create_feeds(
            spark,
            [Record(seq, name, request_json("ana", "RESERVE", at(0)))],
            [Record(0, name, LISTING)],
        )
        Ledger(spark, str(tmp_path / name), sink).apply(feeds.checked())
    assert_same_rows(sink.read().select("seq", "car_key"), [(1, "old"), (2, "new")])


def test_restored_request_keeps_pre_epoch_timestamp(spark, tmp_path):
    stored_request, later_request = (
        request_json("ana", action, datetime(1969, 12, day))
        for action, day in [(CANCEL, 30), ("RESERVE", 31)]
    )
    backup_df = spark.createDataFrame(
        [(1, "catalog", "car", "{}"), (2, "last_request", "car", stored_request)],
        BACKUP_SCHEMA,
    )
    ledger = Ledger(spark, str(tmp_path))
    ledger.restore(backup_df)
    ledger.apply(create_feeds(spark, [Record(1, "car", later_request)]).checked())
    ledger.restore(backup_df)
    assert_same_rows(
        ledger.cars.read().select("renter_name", "date_time"),
        [("ana", datetime(1969, 12, 31))],
    )


def test_backfill_processes_all_records_when_none_are_live(
    spark, awkward_dir, expected, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), clock=REPLAY_CLOCK, strict=False)
    cutover = service_runs.backfill(
        ledger, Feeds.read(spark, awkward_dir), live_from=datetime(2100, 1, 1)
    )
    assert cutover is None
    assert_same_rows(
        service_runs.decisions_by_phase(ledger, cutover),
        [(*row, "backfill") for row in expected],
    )
