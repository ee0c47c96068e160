"""Tests for streaming tables and alerts, covering job restarts between input files and micro-batch replay."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fleetledger.sources.exports import stream_log
from fleetledger.specs import spec_sql
from fleetledger.streaming.alerts import OverdueRentals, RejectionBursts, ReleaseNotices
from fleetledger.streaming.live_tables import (
    HourlyDemand,
    LiveCatalog,
    LiveRequests,
    RequestLanding,
    UserHoldings,
)
from fleetledger.streaming.sessions import UserSessions
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows
from tests.samples import (
    Record,
    at,
    change_json,
    write_inbox_file,
    delete_last_commit,
    rejection_json,
    request_json,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one file to each input directory and runs a job on all available data."""

    def run_job(job, *files, crash=False):
        for index, records in enumerate(files):
            write_inbox_file(tmp_path / f"inbox{index}", records)
        streams = [
            stream_log(spark, str(tmp_path / f"inbox{index}"))
            for index in range(len(files))
        ]
        job.start(*streams).awaitTermination()
        if crash:
            delete_last_commit(tmp_path)
        return job.read()

    return run_job


def feed_in_two_batches(feed, job, records):
    feed(job, records[: len(records) // 2], crash=True)
    return feed(job, records[len(records) // 2 - 3 :])


def heartbeat_records(minutes):
    return [Record(10**6 + minutes, "", "{}", at(minutes))]


def test_ingestion_stores_each_record_exactly_once(
    spark, awkward, awkward_dir, tmp_path, feed
):
    job = RequestLanding(spark, str(tmp_path))
    counts_df = feed_in_two_batches(feed, job, awkward["car_requests"])
    assert_matches_sql(
        job.requests.read().drop("day"), spec_sql("ingest_requests"), awkward_dir
    )
    invalid_rows = [
        row
        for row in sql_rows(spec_sql("quarantine_records"), awkward_dir)
        if row["feed"] == "request"
    ]
    assert_same_rows(job.quarantine.read(), [row.values() for row in invalid_rows])
    assert sum(row.records for row in counts_df.collect()) == len(
        set(awkward["car_requests"])
    )
    assert all(
        len(list(partition_dir.glob("*.parquet"))) == 1
        for partition_dir in tmp_path.glob("requests/batch=*/day=*")
    )


def test_live_catalog_handles_out_of_order_records(
    spark, awkward, awkward_dir, tmp_path, feed
):
    job = LiveCatalog(spark, str(tmp_path))
    assert_matches_sql(
        feed_in_two_batches(feed, job, awkward["car_catalog"]),
        spec_sql("catalog_table"),
        awkward_dir,
    )
    invalid_rows = [
        row
        for row in sql_rows(spec_sql("quarantine_records"), awkward_dir)
        if row["feed"] == "catalog"
    ]
    assert_same_rows(
        job.quarantine.table.read(), [row.values() for row in invalid_rows]
    )


def test_live_requests_handles_out_of_order_records(
    spark, awkward, awkward_dir, tmp_path, feed
):
    stored_df = feed_in_two_batches(
        feed, LiveRequests(spark, str(tmp_path)), awkward["car_requests"]
    )
    assert_matches_sql(stored_df.drop("seq"), spec_sql("last_request"), awkward_dir)


def test_late_requests_update_hourly_aggregates(
    spark, awkward, awkward_dir, tmp_path, feed
):
    hourly_counts = defaultdict(Counter)
    for row in sql_rows(spec_sql("ingest_requests"), awkward_dir):
        counts = hourly_counts[
            row["date_time"].replace(minute=0, second=0), row["car_model"]
        ]
        counts["reserves" if row["required_action"] == "RESERVE" else "cancels"] += 1
        counts["delayed"] += row["logged_at"] - row["date_time"] > timedelta(hours=1)
    expected = [
        (*key, counts["reserves"], counts["cancels"], counts["delayed"])
        for key, counts in hourly_counts.items()
    ]
    assert_same_rows(
        feed_in_two_batches(
            feed, HourlyDemand(spark, str(tmp_path)), awkward["car_requests"]
        ),
        expected,
    )


def test_holdings_reflect_releases_and_renter_changes(spark, tmp_path, feed):
    def make_change(seq, car, renter, reserved=True):
        return Record(seq, car, change_json(renter, reserved, at(seq)))

    job = UserHoldings(spark, str(tmp_path))
    initial_changes = [
        make_change(2, "a", "ana"),
        make_change(3, "b", "ana"),
        make_change(4, "c", "bo"),
        make_change(5, "d", "cy"),
    ]
    initial_df = feed(job, initial_changes, crash=True)
    assert_same_rows(
        initial_df,
        [("ana", 2, at(2), at(3)), ("bo", 1, at(4), at(4)), ("cy", 1, at(5), at(5))],
    )
    updated_df = feed(
        job,
        [
            make_change(6, "a", None, reserved=False),
            make_change(7, "c", None),
            make_change(1, "b", "bo"),
        ],
    )
    assert_same_rows(
        updated_df,
        [("ana", 1, at(3), at(3)), (None, 1, at(7), at(7)), ("cy", 1, at(5), at(5))],
    )


def test_late_request_merges_two_sessions(spark, tmp_path, feed):
    def make_request(minute, car="a", action="RESERVE"):
        return Record(minute, car, request_json("ana", action, at(0)), at(minute))

    job = UserSessions(spark, str(tmp_path))
    assert (
        feed(
            job, [make_request(0), make_request(60), make_request(90, "b")], crash=True
        ).count()
        == 2
    )
    sessions_df = feed(
        job, [make_request(30, action=None), make_request(60), make_request(300)]
    )
    assert_same_rows(
        sessions_df,
        [("ana", at(0), at(90), 4, 3, 2), ("ana", at(300), at(300), 1, 1, 1)],
    )
    assert_same_rows(job.closed.read(), [("ana", at(0), at(90), 4, 3, 2)])


@pytest.mark.usefixtures("small_slices")
def test_sessions_match_sequential_reference(
    spark, awkward, awkward_dir, tmp_path, feed
):
    sessions_by_user = defaultdict(list)
    for row in sorted(
        sql_rows(spec_sql("ingest_requests"), awkward_dir),
        key=lambda row: row["logged_at"],
    ):
        user_sessions = sessions_by_user[row["user_name"]]
        if not user_sessions or row["logged_at"] - user_sessions[-1][-1][
            "logged_at"
        ] > timedelta(minutes=30):
            user_sessions.append([])
        user_sessions[-1].append(row)
    expected = [
        (user, rows[0]["logged_at"], rows[-1]["logged_at"], len(rows))
        + (
            sum(row["required_action"] == "RESERVE" for row in rows),
            len({row["car_key"] for row in rows}),
        )
        for user, user_sessions in sessions_by_user.items()
        for rows in user_sessions
        if user is not None
    ]
    rng = random.Random(2)
    records = sorted(
        awkward["car_requests"],
        key=lambda record: record.logged_at + timedelta(hours=rng.random()),
    )
    assert_same_rows(
        feed_in_two_batches(feed, UserSessions(spark, str(tmp_path)), records), expected
    )


def test_burst_alert_is_emitted_once_after_window_closes(spark, tmp_path, feed):
    def make_rejection(seq, minute, user="ana", car="a", outcome="HELD_BY_OTHER"):
        return Record(seq, car, rejection_json(outcome, user), at(minute))

    job = RejectionBursts(spark, str(tmp_path))
    other_user_rejections = [
        make_rejection(10 + seq, 1, user)
        for seq, user in enumerate([None] * 5 + ["bo"] * 4)
    ]
    first_batch = [
        make_rejection(1, 4),
        make_rejection(2, 5),
        make_rejection(3, 9.99),
        make_rejection(4, 10),
        make_rejection(5, 3, car="b"),
        *other_user_rejections,
    ]
    assert feed(job, first_batch + heartbeat_records(60), crash=True).isEmpty()
    alerts_df = feed(
        job,
        [
            make_rejection(6, 0, outcome="CANCEL_BY_OTHER"),
            *other_user_rejections,
            *heartbeat_records(90),
        ],
        crash=True,
    )
    assert_same_rows(alerts_df, [("ana", at(0), 5, 2, 1)])
    assert_same_rows(feed(job, heartbeat_records(200)), alerts_df)


def test_overdue_alerts_are_raised_cleared_and_retracted(spark, tmp_path, feed):
    def make_change(seq, car, day, reserved):
        return Record(
            seq,
            car,
            change_json(
                "ana" if reserved else None, reserved, at(day * MINUTES_PER_DAY)
            ),
        )

    def run_alert_job(*records, crash=False):
        return feed(job, list(records), crash=crash).select("car_key", "cleared_time")

    job = OverdueRentals(spark, str(tmp_path))
    rental_starts = [
        make_change(seq, car, 0, True)
        for seq, car in enumerate(["silent", "late", "in time"])
    ]
    assert run_alert_job(*rental_starts, make_change(3, "other", 7, False)).isEmpty()
    raised_df = run_alert_job(make_change(4, "other", 8, True), crash=True)
    assert_same_rows(raised_df, [("silent", None), ("late", None), ("in time", None)])
    remaining_alerts = [("silent", None), ("late", at(9 * MINUTES_PER_DAY))]
    assert_same_rows(
        run_alert_job(
            make_change(5, "late", 9, False), make_change(6, "in time", 7, False)
        ),
        remaining_alerts,
    )
    assert_same_rows(run_alert_job(*rental_starts), remaining_alerts)


def test_rejections_are_matched_to_the_next_release_only(spark, tmp_path, feed):
    def make_release(seq, minute, car="a"):
        return Record(seq, car, change_json(None, False, at(minute)), at(minute))

    def make_rejection(seq, minute, user, car="a", outcome="HELD_BY_OTHER"):
        return Record(seq, car, rejection_json(outcome, user), at(minute))

    job = ReleaseNotices(spark, str(tmp_path))
    rejections = [
        make_rejection(1, 0, "ana"),
        make_rejection(2, 10, "ana"),
        make_rejection(3, 40, "bo"),
    ]
    rejections += [make_rejection(4, 5, "cy", outcome="ALREADY_YOURS")]
    rejections += [
        make_rejection(5, 59, "too early", car="b"),
        make_rejection(6, 60, "just in time", car="b"),
    ]
    assert feed(job, [make_release(20, 100)], rejections).isEmpty()
    feed(
        job,
        [
            make_release(22, 40),
            make_release(21, 40),
            make_release(23, MINUTES_PER_DAY + 60, car="b"),
        ],
        rejections,
        crash=True,
    )
    assert_same_rows(
        feed(
            job,
            heartbeat_records(3 * MINUTES_PER_DAY),
            heartbeat_records(3 * MINUTES_PER_DAY),
        ),
        [
            (21, "ana", "a", at(40), 2, at(0)),
            (20, "bo", "a", at(100), 1, at(40)),
            (23, "just in time", "b", at(MINUTES_PER_DAY + 60), 1, at(60)),
        ],
    )


def test_no_notices_are_lost_when_one_stream_lags(spark, tmp_path):
    write_inbox_file(
        tmp_path / "changes",
        [
            Record(
                day, "a", change_json(None, False, at(0)), at(day * MINUTES_PER_DAY + 9)
            )
            for day in range(3)
        ],
    )
    for day in range(3):
        rejections = [
            Record(
                10 * day + seq,
                "a",
                rejection_json("HELD_BY_OTHER", "bo"),
                at(day * MINUTES_PER_DAY),
            )
            for seq in range(10)
        ]
        write_inbox_file(tmp_path / "rejections", rejections)
    job = ReleaseNotices(spark, str(tmp_path))
    streams = [
        stream_log(spark, str(tmp_path / name), files_per_batch=1)
        for name in ("changes", "rejections")
    ]
    job.start(*streams).awaitTermination()
    expected = [
        (day, "bo", "a", at(day * MINUTES_PER_DAY + 9), 10, at(day * MINUTES_PER_DAY))
        for day in range(3)
    ]
    assert_same_rows(job.read(), expected[:2])
    for _ in range(2):
        job.finish()
    assert_same_rows(job.read(), expected)
    with pytest.raises(ValueError, match="declared ended"):
        job.start(*streams)


def test_finish_flushes_open_windows_with_pre_epoch_timestamps(spark, tmp_path, feed):
    timestamp = datetime(1969, 12, 31, 23, 58)
    job = RejectionBursts(spark, str(tmp_path))
    assert feed(
        job,
        [
            Record(seq, "a", rejection_json("NOT_RESERVED", "ana"), timestamp)
            for seq in range(5)
        ],
    ).isEmpty()
    job.finish()
    assert_same_rows(
        job.read(),
        [("ana", timestamp.replace(minute=minute), 5, 1, 0) for minute in (50, 55)],
    )


def test_sessions_handle_pre_epoch_timestamps(spark, tmp_path, feed):
    timestamps = [
        datetime(1901, 1, 1),
        datetime(1969, 12, 31, 23, 50),
        datetime(1970, 1, 1),
    ]
    records = [
        Record(seq, "a", request_json("ana", "RESERVE", at(0)), timestamp)
        for seq, timestamp in enumerate(timestamps)
    ]
    expected = [
        ("ana", timestamps[0], timestamps[0], 1, 1, 1),
        ("ana", *timestamps[1:], 2, 2, 1),
    ]
    assert_same_rows(feed(UserSessions(spark, str(tmp_path)), records), expected)
