"""Test that every query with an SQL spec returns exactly the same rows as that spec."""

import pytest

from fleetledger.cli import discover_queries
from fleetledger.specs import spec_files, spec_sql
from tests.comparison import assert_matches_sql, run_sql
from tests.one_by_one import request_time
from tests.samples import write_tables

QUERIES = {
    name: query for name, query in discover_queries().items() if name in spec_files()
}

# Queries that run an ordered scan over their own timeline, or an additional scan over the journal.
SCAN_QUERIES = [
    "request_freshness",
    "last_request_changelog",
    "merge_feeds_by_timestamp",
    "reservation_decisions",
    "rejection_state_fill",
    "free_cars_now",
    "car_state_history",
    "catalog_history",
    "rejection_recovery",
    "avoidable_rejections",
    "unanswered_requests",
    "catalog_replay_impact",
    "event_time_replay_diff",
    "future_dated_requests",
    "model_mismatch_audit",
    "output_consistency_audit",
    "peak_concurrent_rentals",
    "overlapping_user_rentals",
]

# Queries that write output, aggregate or divide, and so could fail on empty input.
AGGREGATE_QUERIES = [
    "ingest_requests",
    "quarantine_records",
    "replay_reservations",
    "stop_at_bad_record",
    "rebuild_state_from_outputs",
    "daily_feed_accounting",
    "free_cars_now",
    "month_end_car_state",
    "daily_outcome_rollup",
    "payload_field_profile",
    "daily_model_utilization",
    "peak_concurrent_rentals",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_spec_on_generated_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), spec_sql(name), small_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_spec_on_edge_case_tables(spark, awkward_dir, name):
    assert run_sql(spec_sql(name), awkward_dir)[
        1
    ], "the sample gives this query nothing to find"
    assert_matches_sql(QUERIES[name](spark, awkward_dir), spec_sql(name), awkward_dir)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("name", SCAN_QUERIES)
def test_matches_spec_with_sliced_histories(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), spec_sql(name), awkward_dir)


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize(
    "name",
    ["reservation_decisions", "future_dated_requests", "merge_feeds_by_timestamp"],
)
def test_matches_spec_with_many_duplicates(spark, awkward, tmp_path, name):
    requests = awkward["car_requests"]
    duplicate = next(
        record
        for record in requests
        if record.car_key == "busy" and request_time(record.payload)
    )
    data_dir = write_tables(
        tmp_path, **awkward | {"car_requests": requests + [duplicate] * 300}
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), spec_sql(name), data_dir)


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_matches_spec_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), spec_sql(name), empty_dir)
