"""Tests each report against hand-computed results for a small synthetic dataset that includes boundary cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from fleetledger.cli import discover_queries
from fleetledger.reports.rentals import utilization_by_day
from fleetledger.sources.validation import REQUEST_FIELDS
from tests.comparison import assert_same_rows
from tests.samples import (
    CANCEL,
    LISTING,
    Record,
    at,
    change_json,
    compact_json,
    rejection_json,
    request_json,
    write_tables,
)

DAY, MIDNIGHT = 1440, 1350
MARCH, LAST_MONDAY, SUNDAY, MONDAY = (date(2024, 3, day) for day in (1, 4, 10, 11))
ROADSTER, HELD = "Roadster", "HELD_BY_OTHER"

CATALOG = [
    Record(1, "a", LISTING, at(0)),
    Record(2, "b", LISTING, at(0)),
    Record(20, "a", LISTING, at(20)),
    Record(
        30, "c", compact_json(carModel="Van", isReserved=True, renterName="zed"), at(30)
    ),
    Record(50, "a", None, at(DAY + 20)),
]
REQUESTS = [
    Record(10, "a", request_json("ana", "RESERVE", at(10)), at(10)),
    *[Record(11, "a", request_json("bo", "RESERVE", at(11), " roadster"), at(11))] * 2,
    # Future-dated by 31 minutes, followed by a cancellation with the same event time.
    Record(25, "c", request_json("cy", "RESERVE", at(56), "Van"), at(25)),
    Record(31, "c", request_json("cy", CANCEL, at(56), "Van"), at(26)),
    # Exactly 24 hours after this user's request was rejected.
    Record(40, "b", request_json("bo", "RESERVE", at(DAY + 11)), at(DAY + 11)),
    # Future-dated by exactly 30 minutes, then resent.
    Record(41, "b", request_json("bo", "reserve", at(DAY + 42)), at(DAY + 12)),
    Record(42, "b", request_json("bo", "reserve", at(DAY + 42)), at(DAY + 13)),
    Record(43, None, "{}", at(DAY + 14)),
    Record(44, "b", "oops", at(DAY + 15)),
    Record(60, "a", request_json("dee", "RESERVE", at(DAY + 30)), at(DAY + 30)),
]
CHANGES = [
    Record(1, "a", change_json("ana", True, at(0))),
    # One rental ends after exactly an hour, at the same time as the next begins.
    Record(2, "a", change_json(None, False, at(60))),
    Record(3, "b", change_json("ana", True, at(60))),
    # A zero-duration rental.
    Record(4, "c", change_json("ana", True, at(61))),
    Record(5, "c", change_json("bo", True, at(61))),
    Record(6, "b", change_json(None, False, at(MIDNIGHT))),
    Record(7, "d", change_json(None, False, at(MIDNIGHT + 60))),
    Record(8, "a", change_json("ana", True, at(MIDNIGHT))),
]
REJECTIONS = [
    *(
        Record(seq, "a", rejection_json(HELD, "bo", "ana", at(0)), at(5))
        for seq in (1, 2)
    ),
    Record(9, "d", "{}"),
]

EXPECTED = {
    "free_cars_now": [("b", ROADSTER, at(DAY + 42), 1)],
    "fleet_by_model": [(ROADSTER, 1, 0, 1, 0, 0.0), ("Van", 1, 1, 0, 1, 1.0)],
    "catalog_state_drift": [
        ("a", "held_but_deleted", None, "ana", at(10)),
        ("c", "other_renter", "zed", "cy", at(56)),
    ],
    "daily_fleet_levels": [(SUNDAY, 3, 2, 1, 0), (MONDAY, 2, 2, 1, 1)],
    "month_end_car_state": [
        (MARCH, "a", 20, ROADSTER, "ana", True, at(10), 3),
        (MARCH, "b", 42, ROADSTER, None, False, at(DAY + 42), 3),
        (MARCH, "c", 31, "Van", "cy", True, at(56), 2),
    ],
    "car_state_history": [
        ("a", 1, 10, ROADSTER, "ana", True, at(10), None, 2),
        ("b", 1, 40, ROADSTER, "bo", True, at(DAY + 11), at(DAY + 42), 0),
        ("b", 2, 41, ROADSTER, None, False, at(DAY + 42), None, 1),
        ("c", 1, 30, "Van", "cy", True, at(56), None, 1),
    ],
    "catalog_history": [
        ("a", 1, ROADSTER, False, None, 1, at(0), 50, at(DAY + 20), "deleted", 2),
        ("b", 1, ROADSTER, False, None, 2, at(0), None, None, "open", 1),
        ("c", 1, "Van", True, "zed", 30, at(30), None, None, "open", 1),
    ],
    "daily_outcome_rollup": [
        ("day_model", SUNDAY, ROADSTER, 1, 1, 0, 0, 0, 0, 0, 0.0),
        ("day_model", SUNDAY, " roadster", 2, 0, 0, 0, 0, 2, 0, 1.0),
        ("day_model", SUNDAY, "Van", 2, 1, 0, 0, 1, 0, 0, 0.5),
        ("day", SUNDAY, None, 5, 2, 0, 0, 1, 2, 0, 0.6),
        ("day_model", MONDAY, ROADSTER, 3, 1, 1, 1, 0, 0, 0, 1 / 3),
        ("day", MONDAY, None, 3, 1, 1, 1, 0, 0, 0, 1 / 3),
        ("total", None, None, 8, 3, 1, 1, 1, 2, 0, 0.5),
    ],
    "top_contended_cars": [(LAST_MONDAY, 1, "a", 1, 1)],
    "user_outcome_summary": [
        ("ana", 1, 1, at(10), at(10), 1, 0, 0, 0, 1),
        ("bo", 4, 2, at(11), at(DAY + 13), 2, 2, 0, 1, 0),
        ("cy", 2, 1, at(25), at(26), 0, 1, 1, 1, 1),
        ("dee", 1, 1, at(DAY + 30), at(DAY + 30), 0, 0, 1, 0, 0),
    ],
    "rejection_recovery": [(11, "a", "bo", "other_car", "b", ROADSTER, 86_400)],
    "avoidable_rejections": [(11, "a", "bo", ROADSTER, 2, 1, True)],
    "unanswered_requests": [
        (25, "c", "cy", "unknown_car", "decided", 30, "RESERVED"),
        (60, "a", "dee", "delisted", "waiting", None, None),
    ],
    "late_request_impact": [
        (31, "c", "cy", CANCEL, at(56), "RESERVE", at(56), "ALREADY_YOURS", False)
    ],
    "catalog_replay_impact": [
        (20, "a", "bo", HELD, 11, 2, HELD, 540),
        (30, "c", "cy", "RESERVED", 25, 1, None, 300),
    ],
    "event_time_replay_diff": [
        ("a", 1, True, "ana", 1, True, "ana", False),
        ("b", 2, False, None, 2, False, None, False),
        ("c", 0, False, None, 1, True, "cy", True),
    ],
    "future_dated_requests": [(25, "c", "cy", at(56), at(25), None, 1, 1)],
    "resent_requests": [(41, 42, "b", "bo", at(DAY + 42), 2, 0, 1)],
    "daily_feed_accounting": [
        ("request", SUNDAY, 5, 1, 0, 0, 1, 2, 1),
        ("request", MONDAY, 6, 0, 1, 1, 2, 1, 1),
        ("catalog", SUNDAY, 4, 0, 0, 0, 1, 1, 2),
        ("catalog", MONDAY, 1, 0, 0, 0, 0, 0, 1),
    ],
    "payload_field_profile": [
        *(
            ("request", name, "string", 8, 8 / 9, at(10), at(DAY + 30), True)
            for name in REQUEST_FIELDS
        ),
        ("catalog", "carModel", "string", 4, 1.0, at(0), at(30), True),
        ("catalog", "isReserved", "boolean", 4, 1.0, at(0), at(30), True),
        ("catalog", "renterName", "null", 3, 0.75, at(0), at(20), True),
        ("catalog", "renterName", "string", 1, 0.25, at(30), at(30), True),
    ],
    "model_mismatch_audit": [(11, "a", " roadster", ROADSTER, 1, "spelling")],
    "unknown_action_audit": [("reserve", 2, 1, 1, 1, at(DAY + 12), at(DAY + 13))],
    "output_consistency_audit": [
        ("rented", 5, "c", "same_flag", 4),
        ("rented", 7, "d", "no_prior", None),
        ("exception", 2, "a", "wrong_flag", 2),
        ("exception", 9, "d", "unparsed", 7),
    ],
    "user_exception_inbox": [
        ("bo", 1, 2, "a", at(5), HELD, ROADSTER, 2),
        ("bo", 2, 1, "a", at(5), HELD, ROADSTER, 2),
    ],
    "rental_periods": [
        (1, "a", ROADSTER, "ana", at(0), at(60), "released", 3600),
        (3, "b", ROADSTER, "ana", at(60), at(MIDNIGHT), "released", 77_400),
        (4, "c", ROADSTER, "ana", at(61), at(61), "replaced", 0),
        (5, "c", ROADSTER, "bo", at(61), None, "open", None),
        (8, "a", ROADSTER, "ana", at(MIDNIGHT), None, "open", None),
    ],
    "daily_model_utilization": [
        (SUNDAY, ROADSTER, 158_340, 3, 3, 3, 158_340 / 259_200),
        (MONDAY, ROADSTER, 7200, 2, 2, 3, 7200 / 259_200),
    ],
    "peak_concurrent_rentals": [
        ("model", ROADSTER, 2, at(61)),
        ("fleet", None, 2, at(61)),
    ],
    "overlapping_user_rentals": [(4, "c", "ana", at(61), 1, at(60))],
    "renter_cohort_retention": [
        (LAST_MONDAY, 0, 2, 2, 1.0),
        (LAST_MONDAY, 1, 1, 2, 0.5),
    ],
    "hold_survival_curve": [(ROADSTER, 1, 4, 1, 0.75), (ROADSTER, 22, 2, 1, 0.375)],
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    logs = {"car_requests": REQUESTS, "car_catalog": CATALOG, "rented_archive": CHANGES}
    return write_tables(
        tmp_path_factory.mktemp("story"), **logs, exception_archive=REJECTIONS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, story_dir, name):
    assert_same_rows(discover_queries()[name](spark, story_dir), EXPECTED[name])


def test_far_future_horizon_does_not_explode_open_rentals(spark):
    """Exploding to one row per rental per day would produce about two billion rows."""
    rentals_df = spark.range(100_000).selectExpr(
        "string(id) AS car_key",
        "'Van' AS car_model",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS start_time",
        "CAST(NULL AS TIMESTAMP_NTZ) AS end_time",
    )
    utilization_df = utilization_by_day(
        rentals_df, expr("TIMESTAMP_NTZ '2084-01-01 00:00:00'")
    )
    num_days = (datetime(2084, 1, 1) - datetime(2024, 1, 1)).days
    assert_same_rows(
        utilization_df.groupBy("cars", "utilization").count(),
        [(100_000, 1.0, num_days)],
    )
