"""Tests that approximate metrics stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from fleetledger.reports import estimates
from fleetledger.specs import spec_sql
from tests.comparison import sql_rows


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def requests(data_dir):
    return sql_rows(spec_sql("ingest_requests"), data_dir)


def test_active_users(spark, data_dir, requests):
    users = defaultdict(list)
    for row in requests:
        if row["user_name"] is not None:
            users[row["logged_at"].date(), row["car_model"]].append(row["user_name"])
    rows = estimates.approx_active_users(spark, data_dir).collect()
    assert {row[:2]: row.requests for row in rows} == {
        key: len(names) for key, names in users.items()
    }
    for row in rows:
        for window_days, estimate in [(1, row.users_day), (7, row.users_7d)]:
            distinct_users = {
                name
                for days_ago in range(window_days)
                for name in users.get(
                    (row.day - timedelta(days_ago), row.car_model), []
                )
            }
            assert estimate == pytest.approx(len(distinct_users), rel=0.03)


def test_request_lag(spark, data_dir, requests):
    lags_by_day = defaultdict(list)
    for row in requests:
        for day in (row["logged_at"].date(), None):
            lags_by_day[day].append(
                (row["logged_at"] - row["date_time"]) // timedelta(seconds=1)
            )
    rows = estimates.approx_request_lag(spark, data_dir).collect()
    assert {row.day: row[1:4] for row in rows} == {
        day: (len(lags), min(lags), max(lags)) for day, lags in lags_by_day.items()
    }
    for row in rows:
        lags = lags_by_day[row.day]
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) / len(lags) <= quantile + 0.005
            assert sum(lag <= estimate for lag in lags) / len(lags) >= quantile - 0.005


def test_heavy_hitters(spark, data_dir, requests):
    exact_counts = Counter(("car", row["car_key"]) for row in requests)
    exact_counts += Counter(
        ("user", row["user_name"]) for row in requests if row["user_name"] is not None
    )
    assert_heavy_hitters(
        estimates.approx_heavy_hitters(spark, data_dir).collect(),
        exact_counts,
        len(requests),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 400_000, col("id")
    user = (
        when(row_id % 200 == 0, "steady")
        .when(row_id % 256 == 1, "modest")
        .when(row_id % 2 == 0, None)
    )
    car = when(row_id >= total - 2_000, "last minute")
    unique_name = row_id.cast("string")
    requests_df = spark.range(total).select(
        car.otherwise(unique_name).alias("car_key"),
        user.otherwise(unique_name).alias("user_name"),
    )
    exact_counts = Counter(
        {
            ("user", "steady"): 2_000,
            ("user", "modest"): 1_563,
            ("car", "last minute"): 2_000,
        }
    )
    assert_heavy_hitters(
        estimates.heavy_hitters(requests_df).collect(), exact_counts, total
    )


def assert_heavy_hitters(rows, exact_counts, total):
    assert {row[:2] for row in rows} >= {
        item for item, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert row.total_requests == total
        assert exact_counts[row[:2]] >= 0.004 * total
        assert abs(row.estimated_requests - exact_counts[row[:2]]) <= 0.001 * total
