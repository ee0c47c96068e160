"""Test that models beat their baselines on held-out data, are deterministic, and handle sparse or edge-case input."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fleetledger.models import (
    abuse,
    conflicts,
    forecast,
    hold_duration,
    recommendations,
    segments,
)
from fleetledger.plans.stages import reservation_decisions
from fleetledger.session import session_settings
from fleetledger.sources.tables import load_table
from fleetledger.sources.workspace import materialize
from fleetledger.specs import spec_sql
from tests.comparison import assert_same_rows, sql_rows
from tests.samples import CANCEL, LISTING, Record, at, request_json, write_tables

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
MIDPOINT_CUTOFF = at(50_000)
# Each entry is (model, settings for the edge-case tables, output column that must always be populated).
MODELS = [
    (
        conflicts.predict_reservation_conflict,
        {"cutoff": MIDPOINT_CUTOFF},
        "probability",
    ),
    (
        hold_duration.predict_hold_duration,
        {"cutoff": MIDPOINT_CUTOFF},
        "predicted_hours",
    ),
    (forecast.forecast_model_demand, {"first_day": MIDPOINT_CUTOFF.date()}, "forecast"),
    (recommendations.recommend_car_models, {"cutoff": MIDPOINT_CUTOFF}, "score"),
    (segments.user_segments, {}, "segment"),
    (abuse.abusive_user_scores, {}, "score"),
]


def load_quality_metrics(spark, output_dir):
    return load_table(spark, str(output_dir / "quality")).first()


@pytest.mark.parametrize(("model", "settings", "column"), MODELS)
def test_output_is_finite_and_deterministic_on_edge_cases(
    spark, awkward_dir, model, settings, column
):
    rows = model(spark, awkward_dir, **settings).collect()
    assert rows and all(0 <= row[column] < np.inf for row in rows)
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert Counter(model(spark, awkward_dir, **settings).collect()) == Counter(rows)


@pytest.mark.parametrize("model", [model for model, *_ in MODELS])
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_conflict_model_exceeds_auc_threshold(spark, medium_dir, tmp_path):
    predictions = conflicts.predict_reservation_conflict(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    labels = {
        row["seq"]: int(row["outcome"] == "HELD_BY_OTHER")
        for row in sql_rows(spec_sql("reservation_decisions"), medium_dir)
        if row["cause"] == "request"
        and row["outcome"] in ("RESERVED", "HELD_BY_OTHER")
        and row["logged_at"] >= datetime(2024, 6, 10)
    }
    assert_same_rows(zip(predictions.seq, predictions.label), labels.items())
    positive_scores, negative_scores = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.75
    assert load_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_conflict_model_does_not_leak_data_after_cutoff(spark, awkward_dir):
    decisions_df = materialize(reservation_decisions(spark, awkward_dir))
    pre_cutoff_df = decisions_df.where(
        col("logged_at") < lit(MIDPOINT_CUTOFF.isoformat()).cast("timestamp_ntz")
    )
    full_model, pre_cutoff_model = (
        conflicts.ConflictModel.fit(df, MIDPOINT_CUTOFF)
        for df in (decisions_df, pre_cutoff_df)
    )
    assert full_model.weights == pre_cutoff_model.weights
    assert_same_rows(full_model.cars, pre_cutoff_model.cars)
    assert_same_rows(full_model.users, pre_cutoff_model.users)


def test_hold_duration_model_beats_mean_baseline(spark, medium_dir, tmp_path):
    predictions = hold_duration.predict_hold_duration(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    released_rentals = [
        row
        for row in sql_rows(spec_sql("rental_periods"), medium_dir)
        if row["ending"] == "released"
    ]
    cutoff = datetime(2023, 12, 4)
    holdout = [
        (row["seq"], row["held_seconds"] / 3600)
        for row in released_rentals
        if row["start_time"] >= cutoff
    ]
    assert_same_rows(zip(predictions.seq, predictions.actual_hours), holdout)
    train_mean = np.log1p(
        [
            row["held_seconds"] / 3600
            for row in released_rentals
            if row["end_time"] < cutoff
        ]
    ).mean()
    log_actual = np.log1p(predictions.actual_hours)
    mae = abs(log_actual - np.log1p(predictions.predicted_hours)).mean()
    baseline_mae = abs(log_actual - train_mean).mean()
    assert mae < 0.65 * baseline_mae
    assert load_quality_metrics(spark, tmp_path) == pytest.approx(
        (len(holdout), mae, baseline_mae), rel=1e-4
    )


def test_forecast_beats_daily_mean_baseline(spark, medium_dir, tmp_path):
    rows = forecast.forecast_model_demand(spark, medium_dir, str(tmp_path)).collect()
    demand = Counter(
        (row["car_model"], row["logged_at"].date())
        for row in sql_rows(spec_sql("ingest_requests"), medium_dir)
        if row["required_action"] == "RESERVE" and row["car_model"] is not None
    )
    first_day = date(2024, 6, 17)
    train_demand = Counter(model for model, day in demand.elements() if day < first_day)
    keys = [
        (model, first_day + timedelta(offset))
        for model in train_demand
        for offset in range(14)
    ]
    assert_same_rows([row[:3] for row in rows], [(*key, demand[key]) for key in keys])
    train_days = (first_day - min(day for _, day in demand)).days
    sse = sum((row.forecast - row.actual) ** 2 for row in rows)
    baseline_sse = sum(
        (train_demand[row.car_model] / train_days - row.actual) ** 2 for row in rows
    )
    assert sse < 0.85 * baseline_sse
    assert load_quality_metrics(spark, tmp_path) == pytest.approx((sse, baseline_sse))


def test_forecast_captures_weekly_seasonality(spark):
    saturdays = [date(2024, 6, 1) + timedelta(weeks=week) for week in range(4)]
    history_df = spark.createDataFrame(
        [("Van", day, 6) for day in saturdays],
        "car_model string, day date, demand long",
    )
    rows = (
        forecast.forecast_demand(history_df, date(2024, 6, 29), days=7)
        .orderBy("day")
        .collect()
    )
    assert [row.forecast for row in rows] == pytest.approx([6, 0, 0, 0, 0, 0, 0])


# The edge-case requests are random, so no lift over the baseline is expected on them.
@pytest.mark.parametrize(
    ("folder", "cutoff", "gain"),
    [("medium_dir", datetime(2024, 6, 10), 1.5), ("awkward_dir", MIDPOINT_CUTOFF, 0.5)],
)
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, tmp_path, folder, cutoff, gain
):
    data_dir = request.getfixturevalue(folder)
    train_models = defaultdict(set)
    holdout_models = defaultdict(set)
    recs_by_user = defaultdict(list)
    for row in sql_rows(spec_sql("ingest_requests"), data_dir):
        if row["required_action"] == "RESERVE" and None not in (
            row["user_name"],
            row["car_model"],
        ):
            (train_models if row["logged_at"] < cutoff else holdout_models)[
                row["user_name"]
            ].add(row["car_model"])
    for row in (
        recommendations.recommend_car_models(spark, data_dir, str(tmp_path), cutoff)
        .orderBy("rank")
        .collect()
    ):
        recs_by_user[row.user_name].append(row)

    user_counts = Counter(model for models in train_models.values() for model in models)
    popular_models = sorted(
        user_counts, key=lambda model: (-user_counts[model], model.encode())
    )
    hits = baseline_hits = 0
    assert set(recs_by_user) <= set(train_models)
    for user, seen_models in train_models.items():
        candidates, rows = [
            model for model in popular_models if model not in seen_models
        ], recs_by_user[user]
        models = {row.car_model for row in rows}
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5][: len(candidates)]
        assert len(models) == len(rows) and models <= set(candidates)
        assert all(row.score >= next_row.score for row, next_row in zip(rows, rows[1:]))
        hits += len(models & holdout_models[user])
        baseline_hits += len(set(candidates[:5]) & holdout_models[user])
    assert hits > gain * baseline_hits
    assert load_quality_metrics(spark, tmp_path) == (hits, baseline_hits)


def test_recommender_considers_models_beyond_a_users_top_twelve(spark):
    shared_rows = [
        (user, "car", f"model {i}", 5) for user in ("ana", "bo") for i in range(12)
    ]
    rows = [
        *shared_rows,
        ("ana", "car", "thirteenth", 1),
        *((other_user, "other", "popular", 1) for other_user in "vwxyz"),
    ]
    history_df = spark.createDataFrame(
        rows, "user_name string, car_key string, car_model string, requests long"
    )
    recs_df = recommendations.Recommender(materialize(history_df)).suggest(1)
    assert recs_df.where("user_name = 'bo'").first().car_model == "thirteenth"


def create_shared_cars_df(spark):
    rows = [
        (
            f"user {user}",
            f"car {(user + visit * visit) % 9}",
            f"model {(7 * user + visit) % 40}",
            1 + visit,
        )
        for user in range(30)
        for visit in range(1 + user % 4)
    ]
    return materialize(
        spark.createDataFrame(
            rows, "user_name string, car_key string, car_model string, requests long"
        )
    )


def test_batching_and_skew_handling_do_not_change_recommendations(spark, monkeypatch):
    recommender = recommendations.Recommender(create_shared_cars_df(spark))
    single_batch_df = recommender.suggest(3)
    for name, value in {
        "_BUSY_VISITS": 2,
        "_TURN_WEIGHTS_PER_VISIT": 10,
        "_LEAST_TURN_WEIGHTS": 1,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    assert single_batch_df.count() == 90
    assert_same_rows(recommender.suggest(3), single_batch_df)


def test_candidates_are_not_shuffled_by_user_and_model(spark, capsys):
    recommendations.Recommender(create_shared_cars_df(spark)).suggest_popular(
        3
    ).explain()
    assert not re.search(
        r"Exchange hashpartitioning\(user_name#\d+, \w*model", capsys.readouterr().out
    )


def test_segments_have_low_within_cluster_variance(spark, medium_dir, tmp_path):
    segments_df = segments.user_segments(spark, medium_dir, str(tmp_path))
    decisions_by_user = defaultdict(list)
    for row in sql_rows(spec_sql("reservation_decisions"), medium_dir):
        if row["cause"] == "request" and row["user_name"] is not None:
            rejected = row["outcome"] not in ("RESERVED", "CANCELLED")
            decisions_by_user[row["user_name"]].append(
                (row["car_key"], rejected, row["logged_at"].weekday() >= 5)
            )
    expected_features = []
    for user, decisions in decisions_by_user.items():
        cars, rejected, weekend = zip(*decisions)
        expected_features.append(
            (
                user,
                len(decisions),
                len(set(cars)),
                sum(rejected) / len(decisions),
                sum(weekend) / len(decisions),
            )
        )
    assert_same_rows(segments_df.drop("segment"), expected_features)
    assert_same_rows(
        segments.Segmentation.load(spark, str(tmp_path)).assign(
            segments_df.drop("segment")
        ),
        segments_df,
    )

    users = segments_df.toPandas()
    features = np.hstack(
        [
            np.log1p(users[["requests", "cars"]]),
            users[["rejected_share", "weekend_share"]],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() > 0.97
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        < 0.45 * (features**2).sum()
    )


def test_each_abuse_pattern_is_flagged_with_its_reason(spark, tmp_path):
    events = []
    for i in range(60):
        events += [
            (f"user {i}", f"car {i}", action, 30) for action in ("RESERVE", CANCEL)
        ]
    events += [("collector", f"car {i}", "RESERVE", 30) for i in range(15)]
    events += [("pest", "car 0", "RESERVE", 0.1)] * 15 + [
        ("meddler", "car 1", CANCEL, 30)
    ] * 15
    timestamps = [
        at(minutes)
        for minutes in np.cumsum([gap_minutes for *_, gap_minutes in events]).round(1)
    ]
    requests = [
        Record(100 + seq, car, request_json(user, action, timestamp), timestamp)
        for seq, ((user, car, action, _), timestamp) in enumerate(
            zip(events, timestamps)
        )
    ]
    catalog = [Record(i, f"car {i}", LISTING) for i in range(60)]
    scores_df = abuse.abusive_user_scores(
        spark, write_tables(tmp_path, car_requests=requests, car_catalog=catalog)
    )
    expected = {
        "collector": "hoarding",
        "pest": "hammering",
        "meddler": "foreign_cancelling",
    }
    assert_same_rows(
        scores_df.where("reason IS NOT NULL").select("user_name", "reason"),
        expected.items(),
    )
