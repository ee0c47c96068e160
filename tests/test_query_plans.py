"""Test that physical plans keep the properties that make them efficient at scale."""

import re

import pytest
from pyspark.sql.functions import col

from fleetledger.cli import discover_queries
from fleetledger.plans import stages
from fleetledger.plans.feeds import Feeds
from fleetledger.reports import demand
from fleetledger.session import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_decisions_use_one_shuffle_one_sort_and_one_parse_per_feed(
    spark, small_dir, plan_of
):
    plan = plan_of(stages.reservation_decisions(spark, small_dir))
    assert extract_shuffle_keys(plan) == ["car_key"]
    assert plan.count("Sort [") == plan.count("MapInArrow") == 1
    assert plan.count("from_json(StructField(carModel") == 2


@pytest.mark.usefixtures("small_slices")
def test_sliced_histories_are_shuffled_once_in_final_pass(spark, small_dir, plan_of):
    plan = plan_of(stages.reservation_decisions(spark, small_dir))
    assert extract_shuffle_keys(plan) == ["car_key", "car_key, _slice"]
    assert plan.count("Sort [") == plan.count("MapInArrow") == 2


@pytest.mark.usefixtures("small_slices")
def test_short_histories_use_one_shuffle_with_broadcast_joins_disabled(
    spark, small_dir, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, short_history_plan, long_history_plan = plan_of(
            stages.reservation_decisions(spark, small_dir)
        ).split("MapInArrow")
    assert (
        extract_shuffle_keys(short_history_plan) == ["car_key"]
        and "Join" not in short_history_plan
        and "Join" in long_history_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "car_state",
        "rejection_state_fill",
        "unanswered_requests",
        "catalog_replay_impact",
    ],
)
def test_downstream_reports_reuse_car_key_shuffle(spark, small_dir, plan_of, name):
    assert extract_shuffle_keys(
        plan_of(discover_queries()[name](spark, small_dir))
    ) == ["car_key"]


def test_last_request_uses_partial_aggregation_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(stages.last_request(spark, small_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(demand.top_contended_cars(spark, small_dir)),
    )


def test_seq_filter_is_pushed_down_to_both_scans(spark, small_dir, plan_of):
    plan = plan_of(Feeds.read(spark, small_dir).events().where(col("seq") > 5))
    assert plan.count("GreaterThan(seq,5)") == 2
