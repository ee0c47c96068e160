"""Each pipeline stage as a query over a data directory, from merged requests to routed decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.messages import rejection_message
from fleetledger.functions.outcomes import is_accepted, is_rejected
from fleetledger.operators.catalog import listed_cars
from fleetledger.operators.decisions import (
    current_states,
    last_decision_extensions,
    link_rejections,
    streak_extensions,
)
from fleetledger.operators.joins import (
    order_by_log_time,
    join_requests_to_catalog,
    triggered_requests,
)
from fleetledger.operators.requests import (
    REQUEST_COLUMNS,
    mark_freshness,
    merge_request_history,
    merge_requests,
)
from fleetledger.plans.feeds import Feeds, car_timeline, valid_catalog, valid_requests
from fleetledger.sources.exports import CATALOG_LOG, REQUEST_LOG, read_table


def request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each request as fresh or late relative to all earlier arrivals for the same car."""
    records = read_table(spark, data_dir, REQUEST_LOG)
    flagged = mark_freshness(valid_requests(records), car_timeline(records))
    return flagged.select(
        "seq", "car_key", "date_time", "prior_time", "is_fresh", "seconds_behind"
    )


def last_request_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's stored request after every incoming request, including late ones."""
    records = read_table(spark, data_dir, REQUEST_LOG)
    return merge_request_history(valid_requests(records), car_timeline(records))


def last_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stored request for each car, whether or not the car is listed."""
    return merge_requests(
        valid_requests(read_table(spark, data_dir, REQUEST_LOG))
    ).drop("seq")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each currently listed car."""
    return listed_cars(valid_catalog(read_table(spark, data_dir, CATALOG_LOG)))


def join_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored requests to the currently listed cars."""
    return join_requests_to_catalog(
        last_request(spark, data_dir), catalog_table(spark, data_dir)
    )


def join_catalog_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a car's stored request on each update from either feed, if the car is listed and has a request."""
    feeds = Feeds.read(spark, data_dir)
    return triggered_requests(feeds.events(), feeds.timeline)


def project_joined_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each joined request to the reservation rule's inputs: the car key and four request fields."""
    return join_catalog_changelog(spark, data_dir).select("car_key", *REQUEST_COLUMNS)


def merge_feeds_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each car's events from both feeds by log time, for sources without a shared ``seq``."""
    feeds = Feeds.read(spark, data_dir)
    events = feeds.events().select("feed", "seq", "car_key", "logged_at")
    return order_by_log_time(events, feeds.timeline).drop("logged_at")


def reservation_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reservation decision with the resulting car state."""
    return Feeds.read(spark, data_dir).decisions()


def car_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renter, reserved flag, timestamp and last message for each car with a decision."""
    return current_states(
        Feeds.read(spark, data_dir).journal(extras=last_decision_extensions())
    )


def filter_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that change a car's state: reservations and cancellations."""
    return reservation_decisions(spark, data_dir).where(is_accepted())


def filter_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that reject a request, with a ``message`` column."""
    return (
        reservation_decisions(spark, data_dir)
        .where(is_rejected())
        .withColumn("message", rejection_message())
    )


def project_exception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each rejection to its keys and user-facing fields: the message and the car state's timestamp."""
    return filter_rejected(spark, data_dir).select(
        "cause", "seq", "car_key", "message", "date_time"
    )


def rejection_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and error message for each rejected request."""
    return filter_rejected(spark, data_dir).select(
        "cause", "seq", "car_key", "outcome", "message"
    )


def rejection_state_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each rejection to the accepted decision in effect at the time, including its state."""
    return link_rejections(
        Feeds.read(spark, data_dir).journal(extras=streak_extensions())
    )
