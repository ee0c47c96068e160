"""Data quality reports for the input feeds and the published outputs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    translate,
    trim,
    when,
)

from fleetledger.functions.json_text import (
    blank_strings,
    get_member_types,
    read_members,
)
from fleetledger.functions.outcomes import (
    ALREADY_YOURS,
    CANCEL,
    CANCELLED,
    NOT_RESERVED,
    RESERVE,
    has_outcome,
    is_accepted,
    is_catalog,
    is_rejected,
    is_request,
)
from fleetledger.functions.times import day_of
from fleetledger.operators.decisions import build_journal
from fleetledger.operators.timeline import Timeline, latest, preceding
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.sources.archives import UNPARSED, parse_changes, parse_rejections
from fleetledger.sources.exports import (
    CATALOG_TOPIC,
    EXCEPTION_LOG,
    PARTITION,
    RENTED_LOG,
    REQUEST_TOPIC,
    read_table,
    read_topic,
    repartition_if_small,
)
from fleetledger.sources.validation import (
    CATALOG_FIELDS,
    REQUEST_FIELDS,
    validate_feeds,
    parse_once,
    invalid_records,
    valid_records,
)
from fleetledger.sources.workspace import materialize


def daily_feed_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per feed and day as duplicate, skipped, bad, accepted, rejected or silent."""
    feeds = Feeds.read(spark, data_dir)

    def count_by_status(df: DataFrame, status: Column) -> DataFrame:
        return df.groupBy(
            "feed", day_of("logged_at").alias("day"), status.alias("fate")
        ).count()

    validated = parse_once(feeds.checked())
    raw_counts = count_by_status(validated, lit("raw_rows"))
    invalid_counts = count_by_status(
        invalid_records(validated), when(col("fatal"), "bad").otherwise("skipped")
    )
    decision_status = (
        when(is_accepted(), "accepted")
        .when(is_rejected(), "rejected")
        .otherwise("silent")
    )
    valid_counts = count_by_status(
        build_journal(valid_records(validated), feeds.timeline, REPLAY_CLOCK),
        decision_status,
    )
    statuses = ["skipped", "bad", "accepted", "rejected", "silent"]
    daily_counts = (
        raw_counts.union(invalid_counts)
        .union(valid_counts)
        .groupBy("feed", "day")
        .pivot("fate", ["raw_rows", *statuses])
        .sum("count")
    )
    duplicate_count = col("raw_rows") - sum(col(status) for status in statuses)
    return daily_counts.fillna(0).select(
        "feed", "day", "raw_rows", duplicate_count.alias("copies"), *statuses
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types in the two schemaless feeds to detect schema drift."""
    feeds = Feeds.read(spark, data_dir)
    # Most payloads are identical once their strings are blanked, so aggregate first and parse each shape once.
    payload_shapes = (
        Feeds(repartition_if_small(feeds.requests), repartition_if_small(feeds.catalog))
        .records()
        .groupBy("feed", blank_strings(col("payload")).alias("look"))
        .agg(
            count_distinct("seq").alias("records"),
            *_first_and_last_seen("logged_at", "logged_at"),
        )
    )
    objects = materialize(
        payload_shapes.withColumn("members", read_members(col("look")))
    ).where(col("members").isNotNull())

    def count_objects(feed_filter: Column) -> Column:
        return objects.where(feed_filter).agg(F.sum("records")).scalar()

    feed_object_count = when(is_request(), count_objects(is_request())).otherwise(
        count_objects(is_catalog())
    )
    field_name = col("field_name")
    return (
        objects.select("*", inline(get_member_types(col("members"))))
        .groupBy("feed", "field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            *_first_and_last_seen("first_seen", "last_seen"),
        )
        .select(
            "feed",
            "field_name",
            "json_type",
            "records",
            (col("records") / feed_object_count).alias("share"),
            "first_seen",
            "last_seen",
            when(is_request(), field_name.isin(*REQUEST_FIELDS))
            .otherwise(field_name.isin(*CATALOG_FIELDS))
            .alias("expected"),
        )
    )


def model_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose model differs from the car's catalog listing as of that request."""
    feeds = Feeds.read(spark, data_dir)
    catalog_entry = when(is_catalog(), struct("seq", "deleted", "car_model"))
    enriched = feeds.timeline.scan_distinct(feeds.events(), entry=latest(catalog_entry))
    request_model = col("car_model")
    catalog_model = col("entry.car_model")
    mismatch_kind = (
        when(request_model.isNull() | catalog_model.isNull(), "missing")
        .when(
            _normalize_model(request_model) == _normalize_model(catalog_model),
            "spelling",
        )
        .otherwise("different")
    )
    return enriched.where(
        is_request() & ~col("entry.deleted") & ~request_model.eqNullSafe(catalog_model)
    ).select(
        "seq",
        "car_key",
        request_model.alias("request_model"),
        catalog_model.alias("catalog_model"),
        col("entry.seq").alias("catalog_seq"),
        mismatch_kind.alias("kind"),
    )


def unknown_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misspelt, unknown and missing actions, all treated as cancels, and the bookings they cancelled."""
    action = col("required_action")
    is_fresh = col("is_fresh")
    journal = Feeds.read(spark, data_dir).journal(
        required_action=action, is_fresh=is_fresh
    )
    return (
        journal.where(is_request() & (action.isNull() | ~action.isin(RESERVE, CANCEL)))
        .groupBy("required_action")
        .agg(
            count("*").alias("requests"),
            count_distinct("user_name").alias("users"),
            count_if(is_fresh).alias("fresh_requests"),
            count_if(is_fresh & has_outcome(CANCELLED)).alias("cancellations"),
            *_first_and_last_seen("logged_at", "logged_at"),
        )
    )


def output_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published record against its car's previous change to detect lost or duplicate records."""
    rented, rejected = (
        read_table(spark, data_dir, name).withColumn(
            "is_exception", lit(name == EXCEPTION_LOG)
        )
        for name in (RENTED_LOG, EXCEPTION_LOG)
    )
    timeline = Timeline.plan(
        rented.unionByName(rejected), ["car_key"], ["seq", "is_exception"]
    )
    records = parse_changes(repartition_if_small(rented)).unionByName(
        parse_rejections(repartition_if_small(rejected)), allowMissingColumns=True
    )
    is_exception = col("is_exception")
    change = when(
        ~is_exception, struct("seq", "is_reserved", "renter_name", "date_time")
    )
    return (
        timeline.scan(timeline.distinct(records), prior=preceding(change))
        .select(
            when(is_exception, "exception").otherwise("rented").alias("feed"),
            "seq",
            "car_key",
            when(is_exception, _rejection_violation())
            .otherwise(_change_violation())
            .alias("finding"),
            col("prior.seq").alias("prior_seq"),
        )
        .where(col("finding").isNotNull())
    )


def find_multi_partition_cars(events: DataFrame) -> DataFrame:
    """Find cars whose valid records span multiple topic partitions, and classify the problem in each partition.

    A partition with requests or deletes is flagged ``missed_listing`` or ``missed_delete`` if the car is only
    listed in other partitions. If several partitions have both requests and listings, each keeps its own
    state and is flagged ``rival_state``.
    """
    requests, listings, deletes = map(col, ("requests", "listings", "deletes"))
    records = events.select("feed", "seq", PARTITION, "car_key", "deleted").distinct()
    counts = records.groupBy("car_key", PARTITION).agg(
        count_if(is_request()).alias("requests"),
        count_if(~col("deleted")).alias("listings"),
        count_if("deleted").alias("deletes"),
    )
    # Each car's window holds at most one row per topic partition.
    car_window = Window.partitionBy("car_key")
    has_state = (requests > 0) & (listings > 0)
    only_listed_elsewhere = (listings == 0) & (F.sum(listings).over(car_window) > 0)
    finding = (
        when((requests > 0) & only_listed_elsewhere, "missed_listing")
        .when(has_state & (count_if(has_state).over(car_window) > 1), "rival_state")
        .when((deletes > 0) & only_listed_elsewhere, "missed_delete")
    )
    return counts.withColumns(
        {"partitions": count("*").over(car_window), "finding": finding}
    ).where(col("partitions") > 1)


def copartition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars whose records are not co-partitioned across the two topic dumps."""
    requests, catalog = (
        repartition_if_small(read_topic(spark, data_dir, name))
        for name in (REQUEST_TOPIC, CATALOG_TOPIC)
    )
    return find_multi_partition_cars(valid_records(validate_feeds(requests, catalog)))


def _change_violation() -> Column:
    prior = col("prior")
    return (
        when(prior.isNull(), when(~col("is_reserved"), "no_prior"))
        .when(col("is_reserved") == prior["is_reserved"], "same_flag")
        .when(col("date_time") <= prior["date_time"], "time_not_rising")
    )


def _rejection_violation() -> Column:
    prior = col("prior")
    implies_reserved = ~has_outcome(NOT_RESERVED)
    implied_renter = when(has_outcome(ALREADY_YOURS), col("user_name")).otherwise(
        col("renter_name")
    )
    return (
        when(has_outcome(UNPARSED), "unparsed")
        .when(prior.isNull(), when(implies_reserved, "no_prior"))
        .when(implies_reserved != prior["is_reserved"], "wrong_flag")
        .when(
            implies_reserved & ~implied_renter.eqNullSafe(prior["renter_name"]),
            "wrong_renter",
        )
        .when(~col("date_time").eqNullSafe(prior["date_time"]), "wrong_time")
    )


def _normalize_model(model: Column) -> Column:
    """Trim surrounding spaces from a model name and lowercase its ASCII letters only."""
    return translate(trim(model), string.ascii_uppercase, string.ascii_lowercase)


def _first_and_last_seen(earliest: str, newest: str) -> list[Column]:
    return [F.min(earliest).alias("first_seen"), F.max(newest).alias("last_seen")]
