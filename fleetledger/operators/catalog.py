"""Derive the current snapshot and the version history from the catalog change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from fleetledger.operators.timeline import Timeline, following, preceding, running_count

CATALOG_COLUMNS = ("car_model", "is_reserved", "renter_name")


def latest_catalog_records(catalog: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each car's latest record by ``seq``, which may be a delete. Supports streaming input."""
    latest_record = F.max(struct("seq", "deleted", *CATALOG_COLUMNS))
    return (
        catalog.groupBy("car_key", *extra_keys)
        .agg(latest_record.alias("entry"))
        .select("car_key", *extra_keys, "entry.*")
    )


def listed_cars(catalog: DataFrame) -> DataFrame:
    """Return the latest record for each car, excluding cars whose latest record is a delete."""
    return latest_catalog_records(catalog).where(~col("deleted")).drop("deleted")


def catalog_versions(catalog: DataFrame, timeline: Timeline) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive identical listings of a car."""
    is_listing = ~col("deleted")
    payload = struct("deleted", *CATALOG_COLUMNS)
    with_previous = timeline.scan(
        timeline.distinct(catalog), previous=preceding(payload)
    )
    is_changed = ~payload.eqNullSafe(col("previous"))
    versioned = timeline.scan(
        with_previous,
        version=running_count(is_changed & is_listing),
        end=following(when(is_changed, struct("seq", "logged_at", "deleted"))),
    )
    first_listing = F.min(struct("seq", "logged_at", "end", *CATALOG_COLUMNS))
    versions = (
        versioned.where(is_listing)
        .groupBy("car_key", "version")
        .agg(first_listing.alias("first"), count("*").alias("listings"))
        .select("*", "first.*")
    )
    end = col("end")
    return versions.select(
        "car_key",
        "version",
        *CATALOG_COLUMNS,
        col("seq").alias("from_seq"),
        col("logged_at").alias("valid_from"),
        end["seq"].alias("to_seq"),
        end["logged_at"].alias("valid_to"),
        when(end.isNull(), "open")
        .when(end["deleted"], "deleted")
        .otherwise("changed")
        .alias("ending"),
        "listings",
    )
