"""Typed views of the two published feeds in a data directory, shared by the reports and the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.rentals import pair_rentals
from fleetledger.plans.feeds import car_timeline
from fleetledger.sources.archives import parse_changes, parse_rejections
from fleetledger.sources.exports import (
    EXCEPTION_LOG,
    RENTED_LOG,
    read_table,
    repartition_if_small,
)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published reservations and releases, including duplicates."""
    return parse_changes(repartition_if_small(read_table(spark, data_dir, RENTED_LOG)))


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published reservations and releases and pair them into rentals."""
    return pair_rentals(
        read_changes(spark, data_dir),
        car_timeline(read_table(spark, data_dir, RENTED_LOG)),
    )


def read_horizon(spark: SparkSession, data_dir: str) -> Column:
    """Return the timestamp of the latest published change, up to which open rentals are known to be active."""
    return read_changes(spark, data_dir).agg(F.max("date_time")).scalar()


def read_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the published rejections, deduplicated by ``seq``."""
    return parse_rejections(
        repartition_if_small(read_table(spark, data_dir, EXCEPTION_LOG))
    ).dropDuplicates(["seq"])
