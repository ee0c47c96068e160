"""The request and catalog feeds, and the transformations from raw records to decisions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetledger.functions.outcomes import CATALOG, REQUEST
from fleetledger.operators.decisions import (
    JournalExtensions,
    select_decisions,
    build_journal,
)
from fleetledger.operators.joins import ARRIVAL_ORDER
from fleetledger.operators.timeline import Timeline
from fleetledger.sources.exports import (
    CATALOG_LOG,
    REQUEST_LOG,
    read_table,
    repartition_if_small,
)
from fleetledger.sources.validation import (
    check_catalog,
    validate_feeds,
    check_requests,
    valid_records,
)

# Default timestamp for a car with no accepted change. It is fixed so that replays are deterministic.
REPLAY_CLOCK = datetime(2030, 1, 1)


def car_timeline(records_df: DataFrame) -> Timeline:
    """Plan a timeline for a single log, partitioned by car and ordered by ``seq``."""
    return Timeline.plan(records_df, ["car_key"], ["seq"])


def valid_requests(raw_df: DataFrame) -> DataFrame:
    """Parse a raw log into typed, valid requests, including duplicates."""
    return valid_records(check_requests(repartition_if_small(raw_df))).drop("feed")


def valid_catalog(raw_df: DataFrame) -> DataFrame:
    """Parse a raw log into typed listings and deletes, including duplicates."""
    return valid_records(check_catalog(repartition_if_small(raw_df))).drop("feed")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid requests from a data directory, deduplicated by ``seq``."""
    return valid_requests(read_table(spark, data_dir, REQUEST_LOG)).dropDuplicates(
        ["seq"]
    )


@dataclass(frozen=True, eq=False)
class Feeds:
    """Raw request and catalog logs that share one ``seq`` ordering. Invalid records have no effect."""

    requests: DataFrame
    catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Feeds:
        """Read both feeds from a data directory."""
        return cls(
            read_table(spark, data_dir, REQUEST_LOG),
            read_table(spark, data_dir, CATALOG_LOG),
        )

    @cached_property
    def timeline(self) -> Timeline:
        """The per-car timeline in arrival order, planned without decoding any payloads."""
        return Timeline.plan(self.records(), ["car_key"], ARRIVAL_ORDER)

    def where(self, condition: Column) -> Feeds:
        """Filter the raw records of both feeds by a condition."""
        return Feeds(self.requests.where(condition), self.catalog.where(condition))

    def records(self) -> DataFrame:
        """Union the raw records of both feeds, adding a ``feed`` column."""
        requests_df = self.requests.withColumn("feed", lit(REQUEST))
        return requests_df.unionByName(self.catalog.withColumn("feed", lit(CATALOG)))

    def checked(self) -> DataFrame:
        """Decode and validate all records, setting ``reason`` on invalid ones."""
        return validate_feeds(
            repartition_if_small(self.requests), repartition_if_small(self.catalog)
        )

    def events(self) -> DataFrame:
        """Return the valid records, including duplicates."""
        return valid_records(self.checked())

    def journal(
        self,
        clock: datetime = REPLAY_CLOCK,
        extras: JournalExtensions = JournalExtensions(),
        **keep: Column,
    ) -> DataFrame:
        """Return every valid record with its decision, if any; see :func:`build_journal`."""
        return build_journal(
            self.events(), self.timeline, clock, keep=keep, extras=extras
        )

    def decisions(self, clock: datetime = REPLAY_CLOCK) -> DataFrame:
        """Return every decision with the resulting car state."""
        return select_decisions(self.journal(clock))
