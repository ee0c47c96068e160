"""Tables maintained incrementally from a streaming feed.

Each job stores its table and checkpoint in one folder and resumes from there. Records may arrive
out of order or more than once, and late data is never dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.outcomes import is_reserve_action
from fleetledger.functions.times import day_of, floor_time, interval_literal
from fleetledger.operators.catalog import latest_catalog_records
from fleetledger.operators.requests import merge_requests
from fleetledger.sources.archives import parse_changes
from fleetledger.sources.record_logs import OffsetRanges, Quarantine
from fleetledger.sources.tables import BatchTable, KeyedTable
from fleetledger.sources.validation import (
    QUARANTINE_SCHEMA,
    check_catalog,
    check_requests,
    invalid_records,
    valid_records,
)
from fleetledger.sources.workspace import materialize, short_lived_steps
from fleetledger.streaming.held_cars import HeldCars
from fleetledger.streaming.queries import (
    batch_writer,
    for_each_batch,
    start_query,
    upsert_writer,
)

_REQUEST_FIELDS = "car_model string, date_time timestamp_ntz, user_name string, required_action string"
_HOUR = timedelta(hours=1)


class RequestLanding:
    """Writes each request record exactly once, to a typed table partitioned by day or to the quarantine.

    Duplicates can arrive at any time, so the deduplication state retains every ``seq`` seen.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = f"seq long, car_key string, logged_at timestamp_ntz, {_REQUEST_FIELDS}, day date"
        self.requests = BatchTable(
            spark, f"{folder}/requests", schema, partition_by=["day"]
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw request records."""
        validated = check_requests(records.dropDuplicates(["seq"]))
        return start_query(batch_writer(validated, self._land), self.folder, every)

    def read(self) -> DataFrame:
        """Summarize the ingested records by day and status, which is ``valid`` or the quarantine reason."""
        valid = self.requests.read().select("day", lit("valid").alias("status"), "seq")
        invalid = self.quarantine.read().select(day_of("logged_at"), "reason", "seq")
        return (
            valid.union(invalid)
            .groupBy("day", "status")
            .agg(
                count("*").alias("records"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )

    def _land(self, validated: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(invalid_records(validated), batch_id)
        self.requests.commit(
            valid_records(validated).withColumn("day", day_of("logged_at")), batch_id
        )


class LiveCatalog:
    """Maintains the currently listed cars. Deletes are kept as tombstones so that an older listing cannot undo them.

    The streaming state holds the latest record per car, so a batch writes to the table but never reads it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = "car_key string, seq long, deleted boolean, car_model string, is_reserved boolean, renter_name string"
        self.entries = KeyedTable(spark, f"{folder}/entries", schema, ["car_key"])
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw catalog records."""
        # Each invalid record gets its own grouping key, so it reaches the quarantine through the same stream.
        invalid_key = when(
            col("reason").isNotNull(),
            struct("feed", "seq", "payload", "logged_at", "reason"),
        )
        latest_records = latest_catalog_records(
            check_catalog(records).withColumn("unusable", invalid_key), "unusable"
        )
        return start_query(
            for_each_batch(latest_records, self._store).outputMode("update"),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Return the latest listing for each car, excluding deleted cars."""
        return self.entries.read().where(~col("deleted")).drop("deleted")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            updates = materialize(updates)
            invalid = updates.where(col("unusable").isNotNull()).select(
                "car_key", "unusable.*"
            )
            self.quarantine.set_aside(invalid, OffsetRanges.of(invalid))
            self.entries.upsert(updates.where(col("unusable").isNull()), batch_id)


class LiveRequests:
    """Maintains the merged request for each car. Every batch publishes the cars that it updated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.cars = KeyedTable(
            spark,
            f"{folder}/cars",
            f"car_key string, seq long, {_REQUEST_FIELDS}",
            ["car_key"],
        )

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw request records."""
        merged = merge_requests(valid_records(check_requests(records)))
        return start_query(upsert_writer(merged, self.cars), self.folder, every)

    def read(self) -> DataFrame:
        """Return the last published request for each car."""
        return self.cars.read()


class HourlyDemand:
    """Counts reserve and cancel requests per model and hour of event time.

    Client clocks can be off by years, so windows are never finalized: a late request updates its window.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = "window_start timestamp_ntz, car_model string, reserves long, cancels long, delayed long"
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["window_start", "car_model"]
        )

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw request records."""
        event_time = col("date_time")
        demand = (
            valid_records(check_requests(records.dropDuplicates(["seq"])))
            .groupBy(floor_time(event_time, _HOUR).alias("window_start"), "car_model")
            .agg(
                count_if(is_reserve_action()).alias("reserves"),
                count_if(~is_reserve_action()).alias("cancels"),
                count_if(col("logged_at") - event_time > interval_literal(_HOUR)).alias(
                    "delayed"
                ),
            )
        )
        return start_query(upsert_writer(demand, self.hours), self.folder, every)

    def read(self) -> DataFrame:
        """Return the current counts. ``delayed`` counts requests logged over an hour after their event time."""
        return self.hours.read()


class UserHoldings:
    """Maintains the number of cars each user holds, based on the published changes.

    Release events have no renter, so the job also stores the latest change per car to look it up.
    Held cars are indexed by renter, so a batch reads only the rows of the affected users.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = "renter_name string, cars_held long, oldest_since timestamp_ntz, newest_since timestamp_ntz"
        self.users = KeyedTable(spark, f"{folder}/users", schema, ["renter_name"])
        self._cars = HeldCars(spark, folder, col("renter_name"), "string")

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw published changes."""
        return start_query(
            batch_writer(parse_changes(records), self._update), self.folder, every
        )

    def read(self) -> DataFrame:
        """Return the users who hold at least one car."""
        return self.users.read().where(col("cars_held") > 0)

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        self._cars.update(changes, batch_id)
        affected_users = self._cars.touched_lots(batch_id)
        # Add a null-timestamp row per user so that users with no cars left still get a zero count.
        reservations = self._cars.held_in(affected_users, batch_id).unionByName(
            affected_users, allowMissingColumns=True
        )
        holdings = reservations.groupBy(col("lot").alias("renter_name")).agg(
            count("date_time").alias("cars_held"),
            F.min("date_time").alias("oldest_since"),
            F.max("date_time").alias("newest_since"),
        )
        self.users.upsert(holdings, batch_id)
