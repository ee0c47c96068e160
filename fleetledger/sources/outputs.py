"""Sinks for the service's two outputs, accepted changes and rejections, written as JSON records keyed by car."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetledger.functions.json_text import build_json_object
from fleetledger.functions.messages import rejection_message
from fleetledger.functions.outcomes import is_accepted, is_rejected
from fleetledger.functions.times import day_of
from fleetledger.session import run_concurrently
from fleetledger.sources.tables import BatchTable, VersionedTable

RENTED_CARS = "rented_cars"
USER_EXCEPTIONS = "user_exceptions"

RECORD_SCHEMA = "cause string, seq long, car_key string, payload string"


def state_fields() -> dict[str, Column]:
    """Map the published JSON field names to the car state columns, in output order."""
    return {
        "carModel": col("car_model"),
        "renterName": col("renter_name"),
        "isReserved": col("is_reserved"),
        "dateTime": col("date_time"),
    }


def rented_car_records(decisions: DataFrame) -> DataFrame:
    """Return accepted reservations and cancellations, with the resulting car state as ``payload``."""
    return decisions.where(is_accepted()).withColumn(
        "payload", build_json_object(**state_fields())
    )


def user_exception_records(decisions: DataFrame) -> DataFrame:
    """Return rejections, with the rejection message and the time of the last accepted change as ``payload``."""
    payload = build_json_object(message=rejection_message(), dateTime=col("date_time"))
    return decisions.where(is_rejected()).withColumn("payload", payload)


RECORD_BUILDERS = {
    RENTED_CARS: rented_car_records,
    USER_EXCEPTIONS: user_exception_records,
}


class FileOutputs:
    """Append-only sink that writes both outputs as JSON Lines, creating their directories if needed.

    ``schema`` defines which decision columns are written alongside each payload.
    """

    def __init__(
        self,
        spark: SparkSession,
        rented_cars: str,
        user_exceptions: str,
        schema: str = RECORD_SCHEMA,
    ) -> None:
        self._schema = schema
        paths = {RENTED_CARS: rented_cars, USER_EXCEPTIONS: user_exceptions}
        self.tables = {
            destination: self._table(spark, path) for destination, path in paths.items()
        }
        for table in self.tables.values():
            table.create()

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str) -> Self:
        """Create a sink with one subdirectory of ``output_dir`` per destination."""
        return cls(
            spark, f"{output_dir}/{RENTED_CARS}", f"{output_dir}/{USER_EXCEPTIONS}"
        )

    def publish(self, decisions: DataFrame, batch_id: str) -> None:
        """Append each decision to its output, after any batches published by this or an earlier service instance."""
        number = self._number_for(batch_id)
        run_concurrently(
            decisions.sparkSession,
            lambda name: self.write(name, decisions, batch_id, number),
            self.tables,
        )

    def write(
        self, destination: str, decisions: DataFrame, batch_id: str, number: int
    ) -> None:
        """Write a batch's records for one destination, skipping the write if it is already committed."""
        self.tables[destination].commit(
            RECORD_BUILDERS[destination](decisions), number, note={"id": batch_id}
        )

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read both outputs with a ``destination`` column, optionally limited to the given batches."""
        batch_numbers = self.readable() if batch_numbers is None else batch_numbers
        rented_df, rejected_df = (
            table.read(batch_numbers).withColumn("destination", lit(destination))
            for destination, table in self.tables.items()
        )
        leading_columns = ["cause", "seq", "car_key", "destination"]
        return rented_df.union(rejected_df).select(
            *leading_columns, *rented_df.drop(*leading_columns).columns
        )

    def readable(self) -> list[int]:
        """Return the batch numbers committed to both outputs."""
        return sorted(
            set.intersection(*(set(table.numbers()) for table in self.tables.values()))
        )

    def _number_for(self, batch_id: str) -> int:
        """Return the batch number used by an interrupted write of this batch, or else the next unused one."""
        written = [
            table
            for table in self.tables.values()
            if table.latest_note().get("id") == batch_id
        ]
        return (
            written[0].numbers()[-1]
            if written
            else max(table.next_number() for table in self.tables.values())
        )

    def _table(self, spark: SparkSession, path: str) -> BatchTable:
        return BatchTable(spark, path, self._schema, file_format="json")


class DailyOutputs(FileOutputs):
    """Full-refresh sink that partitions both outputs by the day the triggering record was logged."""

    def replace(self, decisions: DataFrame) -> None:
        """Write a new version of both outputs, and hide the older versions once both are committed."""
        self.publish(decisions.withColumn("day", day_of("logged_at")), uuid.uuid4().hex)
        for table in self.tables.values():
            table.hide_superseded()

    def readable(self) -> list[int]:
        """Return only the latest version committed to both outputs."""
        return super().readable()[-1:]

    def _table(self, spark: SparkSession, path: str) -> BatchTable:
        return VersionedTable(
            spark,
            path,
            f"{self._schema}, day date",
            partition_by=["day"],
            file_format="json",
        )
