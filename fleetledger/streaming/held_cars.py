"""Current reservation state, maintained from the published changes and indexed by car and by a secondary key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from fleetledger.operators.rentals import CHANGE_SCHEMA, latest_changes
from fleetledger.sources.tables import KeyedTable
from fleetledger.sources.workspace import materialize


class HeldCars:
    """Stores the latest change per car, with a secondary index of the active reservations.

    The index key ``lot`` is an expression of type ``lot_type`` over a reservation, such as its renter or due date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lot: Column, lot_type: str
    ) -> None:
        self._lot = lot
        self._cars = KeyedTable(spark, f"{folder}/cars", CHANGE_SCHEMA, ["car_key"])
        schema = f"{CHANGE_SCHEMA}, lot {lot_type}"
        self._lots = KeyedTable(
            spark, f"{folder}/lots", schema, ["lot", "car_key"], lookup=["lot"]
        )

    def update(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of changes and return the previously stored rows for its cars."""
        previous = materialize(self._cars.read(before=batch_id, matching=changes))
        self._cars.upsert(
            latest_changes(changes.select(*previous.columns).union(previous)), batch_id
        )
        tombstones, inserts = (
            cars.where("is_reserved").withColumns(
                {"lot": self._lot, "is_reserved": lit(is_active)}
            )
            for cars, is_active in [
                (previous, False),
                (self._cars.changed_by(batch_id), True),
            ]
        )
        index_updates = (
            tombstones.union(inserts)
            .groupBy("lot", "car_key")
            .agg(max_by(struct("*"), "is_reserved").alias("move"))
        )
        self._lots.upsert(index_updates.select("move.*"), batch_id)
        return previous

    def touched_lots(self, batch_id: int) -> DataFrame:
        """Return the distinct index keys (``lot``), old and new, of the cars in a batch."""
        return self._lots.changed_by(batch_id).select("lot").distinct()

    def held_in(self, index_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the active reservations for the given index keys as of the end of a batch."""
        return self._lots.read(before=batch_id + 1, matching=index_keys).where(
            "is_reserved"
        )
