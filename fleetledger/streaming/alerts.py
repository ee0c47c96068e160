"""Alerts and notices derived from the service's two output feeds. All jobs use event time, never processing time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.outcomes import CANCEL_BY_OTHER, HELD_BY_OTHER, has_outcome
from fleetledger.functions.times import floor_time, interval_literal, time_literal
from fleetledger.operators.rentals import pair_rentals
from fleetledger.operators.timeline import Timeline, following
from fleetledger.sources.archives import decode_changes, parse_changes, parse_rejections
from fleetledger.sources.tables import BatchTable, KeyedTable, VersionedTable
from fleetledger.sources.workspace import materialize, short_lived_steps
from fleetledger.streaming.held_cars import HeldCars
from fleetledger.streaming.queries import DEFAULT_LATENESS, batch_writer, start_query

_LAST_BATCH = 2**62

# Tests whether a timestamp is behind the watermark, i.e. all records logged up to it have arrived.
_FinalizedPredicate = Callable[[Column], Column]


class _WatermarkedJob(ABC):
    """Base class for jobs that emit each result once, as soon as no future record can change it.

    The watermark follows the slowest feed, so one feed may run arbitrarily far ahead of another.
    Within a feed, a record more than ``lateness`` behind the latest one may be dropped as late data.
    """

    _FEEDS: int
    _SCHEMA: str
    _WAITING_SCHEMA: str

    def __init__(
        self, spark: SparkSession, folder: str, name: str, lateness: timedelta
    ) -> None:
        self.folder, self._lateness = folder, lateness
        self.results = BatchTable(spark, f"{folder}/{name}", self._SCHEMA)
        self._waiting = VersionedTable(spark, f"{folder}/waiting", self._WAITING_SCHEMA)

    def finish(self) -> None:
        """Mark the end of input and flush the pending results. The job must be stopped."""
        if self.results.numbers(_LAST_BATCH)[-1:] != self._waiting.numbers()[-1:]:
            raise ValueError(
                f"the job at {self.folder} has an interrupted batch; run it to complete that"
            )
        was_final = self._settled_by(self._waiting.latest_note())
        with short_lived_steps():
            results, _ = self._settle(
                self._waiting.latest(), was_final, lambda event_time: lit(True)
            )
            self.results.commit(results, _LAST_BATCH)

    def read(self) -> DataFrame:
        """Return the committed results."""
        return self.results.read()

    @abstractmethod
    def _settle(
        self,
        records: DataFrame,
        was_final: _FinalizedPredicate,
        is_final: _FinalizedPredicate,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the newly finalized results and the records to retain in state."""

    def _follow(self, records: DataFrame, every: timedelta | None) -> StreamingQuery:
        """Start the query on records tagged with a ``feed``. Rows that are not ``relevant`` only advance the watermark."""
        if self.results.has(_LAST_BATCH):
            raise ValueError(
                f"the input of the job at {self.folder} has been declared ended"
            )
        records = records.select("feed", "relevant", *self._waiting.columns)
        return start_query(batch_writer(records, self._advance), self.folder, every)

    def _advance(self, records: DataFrame, batch_id: int) -> None:
        max_time_by_feed = self._waiting.latest_note(before=batch_id)
        was_final = self._settled_by(max_time_by_feed)
        for feed, batch_max_time in (
            records.groupBy("feed").agg(F.max("logged_at")).collect()
        ):
            max_time_by_feed[feed] = max(
                max_time_by_feed.get(feed, ""), batch_max_time.isoformat()
            )
        new_records = records.where(
            col("relevant") & ~was_final(col("logged_at"))
        ).select(*self._waiting.columns)
        results, pending = self._settle(
            new_records.union(self._waiting.latest(batch_id)),
            was_final,
            self._settled_by(max_time_by_feed),
        )
        self.results.commit(results, batch_id)
        self._waiting.commit(pending, batch_id, max_time_by_feed)

    def _settled_by(self, max_time_by_feed: dict[str, str]) -> _FinalizedPredicate:
        if len(max_time_by_feed) < self._FEEDS:
            return lambda event_time: lit(False)
        slowest_feed_time = time_literal(
            datetime.fromisoformat(min(max_time_by_feed.values()))
        )
        return lambda event_time: slowest_feed_time - event_time > interval_literal(
            self._lateness
        )


class RejectionBursts(_WatermarkedJob):
    """Flags users with at least ``threshold`` rejections in a window that slides by half its ``length``."""

    _FEEDS = 1
    _SCHEMA = "user_name string, window_start timestamp_ntz, rejections long, cars long, foreign_cancels long"
    _WAITING_SCHEMA = "seq long, car_key string, logged_at timestamp_ntz, user_name string, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 5,
        length: timedelta = timedelta(minutes=10),
        lateness: timedelta = DEFAULT_LATENESS,
    ) -> None:
        super().__init__(spark, folder, "alerts", lateness)
        self._threshold, self._length = threshold, length

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw published rejections."""
        feed_columns = {
            "feed": lit("rejections"),
            "relevant": col("user_name").isNotNull(),
        }
        return self._follow(parse_rejections(records).withColumns(feed_columns), every)

    def _settle(
        self,
        records: DataFrame,
        was_final: _FinalizedPredicate,
        is_final: _FinalizedPredicate,
    ) -> tuple[DataFrame, DataFrame]:
        rejections = materialize(records.distinct())
        length = interval_literal(self._length)
        slide = self._length / 2
        last_window_start = floor_time(col("logged_at"), slide)
        window_end = col("window_start") + length
        bursts = (
            rejections.withColumn(
                "window_start",
                explode(
                    array(
                        last_window_start - interval_literal(slide), last_window_start
                    )
                ),
            )
            .where(is_final(window_end) & ~was_final(window_end))
            .groupBy("user_name", "window_start")
            .agg(
                count("*").alias("rejections"),
                count_distinct("car_key").alias("cars"),
                count_if(has_outcome(CANCEL_BY_OTHER)).alias("foreign_cancels"),
            )
            .where(col("rejections") >= self._threshold)
        )
        return bursts, rejections.where(~is_final(last_window_start + length))


class ReleaseNotices(_WatermarkedJob):
    """Notifies users who were rejected for an already reserved car if it is released ``within`` a given time.

    Each rejection is matched to its car's next release only. A stream-stream join would pair it with
    every release in range, so the job scans each car's buffered records in time order instead.
    """

    _FEEDS = 2
    _SCHEMA = (
        "release_seq long, user_name string, car_key string, released_at timestamp_ntz, rejections long, "
        "first_rejected_at timestamp_ntz"
    )
    _WAITING_SCHEMA = "seq long, car_key string, logged_at timestamp_ntz, is_rejection boolean, user_name string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(hours=24),
        lateness: timedelta = DEFAULT_LATENESS,
    ) -> None:
        super().__init__(spark, folder, "notices", lateness)
        self._within = within

    def start(
        self, changes: DataFrame, rejections: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on the streams of raw published changes and rejections."""
        is_release = col("readable") & ~col("is_reserved")
        is_held_by_other = has_outcome(HELD_BY_OTHER) & col("user_name").isNotNull()
        tagged_changes = decode_changes(changes).withColumns(
            {"feed": lit("changes"), "relevant": is_release}
        )
        tagged_rejections = parse_rejections(rejections).withColumns(
            {"feed": lit("rejections"), "relevant": is_held_by_other}
        )
        records = tagged_changes.unionByName(
            tagged_rejections, allowMissingColumns=True
        )
        return self._follow(
            records.withColumn("is_rejection", col("feed") == "rejections"), every
        )

    def _settle(
        self,
        records: DataFrame,
        was_final: _FinalizedPredicate,
        is_final: _FinalizedPredicate,
    ) -> tuple[DataFrame, DataFrame]:
        # Releases sort first on timestamp ties, so a rejection's next release is strictly later.
        timeline = Timeline.plan(
            records, ["car_key"], ["logged_at", "is_rejection", "seq"]
        )
        next_release = following(when(~col("is_rejection"), struct("seq", "logged_at")))
        matched = materialize(
            timeline.scan(timeline.distinct(records), release=next_release)
        )
        logged_at = col("logged_at")
        release = col("release")
        deadline = logged_at + interval_literal(self._within)
        notices = (
            matched.where(
                col("is_rejection")
                & (release["logged_at"] <= deadline)
                & is_final(release["logged_at"])
            )
            .withColumns(
                {"release_seq": release["seq"], "released_at": release["logged_at"]}
            )
            .groupBy("release_seq", "user_name", "car_key", "released_at")
            .agg(
                count("*").alias("rejections"),
                F.min(logged_at).alias("first_rejected_at"),
            )
        )
        retain_until = when(
            col("is_rejection"), least(deadline, release["logged_at"])
        ).otherwise(logged_at)
        return notices, matched.where(~is_final(retain_until))


class OverdueRentals:
    """Flags rentals that last longer than ``limit``. Published changes must arrive in order per car.

    Open rentals are checked against the latest event time across all cars, so idle cars are covered too.
    An alert is cleared when the rental ends, or withdrawn if the rental turns out to have ended on time.
    Open rentals are indexed by due date, so a batch reads only the dates that its event time advances over.
    """

    _SCHEMA = (
        "seq long, car_key string, renter_name string, start_time timestamp_ntz, due_time timestamp_ntz, "
        "cleared_time timestamp_ntz, withdrawn boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = timedelta(days=7)
    ) -> None:
        self.folder = folder
        self._spark = spark
        self._limit = interval_literal(limit)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", self._SCHEMA, ["seq"])
        self._cars = HeldCars(
            spark, folder, (col("date_time") + self._limit).cast("date"), "date"
        )

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw published changes."""
        return start_query(
            batch_writer(parse_changes(records), self._update), self.folder, every
        )

    def read(self) -> DataFrame:
        """Return the alerts that have not been withdrawn. ``cleared_time`` is null while the rental is open."""
        return self.alerts.read().where(~col("withdrawn")).drop("withdrawn")

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        prev_metadata = self.alerts.changes.latest_note(before=batch_id)
        prev_watermark = (
            datetime.fromisoformat(prev_metadata["newest"])
            if prev_metadata
            else datetime.min
        )
        watermark = max(prev_watermark, changes.agg(F.max("date_time")).first()[0])
        stored = self._cars.update(changes, batch_id)
        changes = changes.select(*stored.columns, lit(False).alias("stored")).union(
            stored.select("*", lit(True))
        )

        # Rows that sort before a car's stored change are duplicates and have already been paired.
        timeline = Timeline.plan(changes, ["car_key"], ["seq", "stored"])
        unpaired = timeline.scan(
            changes, copy=following(when(col("stored"), True))
        ).where(col("copy").isNull())
        rentals = pair_rentals(unpaired, timeline).select(
            "seq", "car_key", "renter_name", "start_time", "end_time"
        )
        if prev_metadata:
            rentals = rentals.unionByName(
                self._falling_due(batch_id, prev_watermark, watermark),
                allowMissingColumns=True,
            )

        due_time = col("start_time") + self._limit
        end_time = col("end_time")
        ended_on_time = end_time.isNotNull() & (end_time <= due_time)
        # A rental that ended on time only needs an upsert if an earlier batch may have raised an alert for it.
        needs_upsert = due_time < when(
            ended_on_time, time_literal(prev_watermark)
        ).otherwise(time_literal(watermark))
        alert_columns = {
            "due_time": due_time,
            "cleared_time": end_time,
            "withdrawn": ended_on_time,
        }
        self.alerts.upsert(
            rentals.where(needs_upsert).distinct().withColumns(alert_columns),
            batch_id,
            {"newest": str(watermark)},
        )

    def _falling_due(
        self, batch_id: int, prev_watermark: datetime, watermark: datetime
    ) -> DataFrame:
        """Return the rentals still open after a batch whose due time is in ``[prev_watermark, watermark)``."""
        day_offsets = self._spark.range(
            (watermark.date() - prev_watermark.date()).days + 1, numPartitions=1
        )
        due_dates = day_offsets.select(
            date_add(
                time_literal(prev_watermark).cast("date"), col("id").cast("int")
            ).alias("lot")
        )
        due_time = col("date_time") + self._limit
        overdue = self._cars.held_in(due_dates, batch_id).where(
            (due_time >= time_literal(prev_watermark))
            & (due_time < time_literal(watermark))
        )
        return overdue.select(
            "seq", "car_key", "renter_name", col("date_time").alias("start_time")
        )
