"""Sessionization of the request stream, to measure how many cars users try per session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.outcomes import is_reserve_action
from fleetledger.functions.times import floor_time, interval_literal
from fleetledger.operators.timeline import Timeline, latest, preceding_max
from fleetledger.sources.tables import BatchTable, VersionedTable
from fleetledger.sources.validation import check_requests, valid_records
from fleetledger.sources.workspace import materialize
from fleetledger.streaming.queries import (
    DEFAULT_LATENESS,
    LOG_INSTANT,
    batch_writer,
    start_query,
    with_log_watermark,
)

_SESSION_KEYS = ["user_name", "session_start"]
_SESSION_SCHEMA = "user_name string, session_start timestamp_ntz, session_end timestamp_ntz, requests long, reserves long, cars long"
_ATTEMPT_SCHEMA = (
    "user_name string, session_start timestamp_ntz, car_key string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "requests long, reserves long"
)


class UserSessions:
    """Groups requests into sessions that end when the user is inactive for longer than ``gap``.

    A shared account's session may never end and may include every car, so Spark's session window,
    which would keep its set of cars in one state row, is not used. Open sessions are stored as
    *attempts* instead, one row per session and car, and each session is appended once when it closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = DEFAULT_LATENESS,
    ) -> None:
        self.folder = folder
        self._gap = gap
        self._lateness = lateness
        self.closed = BatchTable(spark, f"{folder}/closed", _SESSION_SCHEMA)
        self._tries = VersionedTable(spark, f"{folder}/tries", _ATTEMPT_SCHEMA)

    def start(
        self, records: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw request records."""
        user_requests = valid_records(check_requests(records)).where(
            col("user_name").isNotNull()
        )
        deduplicated = with_log_watermark(user_requests, self._lateness).dropDuplicates(
            ["seq", LOG_INSTANT]
        )
        attempts = deduplicated.select(
            "user_name",
            "car_key",
            col("logged_at").alias("first_at"),
            col("logged_at").alias("last_at"),
            lit(1).cast("long").alias("requests"),
            is_reserve_action().cast("long").alias("reserves"),
        )
        return start_query(batch_writer(attempts, self._extend), self.folder, every)

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        latest_batch_ids = self._tries.numbers()[-1:]
        previously_closed = self.closed.read(
            self.closed.numbers(before=max(latest_batch_ids, default=0))
        )
        return previously_closed.unionByName(
            _summarize_sessions(self._tries.read(latest_batch_ids))
        )

    def _extend(self, new_attempts: DataFrame, batch_id: int) -> None:
        open_attempts = self._tries.latest(before=batch_id).join(
            self.closed.latest(before=batch_id), _SESSION_KEYS, "left_anti"
        )
        self._tries.commit(
            self._assign(
                new_attempts.union(open_attempts.select(*new_attempts.columns))
            ),
            batch_id,
        )
        attempts = self._tries.read([batch_id])
        idle_time = attempts.agg(F.max("last_at")).scalar() - col("session_end")
        self.closed.commit(
            _summarize_sessions(attempts).where(
                idle_time > interval_literal(self._gap + self._lateness)
            ),
            batch_id,
        )

    def _assign(self, attempts: DataFrame) -> DataFrame:
        """Assign each attempt its ``session_start`` and aggregate to one row per session and car."""
        first_at = col("first_at")
        # Attempts that start in the same gap-sized time bucket share a session, so they can be pre-aggregated.
        attempts = materialize(
            _merge(attempts, floor_time(first_at, self._gap).alias("period"))
        )
        timeline = Timeline.plan(attempts, ["user_name"], ["first_at", "car_key"])
        scanned = timeline.scan(attempts, active_until=preceding_max(col("last_at")))
        is_new_session = col("active_until").isNull() | (
            first_at - col("active_until") > interval_literal(self._gap)
        )
        return _merge(
            timeline.scan(
                scanned, session_start=latest(when(is_new_session, first_at))
            ),
            col("session_start"),
        )


def _merge(attempts: DataFrame, group_key: Column) -> DataFrame:
    return attempts.groupBy("user_name", group_key, "car_key").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *_request_sums(),
    )


def _summarize_sessions(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*_SESSION_KEYS).agg(
        F.max("last_at").alias("session_end"),
        *_request_sums(),
        count("*").alias("cars"),
    )


def _request_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("requests", "reserves")]
