"""Durable state for a running service, updated incrementally one input batch at a time.

Scheduled loads, backfills and the live stream all go through :meth:`Ledger.apply`, so each can resume
where another stopped. Batches use the same skew-resistant operators as a full replay, so a car with
a third of the traffic is not sent to a single task, as it would be with a per-key state function.

Exactly-once processing relies on a single write: a batch's new records and their decisions are committed
to the *journal* atomically. The outputs and the per-car table are derived from that journal batch alone,
so they can be completed from it after a crash, and redelivered records are detected as duplicates.
"""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetledger.functions.times import utc_now
from fleetledger.operators.decisions import (
    JournalExtensions,
    select_decisions,
    build_journal,
    numbering_extensions,
)
from fleetledger.operators.memory import (
    SNAPSHOT_SCHEMA,
    build_closing_snapshot,
    snapshot_columns,
)
from fleetledger.operators.timeline import Timeline
from fleetledger.session import meanwhile
from fleetledger.sources.backups import back_up_cars, restore_cars
from fleetledger.sources.exports import PARTITION
from fleetledger.sources.record_logs import (
    OffsetRanges,
    Quarantine,
    RecordLog,
    scoped_schema,
)
from fleetledger.sources.tables import KeyedTable
from fleetledger.sources.validation import (
    BadRecordError,
    is_fatal,
    parse_once,
    valid_records,
)
from fleetledger.sources.workspace import cached, short_lived_steps

_JOURNAL_SCHEMA = (
    "feed string, seq long, arrival long, car_key string, logged_at timestamp_ntz, outcome string, listed boolean, "
    "user_name string, request_model string, request_time timestamp_ntz, required_action string, "
    "car_model string, renter_name string, is_reserved boolean, date_time timestamp_ntz"
)
# Sort order of each car's rows within a journal batch.
_JOURNAL_ORDER = ("arrival", "feed", "seq")


class DecisionSink(Protocol):
    """An output sink for a ledger's decisions."""

    def publish(self, decisions: DataFrame, batch_id: str) -> None:
        """Publish a batch of decisions. After a crash, the last batch may be retried with the same ID."""


class Ledger:
    """A journal, quarantine and per-car state table stored in one folder. Supports one writer at a time.

    :param outputs: optional sink to publish decisions to.
    :param clock: the timestamp used for a car that is rejected before its first accepted change;
        defaults to the current time.
    :param strict: fail on the first malformed record instead of quarantining it.
    :param partitioned: use for topics, where ``seq`` only orders records within one ``partition_no`` of one
        feed. Car state is then kept per partition, and decisions get ``turn`` and ``decision``
        numbers; see :func:`~fleetledger.operators.decisions.numbering_extensions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outputs: DecisionSink | None = None,
        clock: datetime | None = None,
        strict: bool = True,
        partitioned: bool = False,
    ) -> None:
        self.spark, self.folder = spark, folder
        self.scope, self._numbers = (
            ([PARTITION], ["turn", "decision"]) if partitioned else ([], [])
        )
        self._keys = [*self.scope, "car_key"]
        journal_schema = ", ".join(
            [_JOURNAL_SCHEMA, *(f"{name} long" for name in self._numbers)]
        )
        self.journal = RecordLog(spark, f"{folder}/journal", journal_schema, self.scope)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine", self.scope)
        self.cars = KeyedTable(
            spark,
            f"{folder}/cars",
            scoped_schema(SNAPSHOT_SCHEMA, self.scope),
            self._keys,
        )
        self._outputs = outputs
        self._clock = clock
        self._strict = strict
        self._layout = {"keys": self._keys}
        if self.cars.changes.latest_note() not in ({}, self._layout):
            raise ValueError(
                f"the ledger at {folder} keeps its cars {'whole' if partitioned else 'by partition'}"
            )

    def restore(self, backup_df: DataFrame) -> None:
        """Initialize a new ledger's car state from a backup log. This is a no-op if it was already restored."""
        if self.journal.table.has(0):
            raise ValueError(
                f"the ledger at {self.folder} has already decided records without a backup"
            )
        self.cars.upsert(
            restore_cars(backup_df).withColumn("decisions", lit(0).cast("long")),
            0,
            self._layout,
        )

    def backup(self) -> DataFrame:
        """Export the car state as a backup log from which another ledger can be restored."""
        if self._unsettled():
            raise ValueError(
                f"the ledger at {self.folder} has an interrupted batch; run the service to complete it"
            )
        return back_up_cars(self.cars.read())

    def apply(self, validated_df: DataFrame, delivery_id: str | None = None) -> None:
        """Process a batch of validated records. Previously processed records are ignored.

        Records are processed in ``arrival`` order if that column exists, and in ``seq`` order otherwise.
        ``delivery_id`` must uniquely identify this input. If it matches the last batch, the input is not read again.

        :raises BadRecordError: in strict mode, after everything before the fatal record has been published.
        """
        self.recover()
        if delivery_id and self.journal.ends_with(delivery_id):
            return
        with short_lived_steps():
            validated_df = parse_once(validated_df)
            if "arrival" not in validated_df.columns:
                validated_df = validated_df.withColumn("arrival", col("seq"))
            offset_ranges = OffsetRanges.of(validated_df, self.scope)
            if self._strict and offset_ranges.unusable:
                self._halt_at_fatal(validated_df, offset_ranges)
            self._decide(validated_df, offset_ranges, delivery_id)

    def recover(self) -> None:
        """Complete the last batch if it was interrupted after its journal commit."""
        for batch_number in self._unsettled():
            self._settle(
                batch_number,
                self.cars.read(matching=self.journal.table.read([batch_number])),
            )

    def progress(self) -> dict[str, int]:
        """Return the highest processed ``seq`` for each feed or feed partition."""
        return self.journal.progress()

    def decisions(self) -> DataFrame:
        """Return all decisions in the journal."""
        return select_decisions(self.journal.table.read(), *self.scope, *self._numbers)

    def _unsettled(self) -> list[int]:
        return [
            batch_number
            for batch_number in self.journal.table.numbers()[-1:]
            if not self.cars.changes.has(batch_number)
        ]

    def _halt_at_fatal(
        self, validated_df: DataFrame, offset_ranges: OffsetRanges
    ) -> None:
        # Records quarantined by an earlier run are already handled and must not halt processing.
        fatal_df = self.quarantine.unseen(validated_df.where(is_fatal()), offset_ranges)
        (first_fatal,) = fatal_df.agg(F.min(struct(*_JOURNAL_ORDER, "reason"))).first()
        if first_fatal:
            fatal_position = struct(
                *(lit(first_fatal[name]).alias(name) for name in _JOURNAL_ORDER)
            )
            preceding_df = validated_df.where(struct(*_JOURNAL_ORDER) < fatal_position)
            self._decide(preceding_df, OffsetRanges.of(preceding_df, self.scope))
            raise BadRecordError(first_fatal.feed, first_fatal.seq, first_fatal.reason)

    def _decide(
        self,
        validated_df: DataFrame,
        offset_ranges: OffsetRanges,
        delivery_id: str | None = None,
    ) -> None:
        if not offset_ranges.rows:
            return
        events_df = valid_records(validated_df)
        batch_number = self.cars.changes.next_number()
        extensions = numbering_extensions() if self._numbers else JournalExtensions()
        with (
            meanwhile(
                self.spark,
                lambda: self.quarantine.set_aside(validated_df, offset_ranges),
            ) as wait_for_quarantine,
            cached(self.cars.covering(validated_df)) as opening_snapshot_df,
        ):
            timeline = Timeline.plan(
                events_df, self._keys, _JOURNAL_ORDER, at_most=offset_ranges.rows
            )
            new_events_df = self.journal.unseen(events_df, offset_ranges)
            journal_df = build_journal(
                new_events_df,
                timeline,
                self._clock or utc_now(),
                opening_snapshot_df,
                snapshot_columns(),
                extensions,
            )
            self.journal.append(
                journal_df,
                offset_ranges,
                batch_number,
                after=wait_for_quarantine,
                delivery=delivery_id,
            )
            self._settle(batch_number, opening_snapshot_df)

    def _settle(self, batch_number: int, opening_snapshot_df: DataFrame) -> None:
        """Publish a batch and upsert its car state. The writes run concurrently, but the state is committed last."""
        journal_df = self.journal.table.read([batch_number])

        def publish() -> None:
            if self._outputs:
                decisions_df = select_decisions(journal_df, *self.scope, *self._numbers)
                self._outputs.publish(decisions_df, self.journal.batch_id(batch_number))

        with meanwhile(self.spark, publish) as wait_for_publish:
            closing_snapshot_df = build_closing_snapshot(
                journal_df, self._keys, _JOURNAL_ORDER, opening_snapshot_df
            )
            self.cars.upsert(
                closing_snapshot_df, batch_number, self._layout, after=wait_for_publish
            )
