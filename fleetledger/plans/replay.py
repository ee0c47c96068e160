"""Batch replay of exported feeds to rebuild the decision table and both outputs, with quarantine repair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from fleetledger.functions.outcomes import is_request
from fleetledger.functions.times import utc_now
from fleetledger.operators.decisions import (
    DECISION_SCHEMA,
    select_decisions,
    build_journal,
)
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.sources.outputs import (
    RECORD_SCHEMA,
    RECORD_BUILDERS,
    RENTED_CARS,
    USER_EXCEPTIONS,
    DailyOutputs,
)
from fleetledger.sources.tables import VersionedTable, save_table
from fleetledger.sources.validation import (
    BAD_TIME,
    QUARANTINE_SCHEMA,
    validate_feeds,
    check_requests,
    first_fatal_error,
    parse_once,
    invalid_records,
    valid_records,
)
from fleetledger.sources.workspace import (
    materialize,
    create_temp_folder,
    short_lived_steps,
)

_REPAIR_SCHEMA = (
    "car_key string, repaired long, decisions_before long, decisions_after long, changed_outcomes long, "
    "renter_name string, is_reserved boolean"
)


class IncompleteOutputError(Exception):
    """Raised when the published outputs do not contain each decision exactly once."""


class Replay:
    """Manages the decision and quarantine tables of a full replay. Each run writes a new version of both."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.decisions = VersionedTable(spark, f"{folder}/decisions", DECISION_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["feed", "reason"]
        )
        self.repairs = VersionedTable(spark, f"{folder}/repairs", _REPAIR_SCHEMA)

    def decide(
        self, feeds: Feeds, clock: datetime | None = None, strict: bool = True
    ) -> None:
        """Process ``feeds`` from empty state, commit the decisions and quarantine invalid records.

        :raises BadRecordError: on a fatal record in ``strict`` mode, before anything is written.
        """
        with short_lived_steps():
            validated = parse_once(feeds.checked())
            if strict and (fatal_error := first_fatal_error(validated)):
                raise fatal_error
            version = max(
                table.next_number()
                for table in (self.quarantine, self.decisions, self.repairs)
            )
            self.quarantine.commit(invalid_records(validated), version)
            journal = build_journal(
                valid_records(validated), feeds.timeline, clock or utc_now()
            )
            self.decisions.commit(select_decisions(journal), version)

    def publish(self, outputs: DailyOutputs) -> DataFrame:
        """Overwrite ``outputs`` with the stored decisions and return a manifest of the published data.

        :raises IncompleteOutputError: unless every decision is read back from exactly one output.
        """
        decisions = self.decisions.latest()
        outputs.replace(decisions)
        manifest = save_table(
            _build_manifest(outputs.read()), f"{self.folder}/manifest"
        )
        _check_complete(manifest, decisions)
        return manifest.drop("fingerprint")

    def repair(self, feeds: Feeds, clock: datetime | None = None) -> DataFrame:
        """Reprocess quarantined requests with fixable timestamp formats and recompute their cars' decisions.

        ``feeds`` must match the last :meth:`decide` call. Other cars keep their stored decisions.
        Returns a summary of the changes per repaired car. If there is nothing to repair, returns the
        summary of the repair that produced the current version, if any.
        """
        version = self.quarantine.next_number() - 1
        if not self.decisions.has(version):
            raise FileNotFoundError(f"{self.folder} holds no complete replay to repair")
        quarantined = self.quarantine.read([version])
        existing = self.decisions.read([version])
        candidates = quarantined.where(
            is_request() & (col("reason") == BAD_TIME)
        ).select(*feeds.requests.columns)
        repaired = materialize(
            valid_records(check_requests(candidates, tidy_times=True))
        )
        if repaired.isEmpty():
            return self.repairs.read([version] if self.repairs.has(version) else [])

        cars = materialize(
            repaired.groupBy("car_key").agg(count("*").alias("repaired"))
        )
        history = validate_feeds(
            *(
                log.join(cars, "car_key", "left_semi")
                for log in (feeds.requests, feeds.catalog)
            )
        )
        events = valid_records(history).unionByName(repaired, allowMissingColumns=True)
        recomputed = materialize(
            select_decisions(build_journal(events, feeds.timeline, clock or utc_now()))
        )

        self.repairs.commit(
            _compare_decisions(
                cars, existing.join(cars, "car_key", "left_semi"), recomputed
            ),
            version + 1,
        )
        self.decisions.commit(
            existing.join(cars, "car_key", "left_anti").unionByName(recomputed),
            version + 1,
        )
        # Commit the quarantine table last so that an interrupted repair restarts from the same version.
        self.quarantine.commit(
            quarantined.join(repaired, ["feed", "seq"], "left_anti"), version + 1
        )
        return self.repairs.read([version + 1])


def replay_reservations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild both outputs in one batch run, quarantining invalid records, and return the manifest."""
    replay = Replay(spark, output or create_temp_folder(spark, "replay"))
    replay.decide(Feeds.read(spark, data_dir), REPLAY_CLOCK, strict=False)
    return replay.publish(DailyOutputs.under(spark, replay.folder))


def repair_and_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the decision table in ``output``, building it first if missing, and return a per-car summary."""
    replay = Replay(spark, output or create_temp_folder(spark, "repair"))
    feeds = Feeds.read(spark, data_dir)
    if not replay.decisions.numbers():
        replay.decide(feeds, REPLAY_CLOCK, strict=False)
    return replay.repair(feeds, REPLAY_CLOCK)


def sink_rented_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the accepted reservations and cancellations as JSON keyed by car, and read them back."""
    return _publish_destination(spark, data_dir, RENTED_CARS, output)


def sink_user_exceptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each rejection's message and timestamp as JSON keyed by car, and read them back."""
    return _publish_destination(spark, data_dir, USER_EXCEPTIONS, output)


def _publish_destination(
    spark: SparkSession, data_dir: str, destination: str, output: str | None
) -> DataFrame:
    records = RECORD_BUILDERS[destination](Feeds.read(spark, data_dir).decisions())
    table = VersionedTable(
        spark,
        output or create_temp_folder(spark, destination),
        RECORD_SCHEMA,
        file_format="json",
    )
    published = table.add(records)
    table.hide_superseded()
    return published


def _decision_checksum() -> Column:
    """Return an order-independent checksum of the decision keys (``cause``, ``seq``)."""
    return bit_xor(xxhash64("cause", "seq"))


def _build_manifest(published: DataFrame) -> DataFrame:
    return published.groupBy("destination", "day").agg(
        count("*").alias("records"),
        count_distinct("car_key").alias("cars"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        _decision_checksum().alias("fingerprint"),
    )


def _check_complete(manifest: DataFrame, decisions: DataFrame) -> None:
    actual = manifest.agg(
        coalesce(F.sum("records"), lit(0)), bit_xor("fingerprint")
    ).first()
    expected = decisions.agg(count("*"), _decision_checksum()).first()
    if tuple(actual) != tuple(expected):
        raise IncompleteOutputError(
            f"{actual[0]} published records do not match the {expected[0]} decisions"
        )


def _compare_decisions(
    cars: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    # A left join is enough: adding a request never removes a decision, so every row in ``before`` has a match.
    joined = after.join(
        before.select("cause", "seq", col("outcome").alias("earlier")),
        ["cause", "seq"],
        "left",
    )
    per_car = joined.groupBy("car_key").agg(
        count("earlier").alias("decisions_before"),
        count("*").alias("decisions_after"),
        count_if(col("earlier") != col("outcome")).alias("changed_outcomes"),
        max_by(struct("renter_name", "is_reserved"), struct("seq", "cause")).alias(
            "last"
        ),
    )
    return cars.join(per_car, "car_key", "left").select("*", "last.*").fillna(0)
