"""Batch jobs that run against a ledger: incremental loads, backfills, restores and fail-fast runs."""

from __future__ import annotations

import time
from contextlib import suppress
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unix_millis, when

from fleetledger.functions.outcomes import CATALOG, REQUEST, is_flag_set
from fleetledger.functions.times import time_literal
from fleetledger.operators.decisions import STATE_COLUMNS
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.sources.exports import BACKUP_LOG, read_backup, table_path
from fleetledger.sources.outputs import FileOutputs
from fleetledger.sources.tables import BatchTable, save_table
from fleetledger.sources.validation import BadRecordError, first_fatal_error, is_fatal
from fleetledger.sources.workspace import materialize, create_temp_folder


def run_load(ledger: Ledger, feeds: Feeds, below: int | None = None) -> None:
    """Incrementally load new records into the ledger, with ``below`` as an optional exclusive ``seq`` bound.

    Files seen by the previous load are filtered to records past the ledger's high-water mark, and
    that predicate is pushed down to the scan. New and modified files are read in full, so a
    late-arriving record is still processed, after the higher ``seq`` values already loaded.
    """
    loads = BatchTable(ledger.spark, f"{ledger.folder}/loads", schema="")
    high_water_marks = ledger.progress()
    last_load = loads.latest_note()
    seq = col("seq")
    logs = {REQUEST: feeds.requests, CATALOG: feeds.catalog}
    current_load = {
        "began_ms": time.time_ns() // 10**6,
        **{feed: records.inputFiles() for feed, records in logs.items()},
    }

    def get_new_records(feed: str) -> DataFrame:
        in_range = logs[feed] if below is None else logs[feed].where(seq < below)
        if feed not in high_water_marks:
            return in_range
        late_records = _filter_to_new_files(logs[feed], last_load, feed).where(
            seq <= high_water_marks[feed]
        )
        return in_range.where(seq > high_water_marks[feed]).union(late_records)

    ledger.apply(Feeds(get_new_records(REQUEST), get_new_records(CATALOG)).checked())
    loads.commit(None, loads.next_number(), current_load)


def backfill(ledger: Ledger, feeds: Feeds, live_from: datetime) -> int | None:
    """Load historical records and return the cutover ``seq`` at which streaming should start.

    The cutover is the lowest ``seq`` logged at or after ``live_from``. If there is none, all records
    are loaded and ``None`` is returned.
    """
    (cutover_seq,) = (
        feeds.records()
        .where(col("logged_at") >= time_literal(live_from))
        .agg(F.min("seq"))
        .first()
    )
    run_load(ledger, feeds, below=cutover_seq)
    return cutover_seq


def decisions_by_phase(ledger: Ledger, cutover_seq: int | None) -> DataFrame:
    """Return the ledger's decisions with a ``phase`` column marking each as :func:`backfill` or live."""
    is_live = col("seq") >= lit(cutover_seq).cast("long")
    return ledger.decisions().withColumn(
        "phase", when(is_live, "live").otherwise("backfill")
    )


def known_cars(ledger: Ledger) -> DataFrame:
    """Return every car seen in either feed, with its listing, stored request, state and decision count."""
    return (
        ledger.cars.read().withColumn("listed", is_flag_set("listed")).drop("message")
    )


def bookable_cars(ledger: Ledger) -> DataFrame:
    """Return every car seen in the catalog, with its state and whether it can currently be reserved."""
    listed = col("listed")
    bookable = (listed & ~is_flag_set("is_reserved")).alias("bookable")
    return (
        ledger.cars.read()
        .where(listed.isNotNull())
        .select("car_key", listed, bookable, *STATE_COLUMNS, "message")
    )


def resume_from_saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore a stopped service's state stores from backup, then process both feeds from that state.

    The final state is saved as a backup log in ``output/saved_state`` for the next restore.
    """
    output = output or create_temp_folder(spark, "takeover")
    ledger = Ledger(spark, output, clock=REPLAY_CLOCK, strict=False)
    ledger.restore(read_backup(spark, table_path(data_dir, BACKUP_LOG)))
    run_load(ledger, Feeds.read(spark, data_dir))
    save_table(ledger.backup(), f"{output}/{BACKUP_LOG}")
    return ledger.decisions()


def stop_at_bad_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run in strict mode, publishing up to the first fatal record, and report progress per feed."""
    output = output or create_temp_folder(spark, "strict")
    feeds = Feeds.read(spark, data_dir)
    ledger = Ledger(
        spark, output, FileOutputs.under(spark, output), REPLAY_CLOCK, strict=True
    )
    # Find the first fatal record up front so that the load can skip everything after it.
    validation_results = materialize(
        feeds.checked().select("feed", "seq", "reason").distinct()
    )
    fatal_error = first_fatal_error(validation_results)
    with suppress(BadRecordError):
        run_load(
            ledger, feeds.where(col("seq") <= fatal_error.seq) if fatal_error else feeds
        )
    return _progress_report(validation_results, ledger, fatal_error)


def _filter_to_new_files(records: DataFrame, last_load: dict, feed: str) -> DataFrame:
    """Return records from files added or modified since ``last_load``, or all records if that is unknown."""
    if not last_load:
        return records
    try:
        file_metadata = records.metadataColumn("_metadata")
    except AnalysisException:
        return records
    new_file_names = [
        path.rpartition("/")[2]
        for path in set(records.inputFiles()) - set(last_load[feed])
    ]
    is_modified = (
        unix_millis(file_metadata["file_modification_time"]) >= last_load["began_ms"]
    )
    return records.where(file_metadata["file_name"].isin(new_file_names) | is_modified)


def _progress_report(
    validation_results: DataFrame, ledger: Ledger, stop: BadRecordError | None
) -> DataFrame:
    is_processed = stop.is_preceded_by() if stop else lit(True)
    record_counts = validation_results.groupBy("feed").agg(
        count("*").alias("records"),
        count_if(is_processed).alias("processed"),
        count_if(~is_processed).alias("pending"),
        count_if(is_fatal()).alias("fatal_records"),
    )
    decision_counts = (
        ledger.decisions()
        .groupBy(col("cause").alias("feed"))
        .agg(count("*").alias("decisions"))
    )
    single_row = record_counts.sparkSession.range(1, numPartitions=1)
    feed_names = single_row.select(explode(lit([REQUEST, CATALOG])).alias("feed"))
    feed, seq, reason = (
        (stop.feed, stop.seq, stop.reason) if stop else (None, None, None)
    )
    is_failed_feed = col("feed") == lit(feed)
    return (
        feed_names.join(record_counts, "feed", "left")
        .join(decision_counts, "feed", "left")
        .fillna(0)
        .withColumn("stop_seq", when(is_failed_feed, lit(seq).cast("long")))
        .withColumn("stop_reason", when(is_failed_feed, lit(reason).cast("string")))
    )
