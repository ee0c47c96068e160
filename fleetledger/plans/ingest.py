"""Jobs that ingest raw logs into typed tables. Each job writes its table and returns the saved data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetledger.plans.feeds import Feeds
from fleetledger.sources.archives import (
    decode_changes,
    parse_rejections,
    filter_readable_changes,
)
from fleetledger.sources.backups import restore_cars
from fleetledger.sources.exports import (
    BACKUP_LOG,
    CATALOG_LOG,
    EXCEPTION_LOG,
    RENTED_LOG,
    REQUEST_LOG,
    read_backup,
    read_table,
    repartition_if_small,
    table_path,
)
from fleetledger.sources.tables import save_table
from fleetledger.sources.validation import (
    check_catalog,
    check_requests,
    parse_once,
    invalid_records,
    valid_records,
)
from fleetledger.sources.workspace import (
    materialize,
    create_temp_folder,
    short_lived_steps,
)


def save_quarantine(validated_df: DataFrame, path: str | None) -> DataFrame:
    """Save the invalid records, partitioned by feed and reason."""
    return save_table(
        invalid_records(validated_df), path, partition_by=["feed", "reason"]
    )


def ingest_feed(validated_df: DataFrame, output: str, strict: bool = True) -> DataFrame:
    """Save a feed's valid records to ``output/records`` and its invalid records to ``output/quarantine``.

    With ``strict``, a fatal record fails the job and nothing is saved.
    """
    with short_lived_steps():
        validated_df = parse_once(validated_df)
        valid_df = valid_records(validated_df, strict).drop("feed").distinct()
        saved_df = save_table(valid_df, f"{output}/records")
        save_quarantine(validated_df, f"{output}/quarantine")
    return saved_df


def ingest_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the request feed into a typed table, quarantining invalid records."""
    validated_df = check_requests(
        repartition_if_small(read_table(spark, data_dir, REQUEST_LOG))
    )
    return ingest_feed(
        validated_df, output or create_temp_folder(spark, "requests"), strict=False
    )


def ingest_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalog feed into a typed table of listings and deletes, quarantining invalid records."""
    validated_df = check_catalog(
        repartition_if_small(read_table(spark, data_dir, CATALOG_LOG))
    )
    return ingest_feed(
        validated_df, output or create_temp_folder(spark, "catalog"), strict=False
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid records of both feeds, unmodified and with the failure reason."""
    return save_quarantine(Feeds.read(spark, data_dir).checked(), output)


def restore_saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the backup log of the service's state stores into one typed row per car."""
    return save_table(
        restore_cars(read_backup(spark, table_path(data_dir, BACKUP_LOG))), output
    )


def ingest_rented_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the published reservations and releases into a typed table, quarantining malformed records."""
    output = output or create_temp_folder(spark, "changes")
    raw_df = repartition_if_small(read_table(spark, data_dir, RENTED_LOG))
    with short_lived_steps():
        malformed_payload = when(~col("readable"), col("payload"))
        changes_df = materialize(
            decode_changes(raw_df).withColumn("payload", malformed_payload),
            ["readable"],
        )
        save_table(
            changes_df.where(~col("readable")).select(*raw_df.columns).distinct(),
            f"{output}/quarantine",
        )
        return save_table(
            filter_readable_changes(changes_df).distinct(), f"{output}/records"
        )


def parse_exception_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the outcome, user, model and blocking renter from the published rejections."""
    rejections_df = parse_rejections(
        repartition_if_small(read_table(spark, data_dir, EXCEPTION_LOG))
    )
    return save_table(rejections_df.dropDuplicates(["seq"]), output)
