"""Recover lost car state from the two published feeds after the original requests have expired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from fleetledger.functions.json_text import read_fields
from fleetledger.functions.outcomes import ALREADY_YOURS, NOT_RESERVED
from fleetledger.operators.decisions import STATE_COLUMNS
from fleetledger.sources.archives import UNPARSED, decode_changes, parse_rejections
from fleetledger.sources.backups import STATE_STORE, state_payload
from fleetledger.sources.exports import (
    BACKUP_LOG,
    EXCEPTION_LOG,
    RENTED_LOG,
    read_table,
    repartition_if_small,
)
from fleetledger.sources.tables import save_table
from fleetledger.sources.workspace import (
    materialize,
    create_temp_folder,
    short_lived_steps,
)


def decode_outputs(changes_df: DataFrame, rejections_df: DataFrame) -> DataFrame:
    """Decode and union both raw published feeds, adding ``is_rejection`` and ``readable`` flags."""
    is_readable = (col("outcome") != UNPARSED) & col("date_time").isNotNull()
    parsed_rejections_df = parse_rejections(
        rejections_df, with_payload=True
    ).withColumn("readable", is_readable)
    records_df = decode_changes(changes_df).unionByName(
        parsed_rejections_df, allowMissingColumns=True
    )
    return records_df.withColumn("is_rejection", col("outcome").isNotNull())


def last_known_states(records_df: DataFrame) -> DataFrame:
    """Return each car's state as of its latest readable record, with ``evidence`` showing how it was derived.

    A ``change`` contains the full state. A rejection only implies the reserved flag, renter and timestamp. That state
    is ``confirmed`` if it matches the car's latest change, which then supplies the model, and ``inferred`` otherwise.
    """
    is_rejection = col("is_rejection")
    change = col("change")
    rejection = col("rejection")
    implied_renter = when(col("outcome") == ALREADY_YOURS, col("user_name")).otherwise(
        col("renter_name")
    )
    implied_state = [
        implied_renter.alias("renter_name"),
        (col("outcome") != NOT_RESERVED).alias("is_reserved"),
        "date_time",
    ]
    latest_by_car = records_df.where("readable").groupBy("car_key")
    latest_by_car = latest_by_car.agg(
        F.max(when(~is_rejection, struct("seq", *STATE_COLUMNS))).alias("change"),
        F.max(when(is_rejection, struct("seq", *implied_state, "payload"))).alias(
            "rejection"
        ),
    )
    # Break ties on ``seq`` by treating the rejection as the later record.
    latest_is_rejection = rejection.isNotNull() & ~(
        change["seq"] > rejection["seq"]
    ).eqNullSafe(True)
    renter_matches, reserved_matches, time_matches = (
        change[name].eqNullSafe(rejection[name]) for name in STATE_COLUMNS[1:]
    )
    evidence = (
        when(~latest_is_rejection, "change")
        .when(renter_matches & reserved_matches & time_matches, "confirmed")
        .otherwise("inferred")
    )
    seq, *state_columns = (
        when(latest_is_rejection, rejection[name]).otherwise(change[name]).alias(name)
        for name in ("seq", *STATE_COLUMNS[1:])
    )
    return latest_by_car.select(
        "car_key",
        seq,
        when(evidence != "inferred", change["car_model"]).alias("car_model"),
        *state_columns,
        when(
            latest_is_rejection,
            read_fields(rejection["payload"], ["message"])["message"],
        ).alias("message"),
        evidence.alias("evidence"),
    )


def rebuild_state_from_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every car's state from the two archives, quarantining malformed records.

    The states are also saved as a backup log in ``output/saved_state``, from which a ledger can be restored.
    """
    output = output or create_temp_folder(spark, "recovery")
    archive_dfs = (
        repartition_if_small(read_table(spark, data_dir, name))
        for name in (RENTED_LOG, EXCEPTION_LOG)
    )
    with short_lived_steps():
        records_df = materialize(decode_outputs(*archive_dfs), ["readable"])
        malformed_df = records_df.where(~col("readable")).select(
            "is_rejection", "seq", "car_key", "payload", "logged_at"
        )
        save_table(malformed_df.distinct(), f"{output}/quarantine")
        states_df = save_table(last_known_states(records_df), f"{output}/states")
    backup_df = states_df.select(
        monotonically_increasing_id().alias("seq"),
        lit(STATE_STORE).alias("store_name"),
        "car_key",
        state_payload().alias("payload"),
    )
    save_table(backup_df, f"{output}/{BACKUP_LOG}")
    return states_df
