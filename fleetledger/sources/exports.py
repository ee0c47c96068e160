"""Batch and streaming readers for exported message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.folders import Folder
from fleetledger.sources.workspace import estimated_bytes

# ``seq`` is the arrival order; rows with the same ``seq`` in one log are duplicates.
LOG_SCHEMA = "seq long, car_key string, payload string, logged_at timestamp_ntz"
# A topic dump is ordered only within each partition.
TOPIC_SCHEMA = "log_offset long, car_key string, payload string, logged_at timestamp_ntz, partition_no int"
PARTITION = "partition_no"
BACKUP_SCHEMA = "seq long, store_name string, car_key string, payload string"

# Table names within a data directory.
REQUEST_LOG = "car_requests"
CATALOG_LOG = "car_catalog"
RENTED_LOG = "rented_archive"
EXCEPTION_LOG = "exception_archive"
BACKUP_LOG = "saved_state"
REQUEST_TOPIC = "request_topic"
CATALOG_TOPIC = "catalog_topic"

_MIN_BYTES_PER_TASK = 256 << 10
_MIN_SCAN_BYTES = 4 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_log(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read an exported log. The file format must distinguish nulls from empty strings."""
    return spark.read.format(file_format).schema(LOG_SCHEMA).load(path, mode="FAILFAST")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the four logs in a data directory."""
    return read_log(spark, table_path(data_dir, table_name))


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read the backup log of the service's state stores."""
    return spark.read.schema(BACKUP_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read one of the two topic dumps in a data directory, using each record's offset as its ``seq``."""
    return (
        spark.read.schema(TOPIC_SCHEMA)
        .parquet(table_path(data_dir, topic))
        .withColumnRenamed("log_offset", "seq")
    )


def stream_log(
    spark: SparkSession,
    input_dir: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    schema: str = LOG_SCHEMA,
) -> DataFrame:
    """Stream the files that arrive in ``input_dir`` and its subdirectories, oldest first."""
    Folder(spark, input_dir).create()
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir, recursiveFileLookup=True, mode="FAILFAST")


def repartition_if_small(df: DataFrame, by: str = "seq") -> DataFrame:
    """Repartition an input whose scan is too small to use every core, so that parsing runs in more tasks."""
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions > 2 and size_bytes < num_cores * _MIN_SCAN_BYTES:
        return df.repartition(num_partitions, by)
    return df
