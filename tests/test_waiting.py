"""Tests that the reorder buffer produces decisions in merged feed order, even when one feed lags."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fleetledger.cli import main
from fleetledger.plans.feeds import REPLAY_CLOCK, Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.plans.waiting import ReorderBuffer
from fleetledger.sources.validation import BadRecordError
from tests import one_by_one
from tests.comparison import assert_same_rows
from tests.samples import CANCEL, LISTING, Record, at, create_log_df, request_json


def create_batch_df(spark, requests=(), catalog=()):
    return (
        Feeds(create_log_df(spark, requests), create_log_df(spark, catalog))
        .records()
        .coalesce(2)
    )


def create_single_partition_batch_df(spark, requests=(), catalog=()):
    return create_batch_df(spark, requests, catalog).withColumn("partition_no", lit(3))


def create_large_requests_df(spark):
    # Synthetic payloads: 10 MB of hex digits that do not compress.
    column_exprs = [
        "id AS seq",
        "'car' AS car_key",
        "sha2(string(id), 512) AS payload",
        "localtimestamp() AS logged_at",
    ]
    return spark.range(80_000, numPartitions=1).selectExpr(
        "'request' AS feed", *column_exprs
    )


def max_row_group_rows(files):
    return max(
        len(file.read_row_group(index))
        for file in map(pq.ParquetFile, files)
        for index in range(file.num_row_groups)
    )


def test_buffered_records_use_small_row_groups_for_parallel_decoding(spark, tmp_path):
    ReorderBuffer(Ledger(spark, str(tmp_path))).admit(create_large_requests_df(spark))
    assert max_row_group_rows((tmp_path / "waiting").rglob("*.parquet")) < 20_000


def test_hot_topic_partition_uses_small_row_groups_for_parallel_decoding(
    spark, tmp_path, monkeypatch
):
    ledger = Ledger(spark, str(tmp_path), partitioned=True)
    row_group_sizes = []

    def record_row_group_size(validated_df):
        row_group_sizes.append(
            max_row_group_rows(
                urlparse(file).path for file in validated_df.inputFiles()
            )
        )

    monkeypatch.setattr(ledger, "apply", record_row_group_size)
    listing_df = create_single_partition_batch_df(
        spark, catalog=[Record(0, "car", LISTING)]
    )
    ReorderBuffer(ledger).admit(
        listing_df.unionByName(
            create_large_requests_df(spark).withColumn("partition_no", lit(3))
        )
    )
    assert len(row_group_sizes) == 1 and row_group_sizes[0] < 20_000


def test_decisions_follow_merged_order_when_either_feed_lags(spark, tmp_path):
    requests = [
        Record(seq, "car", request_json("ana", ["RESERVE", CANCEL][seq % 2], at(seq)))
        for seq in range(2, 32)
    ]
    catalog = [
        Record(0, "car", LISTING),
        Record(12, "car", None),
        Record(20, "car", LISTING),
    ]
    expected = one_by_one.decide(requests, catalog)
    ledger = Ledger(spark, str(tmp_path), clock=REPLAY_CLOCK)
    for batch, watermark_seq in [
        ((requests[:3], catalog[:2]), 4),
        ((requests, []), 12),
        ((requests[-2:], catalog), 20),
    ]:
        ReorderBuffer(ledger).admit(create_batch_df(spark, *batch))
        assert_same_rows(
            ledger.decisions(),
            [decision for decision in expected if decision.seq <= watermark_seq],
        )
    with pytest.raises(ValueError, match="records that wait"):
        main(["backup", f"--state={tmp_path}", f"{tmp_path}/backup"])
    for _ in range(2):
        ReorderBuffer(ledger).finish()
    assert_same_rows(ledger.decisions(), expected)


def test_topic_request_is_buffered_until_catalog_passes_its_timestamp(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), clock=REPLAY_CLOCK, partitioned=True)
    request = Record(0, "car", request_json("ana", "RESERVE", at(5)), at(5))
    ReorderBuffer(ledger).admit(
        create_single_partition_batch_df(
            spark, [request], [Record(7, "car", LISTING, at(5))]
        )
    )
    # The delete has an earlier timestamp, but is merged at the timestamp of the preceding listing.
    ReorderBuffer(ledger).admit(
        create_single_partition_batch_df(
            spark, [request], [Record(8, "car", None, at(1))]
        )
    )
    ReorderBuffer(ledger).finish()
    assert ledger.decisions().isEmpty()
    assert_same_rows(
        ledger.cars.read().select("partition_no", "listed", "user_name"),
        [(3, False, "ana")],
    )
    with pytest.raises(ValueError, match="by partition"):
        Ledger(spark, str(tmp_path))


def test_strict_topic_service_fails_at_first_bad_record_in_merged_order(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), clock=REPLAY_CLOCK, partitioned=True)
    # The malformed payload is synthetic test data.
    requests = [
        Record(0, "car", request_json("ana", "RESERVE", at(1)), at(1)),
        Record(1, "car", "{", at(2)),
    ]
    catalog = [Record(90, "car", LISTING, at(0)), Record(91, "car", LISTING, at(3))]
    with pytest.raises(BadRecordError, match="feed request at seq 1: bad_json"):
        ReorderBuffer(ledger).admit(
            create_single_partition_batch_df(spark, requests, catalog)
        )
    assert_same_rows(
        ledger.decisions().select("seq", "outcome", "decision"), [(0, "RESERVED", 1)]
    )
