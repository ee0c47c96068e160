"""CLI tests using a few records in each file format."""

from unittest.mock import Mock

import pytest

from fleetledger.cli import main
from fleetledger.sources.outputs import DailyOutputs, FileOutputs
from fleetledger.sources.tables import load_table
from fleetledger.streaming.live_tables import LiveCatalog
from tests.comparison import assert_same_rows
from tests.samples import CANCEL, LISTING, Record, at, create_log_df, request_json

REQUESTS = [
    Record(1, "", request_json("ana", "RESERVE", at(1))),
    Record(2, "", request_json("bo", "RESERVE", "2024-03-10 01:32:00")),
    Record(3, "", request_json("ana", CANCEL, at(3))),
]
ACCEPTED = [(1, "rented_cars"), (3, "rented_cars")]


@pytest.fixture
def run(spark, tmp_path):
    """Run a service command with outputs and state in one directory, and return its exit code and published rows."""

    def run_command(command, *options, file_format="parquet", folder="run"):
        for feed, records in {
            "requests": REQUESTS,
            "catalog": [Record(0, "", LISTING)],
        }.items():
            create_log_df(spark, records).write.mode("ignore").format(file_format).save(
                str(tmp_path / feed)
            )
        paths = {
            "requests": "requests",
            "catalog": "catalog",
            "state": f"{folder}/state",
        }
        paths |= {
            "rented-cars": f"{folder}/rented_cars",
            "user-exceptions": f"{folder}/user_exceptions",
        }
        path_args = [f"--{option}={tmp_path / path}" for option, path in paths.items()]
        exit_code = main(
            [
                command,
                *path_args,
                f"--format={file_format}",
                "--clock=2030-01-01T00:00:00",
                *options,
            ]
        )
        sink_cls = DailyOutputs if command in ("replay", "repair") else FileOutputs
        published_df = sink_cls.under(spark, str(tmp_path / folder)).read()
        return exit_code, sorted(published_df.select("seq", "destination").collect())

    return run_command


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_serve(run, file_format):
    assert run("serve", "--quarantine", "--finish", file_format=file_format) == (
        0,
        ACCEPTED,
    )


def test_strict_stream_reports_bad_record(run, caplog):
    assert run("serve", "--joint-order") == (1, ACCEPTED[:1])
    assert "feed request at seq 2: bad_time (use --quarantine" in caplog.text


def test_serve_forwards_client_settings(run, monkeypatch):
    mock_start = Mock()
    monkeypatch.setattr("fleetledger.cli.BrokerService.start", mock_start)
    # The address and settings are placeholders; no connection is made.
    run(
        "serve",
        "--kafka=broker.invalid:9092",
        "--client-setting=acks=1",
        "--client-setting=client.id=a=b",
    )
    broker = mock_start.call_args.args[0]
    assert (broker.servers, broker.client_settings) == (
        "broker.invalid:9092",
        {"acks": "1", "client.id": "a=b"},
    )


def test_replay_and_repair(run):
    assert run("replay") == (1, [])
    assert run("replay", "--quarantine") == (0, ACCEPTED)
    assert run("repair") == (0, sorted([*ACCEPTED, (2, "user_exceptions")]))


def test_load_backup_and_restore(run, tmp_path):
    assert run("load", "--below=2") == (0, ACCEPTED[:1])
    assert main(["backup", f"--state={tmp_path}/run/state", f"{tmp_path}/backup"]) == 0
    assert (
        main(["restore", f"--state={tmp_path}/next/state", f"{tmp_path}/backup"]) == 0
    )
    # The restored car is reserved, so both the replay triggered by the listing and the request itself are rejected.
    assert run("load", folder="next") == (
        1,
        [(0, "user_exceptions"), (1, "user_exceptions")],
    )


def test_ingest_follow_and_query(spark, awkward_dir, tmp_path):
    create_log_df(spark, [Record(0, "car", LISTING)]).write.parquet(
        f"{tmp_path}/catalog"
    )
    assert main(["ingest", "catalog", f"{tmp_path}/catalog", f"{tmp_path}/typed"]) == 0
    assert load_table(spark, f"{tmp_path}/typed/records").count() == 1
    assert (
        main(["follow", "catalog", f"{tmp_path}/catalog", f"--state={tmp_path}/live"])
        == 0
    )
    assert_same_rows(
        LiveCatalog(spark, f"{tmp_path}/live").read(),
        [("car", 0, "Roadster", False, None)],
    )
    for query_name in ("catalog_table", "catalog_history"):
        assert (
            main(
                ["query", query_name, awkward_dir, f"--output={tmp_path}/{query_name}"]
            )
            == 0
        )
        assert not load_table(spark, f"{tmp_path}/{query_name}").isEmpty()
