"""The command line: one command for each way of running the service, and one for all the queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetledger.models import (
    abuse,
    conflicts,
    forecast,
    hold_duration,
    recommendations,
    segments,
)
from fleetledger.plans import ingest, recovery, replay, service_runs, stages
from fleetledger.plans.feeds import Feeds
from fleetledger.plans.ledger import Ledger
from fleetledger.plans.waiting import ReorderBuffer
from fleetledger.reports import (
    availability,
    demand,
    estimates,
    fleet,
    networks,
    quality,
    rentals,
    side_effects,
)
from fleetledger.session import get_session
from fleetledger.sources.brokers import KafkaBroker
from fleetledger.sources.exports import read_backup, read_log, stream_log
from fleetledger.sources.outputs import DailyOutputs, FileOutputs
from fleetledger.sources.tables import save_table
from fleetledger.sources.validation import BadRecordError, check_catalog, check_requests
from fleetledger.streaming import alerts, live_tables, sessions
from fleetledger.streaming.service import BrokerService, FolderService

_LOG = logging.getLogger("fleetledger")

_PIPELINE_MODULES = [stages, ingest, replay, recovery, service_runs]
_REPORT_MODULES = [
    fleet,
    demand,
    availability,
    side_effects,
    quality,
    rentals,
    estimates,
    networks,
]
_MODEL_MODULES = [conflicts, hold_duration, forecast, recommendations, segments, abuse]
_FEED_VALIDATORS = {"requests": check_requests, "catalog": check_catalog}
_STREAM_JOBS = {
    "request-landing": live_tables.RequestLanding,
    "catalog": live_tables.LiveCatalog,
    "last-request": live_tables.LiveRequests,
    "hourly-demand": live_tables.HourlyDemand,
    "user-holdings": live_tables.UserHoldings,
    "user-sessions": sessions.UserSessions,
    "rejection-bursts": alerts.RejectionBursts,
    "overdue-rentals": alerts.OverdueRentals,
    "release-notices": alerts.ReleaseNotices,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    _LOG.setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or get_session(), arguments)
    except (BadRecordError, PySparkException) as failure:
        stop = BadRecordError.behind(failure)
        if stop is None:
            raise
        _LOG.error("%s (use --quarantine to set such records aside)", stop)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``(spark, data_dir)`` in the query modules, by name."""
    return {
        name: function
        for module in _PIPELINE_MODULES + _REPORT_MODULES + _MODEL_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a query, report or model on a data folder and show its first rows."""
    query = discover_queries()[arguments.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, arguments.data_dir, output=arguments.output)
    elif arguments.output:
        result = save_table(query(spark, arguments.data_dir), arguments.output)
    else:
        result = query(spark, arguments.data_dir)
    result.show()


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load one raw feed into a typed table and a quarantine."""
    checked = _FEED_VALIDATORS[arguments.feed](
        read_log(spark, arguments.source, arguments.format)
    )
    ingest.ingest_feed(checked, arguments.output, arguments.strict)


def _replay(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the decisions and both outputs from whole exported feeds."""
    job = replay.Replay(spark, arguments.state)
    job.decide(_read_feeds(spark, arguments), arguments.clock, arguments.strict)
    job.publish(
        DailyOutputs(spark, arguments.rented_cars, arguments.user_exceptions)
    ).show()


def _repair(spark: SparkSession, arguments: Namespace) -> None:
    """Readmit a replay's requests with misformatted times, and publish its outputs again."""
    job = replay.Replay(spark, arguments.state)
    job.repair(_read_feeds(spark, arguments), arguments.clock).show()
    job.publish(DailyOutputs(spark, arguments.rented_cars, arguments.user_exceptions))


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Decide the records that are new since the last load, on top of the stored state."""
    outputs = FileOutputs(spark, arguments.rented_cars, arguments.user_exceptions)
    ledger = Ledger(spark, arguments.state, outputs, arguments.clock, arguments.strict)
    service_runs.run_load(ledger, _read_feeds(spark, arguments), arguments.below)
    _LOG.info("processed up to %s", ledger.progress())


def _restore(spark: SparkSession, arguments: Namespace) -> None:
    """Begin a new state folder from a backup log."""
    Ledger(spark, arguments.state).restore(read_backup(spark, arguments.backup))


def _backup(spark: SparkSession, arguments: Namespace) -> None:
    """Write a state folder's cars as a backup log, to a path that does not exist yet."""
    ledger = Ledger(spark, arguments.state)
    if not ReorderBuffer(ledger).is_empty():
        raise ValueError(
            f"a backup would lose the records that wait in {arguments.state}; serve --finish decides them"
        )
    ledger.backup().write.parquet(arguments.backup)


def _serve(spark: SparkSession, arguments: Namespace) -> None:
    """Run the service as a stream, between four folders or, with --kafka, four topics."""
    names = (
        "requests",
        "catalog",
        "rented_cars",
        "user_exceptions",
        "state",
        "clock",
        "strict",
    )
    settings = {name: getattr(arguments, name) for name in names}
    if arguments.kafka:
        service = BrokerService(**settings)
        host = KafkaBroker(spark, arguments.kafka, dict(arguments.client_setting))
    else:
        settings |= {
            "file_format": arguments.format,
            "joint_order": arguments.joint_order,
        }
        service, host = FolderService(**settings), spark
    service.start(host, arguments.every).awaitTermination()
    if arguments.finish:
        service.finish(host)


def _follow(spark: SparkSession, arguments: Namespace) -> None:
    """Keep a table or an alert feed current from arriving files."""
    streams = [
        stream_log(spark, inbox, arguments.format, arguments.files_per_batch)
        for inbox in arguments.inbox
    ]
    job = _STREAM_JOBS[arguments.job](spark, arguments.state)
    job.start(*streams, every=arguments.every).awaitTermination()
    # The other jobs hold nothing back.
    if arguments.finish and isinstance(
        job, (alerts.RejectionBursts, alerts.ReleaseNotices)
    ):
        job.finish()


def _read_feeds(spark: SparkSession, arguments: Namespace) -> Feeds:
    return Feeds(
        *(
            read_log(spark, path, arguments.format)
            for path in (arguments.requests, arguments.catalog)
        )
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    files, strictness, state, service, schedule = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    files.add_argument(
        "--format",
        default="parquet",
        help="file format of the input logs: parquet, orc or json",
    )
    strictness.add_argument(
        "--quarantine",
        dest="strict",
        action="store_false",
        help="set unreadable records aside instead of stopping",
    )
    state.add_argument(
        "--state", required=True, help="folder for the job's tables and progress"
    )
    for name in ("--requests", "--catalog", "--rented-cars", "--user-exceptions"):
        service.add_argument(name, required=True)
    service.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="a fixed time to use instead of the UTC clock",
    )
    schedule.add_argument(
        "--every",
        type=_seconds,
        help="seconds between batches; without it, stop when caught up",
    )
    schedule.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: settle all that is held back",
    )

    parser = ArgumentParser(
        prog="fleetledger", description="Car reservation processing on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__, parents=options
        )
        added.set_defaults(run=run)
        return added

    serve = command(_serve, service, state, files, strictness, schedule)
    serve.add_argument(
        "--joint-order",
        action="store_true",
        help="the folders are filled in step, so nothing waits",
    )
    serve.add_argument("--kafka", metavar="SERVERS")
    serve.add_argument(
        "--client-setting",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    command(_load, service, state, files, strictness).add_argument(
        "--below", type=int, help="leave this seq and later"
    )
    command(_replay, service, state, files, strictness)
    command(_repair, service, state, files)
    command(_restore, state).add_argument("backup")
    command(_backup, state).add_argument("backup")
    ingest_command = command(_ingest, files, strictness)
    ingest_command.add_argument("feed", choices=_FEED_VALIDATORS)
    ingest_command.add_argument("source")
    ingest_command.add_argument("output")
    follow_command = command(_follow, state, files, schedule)
    follow_command.add_argument("job", choices=_STREAM_JOBS)
    follow_command.add_argument(
        "inbox",
        nargs="+",
        help="release-notices takes the changes, then the rejections",
    )
    follow_command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in batches of this size"
    )
    query_command = command(_query)
    query_command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_command.add_argument("data_dir")
    query_command.add_argument("--output", help="folder in which to keep the result")
    return parser
