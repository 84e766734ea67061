"""Command-line interface. Each job is a subcommand whose options are derived from the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.jobs import archive, daily_report, full_run, minute_table, topic, upkeep
from fleetgauge.plans.catalog import list_queries, run_query
from fleetgauge.session import build_session, build_s3_settings
from fleetgauge.settings import Settings, load_settings
from fleetgauge.sources.topic import EARLIEST, LATEST, Topic, parse_topic
from fleetgauge.streaming import (
    alerts,
    landing,
    report_refresh,
    running_tables,
    windowed,
)
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams

COMMANDS: dict[str, Callable] = {
    "run": full_run.run_all,
    "streams": topic.run_streams,
    "land": landing.start_raw_landing,
    "minutes": windowed.start_minute_aggregates,
    "report": daily_report.write_daily_report,
    "land-and-report": daily_report.land_and_report,
    "refresh-report": report_refresh.start_report_refresh,
    "check-minutes": minute_table.check_minute_table,
    "publish": topic.publish_archive,
    "land-takeover": landing.start_takeover_landing,
    "land-evolving": landing.start_evolving_landing,
    "land-dedup": landing.start_dedup_landing,
    "land-quarantine": landing.start_quarantined_landing,
    "contract-gate": landing.start_contract_gate,
    "sliding-means": windowed.start_sliding_means,
    "sessions": windowed.start_sessions,
    "corrected-minutes": running_tables.start_corrected_minutes,
    "latest-state": running_tables.start_latest_state,
    "running-p95": running_tables.start_running_p95,
    "input-rate": running_tables.start_input_rate,
    "alert-error-rate": windowed.start_error_rate_alerts,
    "alert-baseline": alerts.start_baseline_alerts,
    "alert-escalation": alerts.start_escalations,
    "alert-silence": alerts.start_silence_alerts,
    "backfill-minutes": minute_table.backfill_minutes,
    "correct-minutes": minute_table.correct_minutes,
    "repair-minutes": minute_table.repair_minutes,
    "recover": topic.recover_damaged,
    "merge": archive.merge_replay,
    "compact": archive.compact_archive,
    "expire": archive.expire_readings,
    "found-archive": upkeep.found_archive,
    "upkeep": upkeep.keep_up,
    "list-obsolete": upkeep.list_obsolete,
    "summarise": archive.summarise_durations,
    "query": run_query,
}

# The only command that does not need a SparkSession.
LIST_QUERIES = "queries"


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# ``add_argument`` kwargs by parameter annotation. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": parse_instant},
    Sequence[str]: {"nargs": "*"},
    Topic: {"type": parse_topic},
    Settings: {"type": load_settings},
}

# Help text for options shared by several commands. Other options are covered by their command's description.
_OPTION_HELP = {
    "settings": "a YAML, TOML or JSON file that names the topic and the folders",
    "topic": "kafka://host:port/name, or a Parquet folder of messages; options may follow as ?key=value",
    "archive": "the folder of the raw archive",
    "minute_table": "the folder of the minute table",
    "output": "the folder to write",
    "quarantine": "the folder for what is set aside",
    "checkpoint": "a folder for the stream's progress, used by no other job",
    "trigger": f"the time between batches, or {AVAILABLE_NOW} to catch up and stop",
    "start": f"where the very first start begins, {LATEST} or {EARLIEST}",
    "lateness": "how long after the newest event a window stays open",
    "fold_every": "after how many batches their changes are folded into the table's base",
    "min_events": "a device-day needs more distinct readings than this",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fleetgauge", description="Analytics for device telemetry on Spark."
    )
    parser.add_argument("--s3-endpoint", help="endpoint for s3a:// paths")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation, {}
            ) | _get_default_and_help_kwargs(parameter)
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    subparsers.add_parser(LIST_QUERIES, help=inspect.getdoc(list_queries))
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and wait for any streaming queries it starts."""
    job = COMMANDS[args.command]
    result = job(
        spark,
        **{
            option.name: getattr(args, option.name)
            for option in _get_job_parameters(job)
        },
    )
    if isinstance(result, StreamingQuery):
        await_streams([result])
    elif isinstance(result, list):
        await_streams(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, build the session and run the command."""
    args = build_parser().parse_args(argv)
    if args.command == LIST_QUERIES:
        list_queries()
        return
    spark_conf = build_s3_settings(args.s3_endpoint) if args.s3_endpoint else {}
    spark_conf.update(setting.split("=", 1) for setting in args.conf)
    with build_session(f"fleetgauge-{args.command}", spark_conf) as spark:
        run(spark, args)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _get_default_and_help_kwargs(parameter: inspect.Parameter) -> dict:
    help_text = _OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        return {"required": True, "help": help_text}
    return {"default": parameter.default, "help": f"{help_text} (default: %(default)s)"}
