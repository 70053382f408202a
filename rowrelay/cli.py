"""Replicate a table from a settings file, maintain keyed tables, and run the built-in jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from rowrelay.operators.inference import NoMessagesError
from rowrelay.plans.catalog import discover_jobs, get_job_summary
from rowrelay.settings import ReplicationJob, SettingsError, watch
from rowrelay.sinks.keyed_table import KeyedTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for unusable settings or tables."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SettingsError, NoMessagesError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowrelay", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    settings_commands = {
        "check": _check,
        "create": _create,
        "watch": _watch,
        "replicate": _replicate,
    }
    for name, command in settings_commands.items():
        add_command(name, command).add_argument(
            "settings", type=Path, help="a JSON settings file"
        )
    for name, command in {
        "show": _show,
        "compact": _compact,
        "rebucket": _rebucket,
    }.items():
        add_command(name, command).add_argument(
            "table", help="the folder of a keyed table"
        )
    subparsers.choices["create"].add_argument(
        "--replace",
        action="store_true",
        help="have a connector overwrite a table of that name",
    )
    subparsers.choices["watch"].add_argument(
        "--preview",
        type=int,
        metavar="ROWS",
        help="show only so many rows of each batch",
    )
    subparsers.choices["rebucket"].add_argument("buckets", type=int)

    add_command("jobs", _jobs)
    describe_parser = add_command("describe", _describe)
    run_parser = add_command("run", _run)
    for subparser in (describe_parser, run_parser):
        subparser.add_argument(
            "job", choices=discover_jobs(), metavar="job", help="see `jobs`"
        )
    run_parser.add_argument(
        "data_dir", help="the folder that holds the job's Parquet tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, instead of showing it"
    )
    run_parser.add_argument(
        "--work-dir", help="where a streaming job keeps its state; reuse it to resume"
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Get or create the session. Master, resources and connector packages come from spark-submit."""
    return (
        SparkSession.builder.appName("rowrelay")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _load_settings(arguments: argparse.Namespace) -> dict:
    try:
        return json.loads(arguments.settings.read_text("utf-8"))
    except ValueError as error:
        raise SettingsError([f"{arguments.settings} is not JSON: {error}"]) from error


def _build_job(arguments: argparse.Namespace) -> ReplicationJob:
    return ReplicationJob(_get_spark_session(), _load_settings(arguments))


def _check(arguments: argparse.Namespace) -> None:
    """Validate the settings and print the target schema without writing anything."""
    print(_build_job(arguments).layout.declared_schema().treeString())


def _create(arguments: argparse.Namespace) -> None:
    """Create an empty target table, replacing any existing Parquet table."""
    _build_job(arguments).create_target(arguments.replace)


def _watch(arguments: argparse.Namespace) -> None:
    """Print a topic's messages, or the changes a job would apply. Only a source is required."""
    watch(_get_spark_session(), _load_settings(arguments), arguments.preview)


def _replicate(arguments: argparse.Namespace) -> None:
    """Replicate source changes to the target, resuming from the checkpoint."""
    _build_job(arguments).run()


def _show(arguments: argparse.Namespace) -> None:
    """Print a keyed table's definition and first rows."""
    snapshot = KeyedTable(_get_spark_session(), arguments.table).snapshot()
    layout = snapshot.layout
    print(
        f"version {snapshot.number}, key {list(layout.keys)}, {layout.buckets} bucket(s)"
    )
    snapshot.read().show(truncate=False)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a keyed table so that reads are plain scans. Stop its writer first."""
    KeyedTable(_get_spark_session(), arguments.table).compact()


def _rebucket(arguments: argparse.Namespace) -> None:
    """Rewrite a keyed table with a different number of buckets. Stop its writer first."""
    KeyedTable(_get_spark_session(), arguments.table).rebucket(arguments.buckets)


def _jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:<34}{get_job_summary(job)}" for name, job in discover_jobs().items()
        )
    )


def _describe(arguments: argparse.Namespace) -> None:
    """Describe a built-in job's purpose and output."""
    print(inspect.getdoc(discover_jobs()[arguments.job]))


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job."""
    job = discover_jobs()[arguments.job]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SettingsError(
            [f"{arguments.job} keeps no state, and so takes no --work-dir"]
        )
    result_df = job(_get_spark_session(), arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)
