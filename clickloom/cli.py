"""Command-line interface: ``python -m clickloom <job> --source <source> [options]``.

Each job is exposed as a subcommand, with one option per keyword argument.
"""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from clickloom.jobs import Job, discover_jobs
from clickloom.session import create_spark_session
from clickloom.streaming.job import Pace
from clickloom.workspace import scratch_scope


def _integers(text: str) -> list[int]:
    return [int(item) for item in text.split(",")]


def _texts(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {},
    str | None: {},
    Sequence[int]: {"type": _integers, "metavar": "N,N,..."},
    Sequence[str]: {"type": _texts, "metavar": "A,B,..."},
    # Read from a file to keep passwords out of the process list.
    dict[str, str] | None: {"type": _json_file, "metavar": "JSON_FILE"},
}

# Help text for shared options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "start": "first time of the period; blank for none",
    "end": "last time of the period, or the first day after it; blank for none",
    "funnel": "page ids in order",
    "destination": "folder for the job's tables; reports also take a JDBC URL",
    "table": "name of the report table",
    "task_id": "id of this run, instead of a fresh UUID",
    "jdbc_options": "file with options for the database, such as user and password",
    "model": "folder for the trained model",
    "cutoff": "first day that the model must not learn from",
    "store": "folder for the stream's tables and checkpoints; reuse it to resume",
    "opening": "source of the blacklist, and of the counters that a new store starts from",
    "threshold": "number of clicks by one user on one ad that is too many",
    "load": "name of this load; a later load of the same name replaces it",
    "disorder_minutes": "how far a record may trail the newest one read and still be in turn",
    "zone": "time zone of the days",
    "follow": "keep running instead of ending when caught up",
    "interval_seconds": "time between batches",
    "max_files": "most files of a table to take into one batch",
}


def _get_optional_params(func: Job | type[Pace]) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _add_options(parser: argparse.ArgumentParser, func: Job | type[Pace]) -> None:
    for param in _get_optional_params(func):
        if param.annotation is Pace:
            _add_options(parser, Pace)
            continue
        default_help = " (default: %(default)s)" if param.default else ""
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=param.default,
            help=_OPTION_HELP.get(param.name, "") + default_help,
            **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
        )


def _build_kwargs(func: Job | type[Pace], args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for param in _get_optional_params(func):
        if param.annotation is Pace:
            kwargs[param.name] = Pace(**_build_kwargs(Pace, args))
        else:
            kwargs[param.name] = getattr(args, param.name)
    return kwargs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        required=True,
        help="a folder, catalog:<database> or kafka://<brokers>/<topic>",
    )
    common.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to show"
    )
    common.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )

    parser = argparse.ArgumentParser(
        prog="clickloom", description="Run an analytics job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or show its result, and clean up its scratch tables."""
    with scratch_scope():
        result_df = args.job(spark, args.source, **_build_kwargs(args.job, args))
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = build_parser(jobs).parse_args(argv)
    run(create_spark_session(args.job.__name__, hive=args.hive), args)
