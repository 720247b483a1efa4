"""Command-line interface with one subcommand per job and job parameters exposed as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from vitrina import jobs
from vitrina.session import build_session

_HELP = {
    "source": "folder of input tables",
    "output": "folder for the job's tables; name the same one again to resume",
    "old": "folder of the earlier snapshot or dump",
    "new": "folder of the later snapshot or dump",
    "changes": "output of diff_snapshots",
    "earlier": "output of this job for an earlier snapshot of the same dataset",
    "tables": "comma-separated tables and request logs; default: all",
    "inbox": "folder of newly arrived requests, one <table>.parquet per feed",
    "files_per_batch": "most files in one micro-batch",
    "every": "keep running and look for new files this often, such as '1 minute'",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vitrina").setLevel(logging.INFO)
    spark = build_session(args.pop("master"), dict(args.pop("conf")))
    job, save_path, show_rows = map(args.pop, ("job", "save", "show"))
    result = job(spark, **args)
    if not isinstance(result, DataFrame):
        print(result)
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, if not started by spark-submit")
    common.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )

    parser = argparse.ArgumentParser(
        prog="vitrina", description="Spark jobs for museum data."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[common], help=summary, description=description
        )
        command.set_defaults(job=job)
        _add_job_arguments(command, job)
    return parser


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    # The job functions' defaults give reproducible results. CLI users instead expect the current
    # date and everything listed in the dataset.
    cli_defaults = {"as_of": date.today(), "further_links": True}
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        param_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        parse = date.fromisoformat if param_type is date else param_type
        if parameter.default is parameter.empty:
            command.add_argument(name, type=parse, help=_HELP.get(name))
        else:
            flag = f"--{name.replace('_', '-')}"
            help_text = _HELP.get(name, "default: %(default)s")
            parse_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": parse}
            )
            default = cli_defaults.get(name, parameter.default)
            command.add_argument(flag, default=default, help=help_text, **parse_kwargs)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
