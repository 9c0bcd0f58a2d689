"""Command-line interface with one subcommand per entry point and one option per keyword-only argument."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from ledgersieve.operators.staging import scratch_scope
from ledgersieve.queries import (
    configuration,
    cycles,
    files,
    inbox,
    ledger,
    models,
    requests,
    run_log,
    staged,
    streams,
)
from ledgersieve.session import build_session
from ledgersieve.sinks.workspace import new_run_id

ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        inbox,
        requests,
        cycles,
        files,
        staged,
        ledger,
        configuration,
        run_log,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
# All other commands take a directory of tables.
FILE_COMMANDS = {"transform_file", "transform_files"}
DEFAULT_COMMAND = "etl_gl_balances"


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, writes: bool
) -> None:
    if parameter.name == "workspace":
        subparser.add_argument(
            "--workspace",
            required=writes,
            help="folder with results, log and edited configuration",
        )
        return
    if parameter.name == "run_id":
        subparser.add_argument(
            "--run-id",
            default=new_run_id(),
            help="give the id of a stopped run to finish it",
        )
        return
    is_required = parameter.default is parameter.empty
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=datetime.fromisoformat if arg_type is datetime else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "ledgersieve", description=f"Without a command, {DEFAULT_COMMAND} runs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in ENTRY_POINTS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        data_help = (
            "the file, folder or glob to read"
            if name in FILE_COMMANDS
            else "folder with the input tables"
        )
        subparser.add_argument("--data", required=True, help=data_help)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show its first rows)",
        )
        parameters = inspect.signature(function).parameters
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser,
                    parameter,
                    writes="run_id" in parameters or "every" in parameters,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_COMMAND)
    options = vars(build_parser().parse_args(argv))
    function = ENTRY_POINTS[options.pop("command")]
    data_dir = options.pop("data")
    output = options.pop("output")

    spark = build_session()
    if "run_id" in options:
        print(f"run id: {options['run_id']}", file=sys.stderr)
    with scratch_scope(spark):
        result = function(spark, data_dir, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)
