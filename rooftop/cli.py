"""Run one job from the command line: `python -m rooftop <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from rooftop.catalog import get_jobs
from rooftop.session import build_session
from rooftop.sources.datasets import publish

Jobs = Mapping[str, Callable]


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job named in `argv`, and print or save its result."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars(build_parser(offered).parse_args(argv))
    job, output_path, file_format = (
        options.pop(name) for name in ("job", "save_to", "format")
    )
    result_df = (offered or get_jobs())[job](build_session(), **options)
    if output_path is None:
        result_df.show(truncate=40)
    else:
        publish(result_df, output_path, file_format)


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options.

    `offered` defaults to the listing jobs.
    """
    parser = argparse.ArgumentParser(
        prog="rooftop", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--save-to", help="publish the result here instead of printing its start"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "orc"]
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, default=default, type=arg_type, help="default: %(default)s"
            )
