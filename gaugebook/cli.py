"""Command-line interface: ``gaugebook JOB DATA_DIR``, with an option for each additional job parameter."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from gaugebook.jobs import JOBS
from gaugebook.session import build_session
from gaugebook.sources.store import save_table


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "gaugebook",
    description: str = "Spark jobs for a daily weather archive.",
) -> None:
    options = vars(_build_parser(jobs, program, description).parse_args(argv))
    job_name, show_rows, vertical, save_path = (
        options.pop(name) for name in ("job", "show", "vertical", "save")
    )
    result = jobs[job_name](build_session(), **options)
    if save_path:
        result = save_table(result, save_path)
    if show_rows:
        result.show(show_rows, truncate=False, vertical=vertical)


def _build_parser(
    jobs: Mapping[str, Callable], program: str, summary: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of the archive")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        type_kwargs = _argparse_kwargs(parameter.annotation)
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **type_kwargs,
        )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; default: 20",
    )
    parser.add_argument(
        "--vertical", action="store_true", help="print one field per line"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also save the returned rows as a Parquet table"
    )


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` kwargs for a type annotation: ``T``, ``Sequence[T]``, or an optional of either."""
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return (
        _argparse_kwargs(typing.get_args(annotation)[0])
        if typing.get_args(annotation)
        else {"type": annotation}
    )
