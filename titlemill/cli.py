"""Command-line interface: ``python -m titlemill <job> --source <folder> [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any, get_args, get_type_hints

from titlemill.jobs import JOBS
from titlemill.runtime.session import start_session
from titlemill.sources.csv_files import save_csv
from titlemill.sources.database import BATCH_ROWS, Database

_HELP = {
    "source": "folder of input tables; analyses also take a loaded warehouse, and models a feature CSV",
    "output": "folder for what the job stores; without it nothing outlasts the run",
    "files_per_batch": "files of each feed to take in at a time; default: all that are new",
    "interval": "keep running and look for files this often, such as '1 minute'",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("titlemill").setLevel(logging.INFO)

    job = jobs[args.job]
    result_df = job(
        start_session(f"titlemill {args.job}"), **_build_job_arguments(job, args)
    )
    if args.save:
        save_csv(result_df, args.save)
    else:
        result_df.show(args.show, truncate=40)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "titlemill", description="Run one job on Spark and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for param_name, param_type, default in _get_job_parameters(job):
            if param_type is Database:
                subparser.add_argument("--jdbc-url", help="the database to use")
                subparser.add_argument(
                    "--jdbc-batch-rows",
                    type=int,
                    default=BATCH_ROWS,
                    help="rows per insert",
                )
                subparser.add_argument(
                    "--jdbc-properties",
                    type=Path,
                    help="JSON file with user, password and so on",
                )
            elif dataclasses.is_dataclass(param_type):
                for field_name, field_type in get_type_hints(param_type).items():
                    _add_option(
                        subparser,
                        field_name,
                        _unwrap_optional(field_type),
                        getattr(default, field_name),
                    )
            else:
                _add_option(subparser, param_name, param_type, default)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as CSV instead"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=param_type, required=True, help=_HELP.get(name))
    else:
        parser.add_argument(
            flag,
            type=param_type,
            default=default,
            help=_HELP.get(name, "default: %(default)s"),
        )


def _build_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for name, param_type, _ in _get_job_parameters(job):
        if param_type is Database:
            properties = (
                json.loads(args.jdbc_properties.read_text())
                if args.jdbc_properties
                else {}
            )
            connection_args = args.jdbc_url, properties
            kwargs[name] = (
                Database(*connection_args, batch_rows=args.jdbc_batch_rows)
                if any(connection_args)
                else None
            )
        elif dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(
                **{
                    field.name: getattr(args, field.name)
                    for field in dataclasses.fields(param_type)
                }
            )
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def _get_job_parameters(job: Callable) -> list[tuple[str, type, Any]]:
    """Return the name, type and default of each job parameter after the Spark session."""
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        (parameter.name, _unwrap_optional(hints[parameter.name]), parameter.default)
        for parameter in parameters
    ]


def _unwrap_optional(hint: Any) -> type:
    """Return ``X`` for the type hint ``X | None``."""
    return (get_args(hint) or (hint,))[0]
