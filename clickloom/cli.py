"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import get_type_hints

from clickloom.jobs import JOBS
from clickloom.scratch import materialize_checkpoint
from clickloom.session import build_session
from clickloom.settings import DEFAULTS, Settings

PREVIEW_ROWS, PREVIEW_WIDTH = 20, 40

_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime: _DATETIME_OPTION,
    datetime | None: _DATETIME_OPTION,
    timedelta: {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
    tuple[str, ...]: {"nargs": "+"},
    tuple[datetime, ...]: {"nargs": "+", **_DATETIME_OPTION},
    Settings: {"type": Settings.from_file, "metavar": "TOML_FILE"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and write its result to ``--output`` or preview it. Tables the job writes persist either way."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    fail_condition = options.pop("fail_if")
    job_kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }
    result = job(build_session(), **job_kwargs)
    if fail_condition:
        result = materialize_checkpoint(result)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
    if fail_condition and (failed_count := result.filter(fail_condition).count()):
        raise SystemExit(f"{failed_count} rows have {fail_condition}")


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Clickstream warehouse jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--fail-if",
            metavar="SQL",
            help="exit with an error if a result row meets this condition",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument per job parameter. Unsupported types, such as a list of key tests, are Python-only."""
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        argument_kwargs = OPTION_TYPES.get(type_hints[name])
        if argument_kwargs is None:
            continue
        option = f"--{name.replace('_', '-')}"
        if parameter.default is not parameter.empty:
            help_text = (
                None
                if parameter.default in (None, DEFAULTS)
                else "default: %(default)s"
            )
            parser.add_argument(
                option, default=parameter.default, help=help_text, **argument_kwargs
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(option, required=True, **argument_kwargs)
        else:
            parser.add_argument(name, **argument_kwargs)
